-- uses: screened_rows
SELECT * FROM screened_rows
