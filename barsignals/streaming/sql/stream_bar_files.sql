-- uses: bar_file_ingest
SELECT * FROM bar_file_ingest
