-- uses: good_file_lines
SELECT * EXCLUDE (line_no)
FROM good_file_lines
QUALIFY row_number() OVER (PARTITION BY ticker, bar_size, bar_ts ORDER BY file_id DESC, line_no DESC) = 1
