-- uses: list_lines
SELECT l.download_id, l.line_no, list_contains(h.fields, 'Symbol') AS has_column,
       l.open_quote OR len(l.fields) > len(h.fields) AS malformed,
       l.fields[list_position(h.fields, 'Symbol')] AS symbol
FROM list_lines l JOIN list_lines h ON h.download_id = l.download_id AND h.line_no = 1
