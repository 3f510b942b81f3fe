-- uses: good_file_lines
SELECT file_id, ticker, bar_size, coalesce(fault, if(good IS NULL, 'no_bars', 'ok')) AS outcome,
       if(fault IS NULL, header_levels, NULL) AS header_levels,
       if(fault IS NULL, coalesce(good, 0), NULL) AS good_lines,
       len(lines) - header_levels - good_lines AS bad_lines
FROM file_headers LEFT JOIN (SELECT file_id, count(*) AS good FROM good_file_lines GROUP BY file_id) USING (file_id)
