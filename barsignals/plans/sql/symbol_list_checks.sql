-- uses: list_symbols
SELECT download_id, list_id,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN count(line_no) = 0 THEN 'empty'
            WHEN NOT bool_or(has_column) THEN 'no_symbol_column'
            WHEN bool_or(malformed) THEN 'malformed'
            WHEN bool_or(coalesce(symbol, '') = '') THEN 'missing_symbol'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', count(line_no) - 1, NULL) AS entries
FROM symbol_lists LEFT JOIN list_symbols USING (download_id)
GROUP BY download_id, list_id, http_status
