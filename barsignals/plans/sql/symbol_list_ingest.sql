-- uses: symbol_list_checks
SELECT download_id, (line_no - 1)::INT AS entry_no, list_id, fetched_at, symbol || '.NS' AS ticker
FROM symbol_lists JOIN symbol_list_checks USING (download_id, list_id) JOIN list_symbols USING (download_id)
WHERE outcome = 'ok' AND line_no > 1
