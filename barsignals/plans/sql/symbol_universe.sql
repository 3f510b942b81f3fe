-- uses: download_members
SELECT list_id, ticker, origin, entries
FROM download_members
WHERE download_id IN (SELECT last(download_id ORDER BY fetched_at, download_id) FROM symbol_lists GROUP BY list_id)
