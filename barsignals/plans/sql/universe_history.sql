-- uses: symbol_list_ingest
WITH usable AS (
    SELECT download_id, row_number() OVER w AS download_no, lead(fetched_at) OVER w AS next_fetch
    FROM symbol_lists JOIN symbol_list_checks USING (download_id, list_id)
    WHERE outcome = 'ok'
    WINDOW w AS (PARTITION BY list_id ORDER BY fetched_at, download_id)
), held AS (
    SELECT *, download_no - row_number() OVER (PARTITION BY list_id, ticker ORDER BY download_no) AS stretch
    FROM (SELECT DISTINCT download_id, list_id, fetched_at, ticker FROM symbol_list_ingest)
    JOIN usable USING (download_id)
)
SELECT list_id, ticker, first(download_id ORDER BY download_no) AS first_download_id, min(fetched_at) AS valid_from,
       last(next_fetch ORDER BY download_no) AS valid_to, count(*) AS downloads
FROM held
GROUP BY list_id, ticker, stretch
