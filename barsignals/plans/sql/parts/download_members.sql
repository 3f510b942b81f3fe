-- uses: symbol_list_ingest
-- The tickers that would be screened if a download were its list's latest.
WITH named AS (
    SELECT download_id, list_id, ticker, 'list' AS origin, count(*) AS entries FROM symbol_list_ingest GROUP BY ALL
    UNION ALL
    SELECT download_id, list_id, unnest(['ZORVANE.NS', 'QUELMIRA.NS', 'TAVRIXBANK.NS']), 'fallback', 1
    FROM symbol_list_checks
    WHERE outcome != 'ok'
), extras AS (
    SELECT download_id, list_id, unnest(['ARGEVOFUND.NS', 'AURIXOFUND.NS']) AS ticker FROM symbol_lists
)
SELECT * FROM named
UNION ALL
SELECT *, 'extra', 1 FROM extras ANTI JOIN named USING (download_id, ticker)
