-- uses: keyed_sent_rows as signals, ruled
-- Stored rows have no row_id, and come first.
SELECT row_id, ticker, trade_date,
       lag(verdict, 1, 'NONE') OVER (PARTITION BY ticker, trade_date ORDER BY row_id NULLS FIRST) AS previous_verdict,
       verdict
FROM ruled
QUALIFY row_id IS NOT NULL AND previous_verdict != verdict
