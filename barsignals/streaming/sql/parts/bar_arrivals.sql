-- uses: complete_intraday
SELECT *, bar_ts < max(bar_ts) OVER (PARTITION BY ticker ORDER BY row_id) AS late
FROM complete_intraday
