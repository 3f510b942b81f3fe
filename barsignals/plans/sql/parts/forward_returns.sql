-- uses: current_daily
SELECT ticker, bar_date AS trade_date, adj_close AS entry_close,
       100 * (lead(adj_close, 1) OVER bars - adj_close) / nullif(adj_close, 0) AS return_1,
       100 * (lead(adj_close, 5) OVER bars - adj_close) / nullif(adj_close, 0) AS return_5,
       100 * (lead(adj_close, 20) OVER bars - adj_close) / nullif(adj_close, 0) AS return_20,
       lead(bar_date, 5) OVER bars AS fifth_date
FROM current_daily
WINDOW bars AS (PARTITION BY ticker ORDER BY bar_date)
