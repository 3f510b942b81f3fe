-- uses: current_daily
SELECT ticker, bar_date, (adj_close - lag(adj_close) OVER bars) / nullif(lag(adj_close) OVER bars, 0) AS gain
FROM current_daily
WINDOW bars AS (PARTITION BY ticker ORDER BY bar_date)
QUALIFY gain IS NOT NULL
