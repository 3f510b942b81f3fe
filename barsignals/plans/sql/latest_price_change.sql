-- uses: current_daily
SELECT *, 100 * (price - previous_price) / nullif(previous_price, 0) AS change_pct
FROM (
    SELECT ticker, bar_date, adj_close AS price, lag(bar_date) OVER bars AS previous_date,
           lag(adj_close) OVER bars AS previous_price
    FROM current_daily
    WINDOW bars AS (PARTITION BY ticker ORDER BY bar_date)
    QUALIFY lead(bar_date) OVER bars IS NULL AND previous_date IS NOT NULL
)
