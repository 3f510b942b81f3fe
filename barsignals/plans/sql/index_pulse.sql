-- uses: index_closes
SELECT index_ticker, index_name, display_order, bar_date, price, change_pct,
       format('{:,.2f}', price) AS price_label, format('{:.2f}%', change_pct) AS change_label
FROM world_indices JOIN (
    SELECT index_ticker, bar_date, close AS price,
           100 * (close - lag(close) OVER days) / nullif(lag(close) OVER days, 0) AS change_pct
    FROM index_closes
    WINDOW days AS (PARTITION BY index_ticker ORDER BY bar_date)
    QUALIFY lead(bar_date) OVER days IS NULL AND row_number() OVER days >= 2
) USING (index_ticker)
