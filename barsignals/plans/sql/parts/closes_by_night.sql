-- uses: complete_daily, complete_intraday
-- The lookbacks of every delivery day, from the versions fetched by then.
WITH versions AS (
    SELECT ticker, '1d' AS size, bar_date::TIMESTAMP AS place, adj_close AS close, volume, row_id, fetched_at
    FROM complete_daily
    UNION ALL
    SELECT ticker, '15m', bar_ts, close_px, volume, row_id, fetched_at FROM complete_intraday
), nights AS (
    SELECT night, (SELECT max(bar_date) FROM complete_daily WHERE fetched_at::DATE <= night) AS day
    FROM (SELECT DISTINCT fetched_at::DATE AS night FROM daily_bars)
)
SELECT ticker, {'size': size, 'as_of': night, 'trade_date': day} AS part, place, close, volume
FROM nights JOIN versions
  ON fetched_at::DATE <= night AND place::DATE BETWEEN day - to_months(if(size = '1d', 36, 1)) AND day
QUALIFY row_id = max(row_id) OVER (PARTITION BY night, ticker, size, place)
