-- uses: trades
SELECT ticker, time_bucket(INTERVAL 15 MINUTE, traded_at) AS bar_ts,
       first(price ORDER BY traded_at, trade_id) AS open_px, max(price) AS high_px, min(price) AS low_px,
       last(price ORDER BY traded_at, trade_id) AS close_px, sum(quantity)::BIGINT AS volume, count(*) AS trades
FROM trades
GROUP BY ALL
