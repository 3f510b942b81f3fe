-- uses: trades
SELECT ticker, '1m' AS part, date_trunc('minute', traded_at) AS place,
       last(price ORDER BY traded_at, trade_id) AS close, sum(quantity) AS volume
FROM trades
GROUP BY ALL
