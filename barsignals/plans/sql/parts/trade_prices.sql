-- uses: trades
SELECT ticker, 'tick' AS part, {'traded_at': traded_at, 'trade_id': trade_id} AS place, price AS close,
       quantity AS volume
FROM trades
