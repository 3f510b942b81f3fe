-- uses: ruled
SELECT trade_date, side, (row_number() OVER best_first)::INT AS pick_rank,
       ticker, price, stoch_k, nvi_black, macd_black, verdict
FROM ruled
WHERE side IS NOT NULL
WINDOW best_first AS (PARTITION BY trade_date, side ORDER BY if(side = 'BUY', stoch_k, -stoch_k), ticker)
QUALIFY pick_rank <= 10
