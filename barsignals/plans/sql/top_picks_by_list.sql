-- uses: latest_signals as signals, ruled, symbol_universe
SELECT list_id, side, (row_number() OVER best_first)::INT AS pick_rank,
       ticker, price, stoch_k, nvi_black, macd_black
FROM ruled JOIN symbol_universe USING (ticker)
WHERE side IS NOT NULL
WINDOW best_first AS (PARTITION BY list_id, side ORDER BY if(side = 'BUY', stoch_k, -stoch_k), ticker)
QUALIFY pick_rank <= 10
