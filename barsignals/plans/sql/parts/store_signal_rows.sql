-- uses: store_closes as series, last_bar_metrics, symbol_universe
SELECT ticker, (SELECT max(place)::DATE FROM store_closes WHERE part = '1d') AS trade_date,
       d.price, d.stoch_k, i.macd_black, i.macd_red, d.nvi_black, d.nvi_red
FROM last_bar_metrics d JOIN last_bar_metrics i USING (ticker) SEMI JOIN symbol_universe USING (ticker)
WHERE d.part = '1d' AND i.part = '15m'
