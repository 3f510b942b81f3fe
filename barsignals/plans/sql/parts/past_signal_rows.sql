-- uses: last_bar_metrics
SELECT d.part.as_of AS as_of, d.ticker, d.part.trade_date AS trade_date, d.price, d.stoch_k, i.macd_black, i.macd_red,
       d.nvi_black, d.nvi_red
FROM last_bar_metrics d JOIN last_bar_metrics i ON d.ticker = i.ticker AND d.part.as_of = i.part.as_of
WHERE d.part.size = '1d' AND i.part.size = '15m'
