-- uses: metrics_1d, metrics_15m
-- The signal rows of all tickers, listed or not.
SELECT ticker, (SELECT max(bar_date) FROM current_daily) AS trade_date, d.price, d.stoch_k, i.macd_black, i.macd_red,
       d.nvi_black, d.nvi_red
FROM metrics_1d d JOIN metrics_15m i USING (ticker)
