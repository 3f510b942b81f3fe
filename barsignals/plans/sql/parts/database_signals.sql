-- uses: upserted_signals
-- The upserted rows as a database holds them: without infinite values.
SELECT ticker, trade_date,
       if(isfinite(price), price, NULL) AS price, if(isfinite(stoch_k), stoch_k, NULL) AS stoch_k,
       if(isfinite(macd_black), macd_black, NULL) AS macd_black, if(isfinite(macd_red), macd_red, NULL) AS macd_red,
       if(isfinite(nvi_black), nvi_black, NULL) AS nvi_black, if(isfinite(nvi_red), nvi_red, NULL) AS nvi_red
FROM upserted_signals
