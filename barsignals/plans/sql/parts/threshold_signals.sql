-- uses: stored_signals, forward_returns
SELECT CASE WHEN stoch_k < threshold AND macd_black > macd_red AND nvi_black > nvi_red THEN 'BUY'
            WHEN stoch_k > threshold AND macd_black < macd_red AND nvi_black < nvi_red THEN 'SELL' END AS side,
       threshold, ticker, return_5, fifth_date, if(side = 'BUY', return_5 > 0, return_5 < 0) AS hit
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold FROM stored_signals)
LEFT JOIN forward_returns USING (ticker, trade_date)
WHERE side IS NOT NULL
