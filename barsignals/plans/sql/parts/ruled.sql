-- The rows of `signals`, which hold no NaN, with the side they pass and their verdict.
SELECT *,
       CASE WHEN stoch_k < 40 AND macd_black > macd_red AND nvi_black > nvi_red THEN 'BUY'
            WHEN stoch_k > 75 AND macd_black < macd_red AND nvi_black < nvi_red THEN 'SELL' END AS side,
       CASE side WHEN 'BUY' THEN 'REBOUND' WHEN 'SELL' THEN 'COLLAPSE' ELSE 'NONE' END AS verdict
FROM signals
