-- uses: latest_signals
WITH conditions AS (
    SELECT *, 'BUY' AS side, 'stoch' AS missing, stoch_k < 40 AS met, stoch_k - 40 AS shortfall FROM latest_signals
    UNION ALL SELECT *, 'BUY', 'macd', macd_black > macd_red, macd_red - macd_black FROM latest_signals
    UNION ALL SELECT *, 'BUY', 'nvi', nvi_black > nvi_red, nvi_red - nvi_black FROM latest_signals
    UNION ALL SELECT *, 'SELL', 'stoch', stoch_k > 75, 75 - stoch_k FROM latest_signals
    UNION ALL SELECT *, 'SELL', 'macd', macd_black < macd_red, macd_black - macd_red FROM latest_signals
    UNION ALL SELECT *, 'SELL', 'nvi', nvi_black < nvi_red, nvi_black - nvi_red FROM latest_signals
)
SELECT ticker, trade_date, price, side, missing, if(isfinite(shortfall), shortfall, NULL) AS shortfall
FROM conditions
QUALIFY count(*) FILTER (met) OVER (PARTITION BY ticker, side) = 2 AND met IS NOT TRUE
