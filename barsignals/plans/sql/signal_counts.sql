-- uses: stored_signals
WITH conditions AS (
    SELECT trade_date, 'BUY' AS side, stoch_k < 40 AS stoch, macd_black > macd_red AS macd, nvi_black > nvi_red AS nvi
    FROM stored_signals
    UNION ALL
    SELECT trade_date, 'SELL', stoch_k > 75, macd_black < macd_red, nvi_black < nvi_red FROM stored_signals
)
SELECT trade_date, side, count(*) AS tickers, count(*) FILTER (stoch) AS stoch_passes,
       count(*) FILTER (macd) AS macd_passes, count(*) FILTER (nvi) AS nvi_passes,
       count(*) FILTER (stoch AND macd AND nvi) AS signals, if(signals = 0, 'NO_TRADE', 'TRADE') AS state
FROM conditions
GROUP BY trade_date, side
