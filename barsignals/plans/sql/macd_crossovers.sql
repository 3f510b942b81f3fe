-- uses: intraday_closes as series, rounded_indicators
SELECT ticker, place AS bar_ts, if(macd_black > macd_red, 'UP', 'DOWN') AS direction,
       close AS price, macd_black, macd_red
FROM rounded_indicators
WHERE macd_black != macd_red
QUALIFY direction != lag(direction) OVER (PARTITION BY ticker ORDER BY n)
