-- uses: intraday_closes as series, indicators
SELECT ticker, place AS bar_ts, macd_black, macd_red, macd_black - macd_red AS histogram
FROM indicators
