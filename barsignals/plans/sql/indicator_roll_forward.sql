-- uses: daily_closes as series, indicators
SELECT ticker, place::DATE AS bar_date, bars, price, macd_black, macd_red, rsi_2, rsi_14, stoch_k, stoch_d,
       nvi_black, nvi_red
FROM indicators
WHERE n = bars
