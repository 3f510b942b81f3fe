-- uses: all_closes as series, indicators
SELECT ticker, part AS bar_size, place AS bar_ts, price, macd_black, macd_red, rsi_2, rsi_14, stoch_k, stoch_d,
       nvi_black, nvi_red
FROM indicators
