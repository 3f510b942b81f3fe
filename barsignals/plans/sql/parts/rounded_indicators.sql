-- uses: indicators
SELECT ticker, part, place, n, bars, price AS close,
       round_even(100 * COLUMNS('^(price|macd_black|macd_red|rsi_2|rsi_14)$'), 0) / 100 + 0.0,
       round_even(100 * COLUMNS('^stoch_[kd]$'), 0) / 100 + 0.0,
       round_even(100 * COLUMNS('^nvi_'), 0) / 100 + 0.0
FROM indicators
