-- uses: daily_closes as series, indicators
SELECT ticker, place::DATE AS bar_date, stoch_raw, stoch_k, stoch_d
FROM indicators
