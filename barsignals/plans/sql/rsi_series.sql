-- uses: daily_closes as series, indicators
SELECT ticker, place::DATE AS bar_date, rsi_2, rsi_14
FROM indicators
