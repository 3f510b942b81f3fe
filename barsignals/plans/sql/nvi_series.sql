-- uses: daily_closes as series, indicators
SELECT ticker, place::DATE AS bar_date, roc, nvi_black, nvi_red
FROM indicators
