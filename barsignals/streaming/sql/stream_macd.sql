-- uses: accepted_closes as series, indicators
SELECT ticker, place AS bar_ts, bars, late_rows, price, macd_black, macd_red
FROM indicators
JOIN (SELECT ticker, count(*) FILTER (late) AS late_rows FROM bar_arrivals GROUP BY ticker) USING (ticker)
WHERE n = bars
