-- uses: recent_closes
SELECT ticker, count(*) FILTER (part = '1d') AS bars_1d, count(*) FILTER (part = '15m') AS bars_15m,
       max(place::DATE) FILTER (part = '1d') AS last_date, max(place) FILTER (part = '15m') AS last_ts,
       bars_1d >= 260 AND bars_15m >= 260 AS eligible
FROM (SELECT ticker FROM daily_bars UNION SELECT ticker FROM intraday_bars) LEFT JOIN recent_closes USING (ticker)
GROUP BY ticker
