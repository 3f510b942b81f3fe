-- uses: daily_closes, intraday_closes
SELECT * FROM daily_closes
UNION ALL
SELECT * FROM intraday_closes
