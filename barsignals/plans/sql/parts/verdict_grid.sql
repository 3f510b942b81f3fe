-- uses: stored_signals as signals, ruled
-- Every ticker on every run date.
SELECT ticker, trade_date, price, coalesce(verdict, 'ABSENT') AS verdict,
       lag(coalesce(verdict, 'ABSENT')) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_verdict
FROM (
    SELECT ticker, unnest((SELECT list(DISTINCT trade_date) FROM ruled)) AS trade_date
    FROM (SELECT DISTINCT ticker FROM ruled)
) LEFT JOIN ruled USING (ticker, trade_date)
