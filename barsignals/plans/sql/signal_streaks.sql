-- uses: verdict_grid
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, verdict, count(*) AS runs,
       first(price ORDER BY trade_date) AS start_price, last(price ORDER BY trade_date) AS end_price,
       max(trade_date) = (SELECT max(trade_date) FROM daily_signals) AS ongoing
FROM (
    SELECT *, count(*) FILTER (previous_verdict != verdict) OVER (PARTITION BY ticker ORDER BY trade_date) AS stretch
    FROM verdict_grid
)
WHERE verdict IN ('REBOUND', 'COLLAPSE')
GROUP BY ticker, verdict, stretch
