-- uses: top_picks_by_day, forward_returns
SELECT *, product(1 + pick_return / 100) OVER (PARTITION BY side ORDER BY trade_date) AS growth
FROM (
    SELECT trade_date, side, count(*) AS picks, avg(return_1) AS pick_return
    FROM top_picks_by_day JOIN forward_returns USING (ticker, trade_date)
    WHERE return_1 IS NOT NULL
    GROUP BY ALL
) JOIN (
    SELECT trade_date, avg(return_1) AS market_return
    FROM daily_signals JOIN forward_returns USING (ticker, trade_date)
    GROUP BY ALL
) USING (trade_date)
