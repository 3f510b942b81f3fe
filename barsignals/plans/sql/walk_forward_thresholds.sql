-- uses: threshold_signals
WITH runs AS (
    SELECT trade_date, unnest(['BUY', 'SELL']) AS side FROM (SELECT DISTINCT trade_date FROM daily_signals)
), best AS (
    SELECT trade_date, runs.side, threshold, count(*) AS judged, count(*) FILTER (hit) / count(*) AS hit_rate
    FROM runs JOIN threshold_signals t ON t.side = runs.side AND fifth_date < trade_date AND return_5 IS NOT NULL
    GROUP BY trade_date, runs.side, threshold
    HAVING judged >= 20
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trade_date, runs.side ORDER BY hit_rate DESC, if(runs.side = 'BUY', threshold, -threshold)
    )
)
SELECT trade_date, side, coalesce(threshold, if(side = 'BUY', 40, 75)) AS threshold, judged, hit_rate
FROM runs LEFT JOIN best USING (trade_date, side)
