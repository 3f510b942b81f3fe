-- uses: threshold_signals
SELECT side, threshold, count(ticker) AS signals, count(return_5) AS judged, avg(hit::INT) AS hit_rate,
       avg(return_5) AS mean_return
FROM (SELECT side, unnest(range(5, 100, 5))::INT AS threshold FROM (SELECT unnest(['BUY', 'SELL']) AS side))
LEFT JOIN threshold_signals USING (side, threshold)
GROUP BY side, threshold
