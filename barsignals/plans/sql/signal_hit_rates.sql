-- uses: signal_forward_returns, daily_health
SELECT side, coalesce(health, 'UNKNOWN') AS health, horizon, count(*) AS signals,
       count(*) FILTER (if(side = 'BUY', gain > 0, gain < 0)) / count(*) AS hit_rate,
       avg(gain) AS mean_return, median(gain) AS median_return
FROM (
    SELECT trade_date, side, unnest([1, 5, 20]) AS horizon, unnest([return_1, return_5, return_20]) AS gain
    FROM signal_forward_returns
) JOIN daily_health USING (trade_date)
WHERE gain IS NOT NULL
GROUP BY ALL
