-- uses: daily_closes as series, rounded_indicators
SELECT ticker, min(place)::DATE AS start_date, max(place)::DATE AS end_date, health, count(*) AS bars,
       100 * (last(close ORDER BY n) - first(close ORDER BY n)) / nullif(first(close ORDER BY n), 0) AS change_pct
FROM (
    SELECT *, if(nvi_black > nvi_red, 'STABLE', 'WEAK') AS health,
           n - row_number() OVER (PARTITION BY ticker, health ORDER BY n) AS stretch
    FROM rounded_indicators
    WHERE nvi_red IS NOT NULL
)
GROUP BY ticker, health, stretch
