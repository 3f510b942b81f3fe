-- uses: recent_closes, symbol_universe
WITH spans AS (
    SELECT bar_size, (run_date - to_months(if(bar_size = '1d', 36, 1)))::DATE AS first_day, run_date
    FROM (SELECT unnest(['1d', '15m']) AS bar_size, max(bar_date) AS run_date FROM current_daily)
), delivered AS (
    SELECT ticker, '1d' AS part, bar_date::TIMESTAMP AS place FROM daily_bars
    UNION SELECT ticker, '15m', bar_ts FROM intraday_bars
), holes AS (
    SELECT ticker, bar_size, min(place)::DATE AS first_hole
    FROM (SELECT * FROM delivered ANTI JOIN recent_closes USING (ticker, part, place)) JOIN spans ON part = bar_size
    WHERE place::DATE BETWEEN first_day AND run_date
    GROUP BY ALL
), gaps AS (
    SELECT ticker, part AS bar_size, min(place)::DATE AS first_gap
    FROM (SELECT ticker, part, min(place) AS first_bar, max(place) AS last_bar
          FROM all_closes JOIN spans ON part = bar_size AND place::DATE <= run_date GROUP BY ALL)
    JOIN (SELECT DISTINCT part, place FROM recent_closes) USING (part)
    ANTI JOIN recent_closes USING (ticker, part, place)
    WHERE place BETWEEN first_bar AND last_bar
    GROUP BY ALL
), held AS (
    SELECT ticker, part AS bar_size, count(*) AS bars, max(place)::DATE AS last_day FROM recent_closes GROUP BY ALL
)
SELECT ticker, bar_size, coalesce(held.bars, 0) AS bars,
       CASE WHEN held.bars IS NULL THEN 'no_bars' WHEN held.bars < 260 THEN 'short'
            WHEN first_hole IS NOT NULL THEN 'incomplete' WHEN first_gap IS NOT NULL THEN 'gap'
            WHEN last_day < run_date THEN 'stale' END AS reason,
       if(reason IN ('no_bars', 'short'), first_day, least(first_hole, first_gap, last_day)) AS fetch_from
FROM (SELECT DISTINCT ticker, unnest(['1d', '15m']) AS bar_size FROM symbol_universe)
JOIN spans USING (bar_size)
LEFT JOIN held USING (ticker, bar_size)
LEFT JOIN holes USING (ticker, bar_size)
LEFT JOIN gaps USING (ticker, bar_size)
WHERE reason IS NOT NULL
