-- uses: bar_store_merge
-- The lookbacks within the bar store.
SELECT ticker, bar_size AS part, bar_ts AS place, close_px AS close, volume
FROM (
    SELECT *, max(if(bar_size = '1d', bar_ts::DATE, NULL)) OVER () AS run_date
    FROM bar_store_merge
    WHERE isfinite(close_px)
)
WHERE bar_ts::DATE BETWEEN run_date - to_months(if(bar_size = '1d', 36, 1)) AND run_date
