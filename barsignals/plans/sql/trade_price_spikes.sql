-- uses: trades
WITH surrounded AS (
    SELECT *, list(price) OVER (
        PARTITION BY ticker, traded_at::DATE ORDER BY traded_at, trade_id
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW
    ) AS neighbours
    FROM trades
), judged AS (
    SELECT *, list_median([abs(other - median_px) FOR other IN neighbours]) AS spread
    FROM (SELECT *, list_median(neighbours) AS median_px FROM surrounded)
), flagged AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, traded_at) AS bar_ts,
           coalesce(len(neighbours) >= 10 AND abs(price - median_px) - greatest(5 * spread, 0.005 * median_px) > 1e-9,
                    false) AS is_spike
    FROM judged
)
SELECT trade_id, ticker, traded_at, price, median_px, 100 * (price - median_px) / median_px AS deviation_pct, bar_ts,
       max(price) OVER bar AS high_px, min(price) OVER bar AS low_px,
       max(price) FILTER (NOT is_spike) OVER bar AS clean_high_px,
       min(price) FILTER (NOT is_spike) OVER bar AS clean_low_px
FROM flagged
WINDOW bar AS (PARTITION BY ticker, bar_ts)
QUALIFY is_spike
