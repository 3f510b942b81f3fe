-- uses: current_daily
SELECT ticker, bar_date AS ex_date,
       CASE WHEN ratio >= 1.2 THEN 'split' WHEN ratio > 1 THEN 'dividend'
            WHEN ratio <= 1 / 1.2 THEN 'reverse_split' ELSE 'unexplained' END AS action,
       ratio, if(action = 'dividend', close_before * (1 - 1 / ratio), NULL) AS dividend
FROM (
    SELECT *, (adj_close / close_px) / lag(adj_close / close_px) OVER bars AS ratio,
           lag(close_px) OVER bars AS close_before, lag(adj_close) OVER bars AS adjusted_before
    FROM current_daily
    WHERE close_px > 0 AND adj_close > 0
    WINDOW bars AS (PARTITION BY ticker ORDER BY bar_date)
)
WHERE abs(ln(ratio)) > 0.01 / adj_close + 0.01 / adjusted_before
