-- uses: daily_returns, index_closes
SELECT ticker, index_ticker, count(*) AS shared_days,
       if(count(DISTINCT gain) > 1 AND count(DISTINCT index_gain) > 1, corr(gain, index_gain), NULL) AS correlation,
       if(count(DISTINCT index_gain) > 1, regr_slope(gain, index_gain), NULL) AS beta
FROM daily_returns JOIN (
    SELECT index_ticker, bar_date, (close - lag(close) OVER days) / nullif(lag(close) OVER days, 0) AS index_gain
    FROM index_closes
    WHERE close IS NOT NULL
    WINDOW days AS (PARTITION BY index_ticker ORDER BY bar_date)
    QUALIFY index_gain IS NOT NULL
) USING (bar_date)
GROUP BY ticker, index_ticker
HAVING shared_days >= 20
