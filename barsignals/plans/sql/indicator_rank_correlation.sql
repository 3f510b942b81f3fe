-- uses: indicator_history
WITH wide AS (
    SELECT *, 100 * (lead(price, 5) OVER own - price) / nullif(price, 0) AS gain
    FROM indicator_history
    WINDOW own AS (PARTITION BY ticker, bar_size ORDER BY bar_ts)
), pairs AS (
    SELECT bar_size, bar_ts, round_even(10000 * gain, 0) AS y,
           unnest(['rsi_2', 'rsi_14', 'stoch_k', 'stoch_d', 'macd_gap', 'nvi_gap']) AS measure,
           round_even(10000 * unnest([rsi_2, rsi_14, stoch_k, stoch_d, 100 * (macd_black - macd_red) / nullif(price, 0),
                                      100 * (nvi_black - nvi_red) / nullif(nvi_red, 0)]), 0) AS x
    FROM wide
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY bar_size, bar_ts, measure ORDER BY x) AS x_place,
           row_number() OVER (PARTITION BY bar_size, bar_ts, measure ORDER BY y) AS y_place
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL
), ranked AS (
    SELECT *, avg(x_place) OVER (PARTITION BY bar_size, bar_ts, measure, x) AS x_rank,
           avg(y_place) OVER (PARTITION BY bar_size, bar_ts, measure, y) AS y_rank
    FROM placed
)
SELECT bar_size, bar_ts, measure, count(*) AS tickers,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS rank_correlation
FROM ranked
GROUP BY bar_size, bar_ts, measure
HAVING count(*) >= 3
