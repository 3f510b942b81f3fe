-- uses: intraday_bars_clean
SELECT ticker, lag(bar_ts) OVER bars AS before_ts, bar_ts AS after_ts,
       market_time - lag(market_time) OVER bars - 1 AS missing_bars
FROM (SELECT ticker, bar_ts, dense_rank() OVER (ORDER BY bar_ts) AS market_time FROM intraday_bars_clean)
WINDOW bars AS (PARTITION BY ticker ORDER BY bar_ts)
QUALIFY missing_bars > 0
