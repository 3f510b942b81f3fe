-- uses: current_daily
SELECT ticker, bar_date,
       if(count(*) OVER short = 3, avg(adj_close) OVER short, NULL) AS mean_3,
       if(count(*) OVER long = 14, avg(adj_close) OVER long, NULL) AS mean_14,
       if(count(*) OVER long = 14, min(adj_close) OVER long, NULL) AS min_14,
       if(count(*) OVER long = 14, max(adj_close) OVER long, NULL) AS max_14
FROM current_daily
WINDOW short AS (PARTITION BY ticker ORDER BY bar_date ROWS 2 PRECEDING),
       long AS (PARTITION BY ticker ORDER BY bar_date ROWS 13 PRECEDING)
