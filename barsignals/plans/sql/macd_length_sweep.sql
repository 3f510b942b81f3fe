-- uses: intraday_closes
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT ticker, close, row_number() OVER w AS n, lead(close) OVER w AS next_close
    FROM intraday_closes
    WINDOW w AS (PARTITION BY ticker ORDER BY place)
), steps AS (
    -- Until an average has its first full window, its column holds the sum so far.
    SELECT ticker, f, s, unnest([5, 9]) AS g, n, close AS fast, close AS slow, 0::DOUBLE AS signal
    FROM (SELECT *, unnest([21, 26, 34]) AS s FROM (SELECT *, unnest([8, 12, 16]) AS f FROM bars WHERE n = 1))
    UNION ALL
    SELECT b.ticker, f, s, g, b.n,
           if(b.n > f, 2 / (f + 1) * close + (1 - 2 / (f + 1)) * fast, (fast + close) / if(b.n = f, f, 1)) AS new_fast,
           if(b.n > s, 2 / (s + 1) * close + (1 - 2 / (s + 1)) * slow, (slow + close) / if(b.n = s, s, 1)) AS new_slow,
           CASE WHEN b.n >= s + g THEN 2 / (g + 1) * (new_fast - new_slow) + (1 - 2 / (g + 1)) * signal
                WHEN b.n >= s THEN (signal + (new_fast - new_slow)) / if(b.n = s + g - 1, g, 1)
                ELSE 0 END
    FROM steps JOIN bars b ON b.ticker = steps.ticker AND b.n = steps.n + 1
)
SELECT ticker, f AS fast_length, s AS slow_length, g AS signal_length, count(*) FILTER (counts) AS bullish_bars,
       count(*) FILTER (counts AND next_close > close) AS rises,
       avg(100 * (next_close - close) / nullif(close, 0)) FILTER (counts) AS mean_return
FROM (
    SELECT *, n >= s + g - 1 AND round_even(100 * (fast - slow), 0) > round_even(100 * signal, 0)
              AND close != 0 AND next_close IS NOT NULL AS counts
    FROM steps JOIN bars USING (ticker, n)
)
GROUP BY ticker, f, s, g
