-- Every indicator on every row of `series`, bar by bar. Its rows form one series per (ticker, part), ordered by place.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY ticker, part) AS id, row_number() OVER bars AS n,
           count(*) OVER (PARTITION BY ticker, part) AS bars,
           close - lag(close) OVER bars AS move,
           (close - lag(close) OVER bars) / nullif(lag(close) OVER bars, 0) AS roc,
           volume < lag(volume) OVER bars AS quieter
    FROM series
    WINDOW bars AS (PARTITION BY ticker, part ORDER BY place)
), steps AS (
    -- Until an average has its first full window, its column holds the sum so far.
    SELECT id, n, close AS e9, close AS e12, close AS e26, close AS e255, 0::DOUBLE AS signal,
           0::DOUBLE AS up2, 0::DOUBLE AS down2, 0::DOUBLE AS up14, 0::DOUBLE AS down14, 0::DOUBLE AS weight14,
           100::DOUBLE AS nvi, 100::DOUBLE AS nvi_average
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT b.id, b.n,
           if(b.n > 9, 2 / 10 * close + (1 - 2 / 10) * e9, (e9 + close) / if(b.n = 9, 9, 1)),
           if(b.n > 12, 2 / 13 * close + (1 - 2 / 13) * e12, (e12 + close) / if(b.n = 12, 12, 1)) AS fast,
           if(b.n > 26, 2 / 27 * close + (1 - 2 / 27) * e26, (e26 + close) / if(b.n = 26, 26, 1)) AS slow,
           if(b.n > 255, 2 / 256 * close + (1 - 2 / 256) * e255, (e255 + close) / if(b.n = 255, 255, 1)),
           CASE WHEN b.n > 34 THEN 2 / 10 * (fast - slow) + (1 - 2 / 10) * signal
                WHEN b.n >= 26 THEN (signal + (fast - slow)) / if(b.n = 34, 9, 1)
                ELSE 0 END,
           up2 / 2 + greatest(move, 0), down2 / 2 + greatest(-move, 0),
           up14 * 13 / 14 + greatest(move, 0), down14 * 13 / 14 + greatest(-move, 0), weight14 * 13 / 14 + 1,
           if(quieter AND roc IS NOT NULL, nvi * (1 + roc), nvi) AS new_nvi,
           if(b.n > 255, 2 / 256 * new_nvi + (1 - 2 / 256) * nvi_average,
              (nvi_average + new_nvi) / if(b.n = 255, 255, 1))
    FROM steps s JOIN numbered b ON b.id = s.id AND b.n = s.n + 1
), lines AS (
    SELECT id, ticker, part, place, n, bars, close AS price, roc,
           if(n >= 9, e9, NULL) AS ema_9, if(n >= 12, e12, NULL) AS ema_12,
           if(n >= 26, e26, NULL) AS ema_26, if(n >= 255, e255, NULL) AS ema_255,
           if(n >= 26, e12 - e26, NULL) AS macd_black, if(n >= 34, signal, NULL) AS macd_red,
           if(n > 1, greatest(move, 0), NULL) AS gain, if(n > 1, greatest(-move, 0), NULL) AS loss,
           if(n > 14, up14 / weight14, NULL) AS avg_gain, if(n > 14, down14 / weight14, NULL) AS avg_loss,
           if(n > 2, 100 * up2 / nullif(up2 + down2, 0), NULL) AS rsi_2,
           if(n > 14, 100 * up14 / nullif(up14 + down14, 0), NULL) AS rsi_14,
           nvi AS nvi_black, if(n >= 255, nvi_average, NULL) AS nvi_red
    FROM steps JOIN numbered USING (id, n)
), ranges AS (
    SELECT *, count(rsi_14) OVER recent AS known, min(rsi_14) OVER recent AS lo, max(rsi_14) OVER recent AS hi
    FROM lines
    WINDOW recent AS (PARTITION BY id ORDER BY n ROWS 13 PRECEDING)
), raw AS (
    SELECT *, if(known = 14, if(hi - lo < 1e-9, 0, 100 * (rsi_14 - lo) / (hi - lo)), NULL) AS stoch_raw
    FROM ranges
), smoothed AS (
    SELECT *, (stoch_raw + lag(stoch_raw) OVER w + lag(stoch_raw, 2) OVER w) / 3 AS stoch_k
    FROM raw
    WINDOW w AS (PARTITION BY id ORDER BY n)
)
SELECT *, (stoch_k + lag(stoch_k) OVER w + lag(stoch_k, 2) OVER w) / 3 AS stoch_d
FROM smoothed
WINDOW w AS (PARTITION BY id ORDER BY n)
