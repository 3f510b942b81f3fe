-- uses: signal_rows, history_guard
SELECT ticker, coalesce(g.bars_1d, 0) AS bars_1d, coalesce(g.bars_15m, 0) AS bars_15m,
       CASE WHEN coalesce(g.bars_1d, 0) = 0 THEN 'no_bars_1d'
            WHEN g.bars_15m = 0 THEN 'no_bars_15m'
            WHEN g.bars_1d < 260 THEN 'short_1d'
            WHEN g.bars_15m < 260 THEN 'short_15m'
            WHEN price + stoch_k + macd_black + macd_red + nvi_black + nvi_red IS NULL THEN 'bad_math'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT ticker FROM symbol_universe)
LEFT JOIN history_guard g USING (ticker)
LEFT JOIN signal_rows USING (ticker)
