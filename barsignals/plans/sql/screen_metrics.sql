-- uses: metrics_1d, metrics_15m, symbol_universe
SELECT *
FROM (SELECT ticker, COLUMNS('^((price|macd|rsi|stoch|nvi).*)') AS "\1_1d" FROM metrics_1d)
JOIN (SELECT ticker, COLUMNS('^((price|macd|rsi|stoch|nvi).*)') AS "\1_15m" FROM metrics_15m) USING (ticker)
SEMI JOIN symbol_universe USING (ticker)
