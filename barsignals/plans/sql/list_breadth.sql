-- uses: stored_signals as signals, ruled, universe_history
SELECT list_id, trade_date, count(*) AS members, count(*) FILTER (nvi_black > nvi_red) / count(*) AS stable_share,
       count(*) FILTER (side = 'BUY') AS buys, count(*) FILTER (side = 'SELL') AS sells,
       avg(stoch_k) FILTER (isfinite(stoch_k)) AS mean_stoch_k
FROM ruled JOIN universe_history USING (ticker)
WHERE valid_from::DATE <= trade_date AND (valid_to IS NULL OR valid_to::DATE > trade_date)
GROUP BY list_id, trade_date
