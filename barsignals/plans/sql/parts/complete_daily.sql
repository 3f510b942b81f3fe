-- Delivered daily versions without a null or non-finite value, each once.
SELECT DISTINCT *
FROM daily_bars
WHERE isfinite(open_px) AND isfinite(high_px) AND isfinite(low_px) AND isfinite(close_px) AND isfinite(adj_close)
  AND volume IS NOT NULL
