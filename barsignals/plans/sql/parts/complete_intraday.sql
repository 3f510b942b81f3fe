-- Delivered 15-minute versions without a null or non-finite value, each once.
SELECT DISTINCT *
FROM intraday_bars
WHERE isfinite(open_px) AND isfinite(high_px) AND isfinite(low_px) AND isfinite(close_px) AND volume IS NOT NULL
