-- Each valid trade once.
SELECT DISTINCT *
FROM trade_ticks
WHERE ticker IS NOT NULL AND traded_at IS NOT NULL AND isfinite(price) AND price > 0 AND quantity > 0
