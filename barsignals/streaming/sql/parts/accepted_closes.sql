-- uses: bar_arrivals
SELECT ticker, '15m' AS part, bar_ts AS place, last(close_px ORDER BY row_id) AS close, 0 AS volume
FROM bar_arrivals
WHERE NOT late
GROUP BY ticker, bar_ts
