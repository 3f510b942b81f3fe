-- uses: rounded_indicators
SELECT * EXCLUDE (n, close)
FROM rounded_indicators
WHERE n = bars AND bars >= 260
