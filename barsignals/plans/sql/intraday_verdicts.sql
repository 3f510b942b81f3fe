-- uses: bars_with_signals as signals, ruled
SELECT * EXCLUDE (side) FROM ruled
