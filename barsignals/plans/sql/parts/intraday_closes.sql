-- uses: intraday_bars_clean
SELECT ticker, '15m' AS part, bar_ts AS place, close_px AS close, volume
FROM intraday_bars_clean
