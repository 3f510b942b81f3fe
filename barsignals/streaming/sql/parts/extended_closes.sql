-- uses: intraday_closes, stream_bars_15m
SELECT * FROM intraday_closes
UNION ALL
SELECT ticker, '15m', bar_ts, close_px, volume
FROM stream_bars_15m live
WHERE NOT EXISTS (FROM intraday_closes s WHERE s.ticker = live.ticker AND s.place >= live.bar_ts)
