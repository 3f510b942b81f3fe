-- uses: current_daily
SELECT ticker, bar_date, open_px * factor AS open_px, high_px * factor AS high_px, low_px * factor AS low_px,
       adj_close AS close_px, volume, factor
FROM (SELECT *, adj_close / nullif(close_px, 0) AS factor FROM current_daily)
