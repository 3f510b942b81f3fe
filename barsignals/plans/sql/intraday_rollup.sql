-- uses: intraday_bars_clean, current_daily
SELECT r.*, r.close_px - d.close_px AS close_gap, r.volume - d.volume AS volume_gap
FROM (
    SELECT ticker, bar_ts::DATE AS bar_date, first(open_px ORDER BY bar_ts) AS open_px, max(high_px) AS high_px,
           min(low_px) AS low_px, last(close_px ORDER BY bar_ts) AS close_px, sum(volume)::BIGINT AS volume,
           count(*) AS bars
    FROM intraday_bars_clean
    GROUP BY ALL
) r LEFT JOIN current_daily d ON d.ticker = r.ticker AND d.bar_date = r.bar_date
