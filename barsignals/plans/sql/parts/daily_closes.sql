-- uses: current_daily
SELECT ticker, '1d' AS part, bar_date::TIMESTAMP AS place, adj_close AS close, volume
FROM current_daily
