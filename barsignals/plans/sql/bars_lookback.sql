-- uses: recent_closes
SELECT ticker, part AS bar_size, place AS bar_ts, close AS close_px, volume
FROM recent_closes
