-- uses: complete_daily
SELECT row_id, ticker, bar_date, fetched_at, lag(adj_close) OVER versions AS old_close, adj_close AS new_close,
       lag(volume) OVER versions AS old_volume, volume AS new_volume
FROM complete_daily
WINDOW versions AS (PARTITION BY ticker, bar_date ORDER BY row_id)
QUALIFY old_close != new_close OR old_volume != new_volume
