SELECT index_ticker, bar_date, if(isfinite(close_px), close_px, NULL) AS close
FROM index_quotes SEMI JOIN world_indices USING (index_ticker)
QUALIFY row_number() OVER (PARTITION BY index_ticker, bar_date ORDER BY polled_at DESC, quote_id DESC) = 1
