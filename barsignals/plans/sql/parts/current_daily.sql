-- uses: complete_daily
SELECT *
FROM complete_daily
QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, bar_date)
