-- uses: closes_by_night as series, past_signal_rows as signals, ruled, download_members
WITH lists AS (
    SELECT as_of, last(download_id ORDER BY fetched_at, download_id) AS download_id
    FROM (SELECT DISTINCT as_of FROM signals) JOIN symbol_lists ON fetched_at::DATE <= as_of
    GROUP BY as_of, list_id
)
SELECT as_of AS replay_date, * EXCLUDE (as_of, side)
FROM ruled SEMI JOIN (SELECT as_of, ticker FROM lists JOIN download_members USING (download_id)) USING (as_of, ticker)
