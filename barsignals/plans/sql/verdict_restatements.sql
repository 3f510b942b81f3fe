-- uses: closes_then_and_now as series, past_signal_rows as signals, ruled, download_members
WITH lists AS (
    SELECT night, last(download_id ORDER BY fetched_at, download_id) AS download_id
    FROM (SELECT DISTINCT as_of.night FROM signals) JOIN symbol_lists ON fetched_at::DATE <= night
    GROUP BY night, list_id
), listed AS (
    SELECT * FROM (SELECT as_of.night, as_of.hindsight, * FROM ruled)
    SEMI JOIN (SELECT night, ticker FROM lists JOIN download_members USING (download_id)) USING (night, ticker)
)
SELECT night AS replay_date, ticker, trade_date,
       coalesce(o.verdict, 'ABSENT') AS old_verdict, coalesce(n.verdict, 'ABSENT') AS new_verdict,
       o.stoch_k AS old_stoch_k, o.macd_black AS old_macd_black, o.macd_red AS old_macd_red,
       o.nvi_black AS old_nvi_black, o.nvi_red AS old_nvi_red,
       n.stoch_k AS new_stoch_k, n.macd_black AS new_macd_black, n.macd_red AS new_macd_red,
       n.nvi_black AS new_nvi_black, n.nvi_red AS new_nvi_red
FROM (FROM listed WHERE NOT hindsight) o FULL JOIN (FROM listed WHERE hindsight) n USING (night, ticker, trade_date)
WHERE o.side IS DISTINCT FROM n.side
