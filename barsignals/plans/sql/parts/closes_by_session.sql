-- uses: all_closes
-- The lookbacks of every session that has any 15-minute bar up to it.
SELECT ticker, {'size': part, 'as_of': day, 'trade_date': day} AS part, place, close, volume
FROM (
    SELECT DISTINCT bar_date AS day FROM current_daily WHERE bar_date >= (SELECT min(bar_ts)::DATE FROM intraday_bars)
)
JOIN all_closes ON place::DATE BETWEEN day - to_months(if(part = '1d', 36, 1)) AND day
