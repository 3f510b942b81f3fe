-- uses: daily_returns, symbol_universe
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.ticker, b.ticker AS other
    FROM symbol_universe a JOIN symbol_universe b USING (list_id, origin)
    WHERE origin = 'list' AND a.ticker != b.ticker
), links AS MATERIALIZED (
    SELECT n.ticker, n.other
    FROM neighbours n
    JOIN daily_returns a ON a.ticker = n.ticker
    JOIN daily_returns b ON b.ticker = n.other AND b.bar_date = a.bar_date
    GROUP BY ALL
    HAVING count(*) >= 260 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain) AND corr(a.gain, b.gain) >= 0.8
), reached AS (
    SELECT DISTINCT ticker, ticker AS member FROM current_daily
    UNION
    SELECT reached.ticker, other FROM reached JOIN links ON links.ticker = member
)
SELECT *, count(*) OVER (PARTITION BY group_ticker) AS group_size
FROM (SELECT ticker, min(member) AS group_ticker FROM reached GROUP BY ticker)
