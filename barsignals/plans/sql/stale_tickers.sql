-- uses: stored_signals, symbol_universe
SELECT *, ticker IN (SELECT ticker FROM symbol_universe) AS in_universe
FROM (
    SELECT *, (SELECT count(DISTINCT trade_date) FROM stored_signals WHERE trade_date > last_date) AS missed_runs
    FROM (
        SELECT ticker, max(trade_date) AS last_date, last(price ORDER BY trade_date) AS last_price
        FROM stored_signals
        GROUP BY ticker
    )
)
WHERE missed_runs > 0
