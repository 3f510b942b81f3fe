-- uses: verdict_grid
SELECT ticker, trade_date, previous_verdict, verdict
FROM verdict_grid
WHERE previous_verdict != verdict AND list_has_any([previous_verdict, verdict], ['REBOUND', 'COLLAPSE'])
