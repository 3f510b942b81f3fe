-- uses: stored_signals
-- The stored rows after an upsert of `new_rows`.
SELECT *, 'kept' AS outcome FROM stored_signals ANTI JOIN new_rows USING (ticker, trade_date)
UNION ALL
SELECT *, 'updated' FROM new_rows SEMI JOIN stored_signals USING (ticker, trade_date)
UNION ALL
SELECT *, 'inserted' FROM new_rows ANTI JOIN stored_signals USING (ticker, trade_date)
