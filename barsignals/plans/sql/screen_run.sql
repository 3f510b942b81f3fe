-- uses: signal_rows as new_rows, upserted_signals
SELECT * FROM upserted_signals
