-- uses: last_sent_rows as new_rows, upserted_signals
SELECT * FROM upserted_signals
