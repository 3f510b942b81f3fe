-- uses: signal_upsert
SELECT * EXCLUDE (outcome) FROM signal_upsert
