-- uses: stored_signals as signals, daily_health
SELECT * FROM daily_health
