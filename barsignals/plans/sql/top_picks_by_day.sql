-- uses: stored_signals as signals, daily_picks
SELECT * EXCLUDE (verdict) FROM daily_picks
