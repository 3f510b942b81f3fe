-- uses: closes_by_session as series, past_signal_rows
SELECT * EXCLUDE (as_of) FROM past_signal_rows
