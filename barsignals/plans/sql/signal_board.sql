-- uses: stored_signals as signals, board
SELECT * FROM board
