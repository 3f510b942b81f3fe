-- uses: screen_run as signals, board
SELECT * FROM board
