-- uses: signal_board
SELECT ticker, price, stoch_k, nvi_black, macd_black FROM signal_board WHERE verdict = 'REBOUND'
