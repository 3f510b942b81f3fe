-- uses: latest_signals
SELECT ticker, price AS price_1d, stoch_k AS stoch_k_1d, macd_black AS macd_black_15m, macd_red AS macd_red_15m,
       nvi_black AS nvi_black_1d, nvi_red AS nvi_red_1d, trade_date,
       'Cloud Vault - ' || strftime(trade_date, '%Y-%m-%d') AS update_label
FROM latest_signals
