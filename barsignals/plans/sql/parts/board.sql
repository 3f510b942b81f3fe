-- uses: daily_picks, daily_health
SELECT side, coalesce(pick_rank, 0) AS pick_rank, ticker, price, stoch_k, nvi_black, macd_black,
       coalesce(verdict, 'NO_TRADE') AS verdict, if(isfinite(price), '₹' || price::VARCHAR, NULL) AS price_label,
       health, trade_date
FROM (SELECT trade_date, health, unnest(['BUY', 'SELL']) AS side FROM daily_health)
LEFT JOIN daily_picks USING (trade_date, side)
WHERE trade_date = (SELECT max(trade_date) FROM signals)
