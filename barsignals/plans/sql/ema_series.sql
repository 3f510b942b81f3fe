-- uses: daily_closes as series, indicators
SELECT ticker, place::DATE AS bar_date, ema_9, ema_12, ema_26, ema_255
FROM indicators
