-- uses: daily_closes as series, indicators
SELECT ticker, place::DATE AS bar_date, gain, loss, avg_gain, avg_loss
FROM indicators
