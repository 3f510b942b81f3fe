-- uses: trade_prices as series, indicators
SELECT place.trade_id AS trade_id, ticker, macd_black, macd_red
FROM indicators
