-- uses: extended_closes as series, rounded_indicators, latest_signals
SELECT ticker, place AS bar_ts, close AS price, s.stoch_k, b.macd_black, b.macd_red, s.nvi_black, s.nvi_red
FROM rounded_indicators b JOIN latest_signals s USING (ticker)
WHERE n = bars AND bars >= 260
