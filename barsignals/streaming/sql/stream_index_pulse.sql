-- uses: index_pulse
SELECT index_ticker, index_name, bar_date, price, change_pct FROM index_pulse
