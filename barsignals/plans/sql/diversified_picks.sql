-- uses: latest_signals as signals, ruled, comovement_groups
WITH candidates AS (
    SELECT ruled.*, coalesce(group_ticker, ticker) AS group_ticker, if(side = 'BUY', stoch_k, -stoch_k) AS place
    FROM ruled LEFT JOIN comovement_groups USING (ticker)
    WHERE side IS NOT NULL
), best AS (
    SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY side, group_ticker ORDER BY place, ticker) = 1
)
SELECT trade_date, side, row_number() OVER (PARTITION BY side ORDER BY place, ticker)::INT AS pick_rank,
       ticker, price, stoch_k, nvi_black, macd_black
FROM best
QUALIFY pick_rank <= 10
