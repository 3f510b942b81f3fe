WITH batches AS (
    SELECT batch_id, count(*) AS sent_rows,
           CASE WHEN least(count(ticker), count(trade_date)) < count(*) THEN 'missing_key'
                WHEN count(DISTINCT (ticker, trade_date)) < count(*) THEN 'repeated_key'
                ELSE 'committed' END AS outcome
    FROM signal_batches
    GROUP BY batch_id
), committed AS (
    SELECT batch_id, ticker, trade_date FROM signal_batches JOIN batches USING (batch_id) WHERE outcome = 'committed'
), effects AS (
    SELECT batch_id,
           EXISTS (FROM daily_signals s WHERE s.ticker = c.ticker AND s.trade_date = c.trade_date)
           OR EXISTS (FROM committed e
                      WHERE e.ticker = c.ticker AND e.trade_date = c.trade_date AND e.batch_id < c.batch_id)
           AS updates
    FROM committed c
)
SELECT batch_id, sent_rows, outcome, count(*) FILTER (NOT updates) AS inserted_rows,
       count(*) FILTER (updates) AS updated_rows
FROM batches LEFT JOIN effects USING (batch_id)
GROUP BY batch_id, sent_rows, outcome
