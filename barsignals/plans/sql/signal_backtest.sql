-- uses: signal_verdicts, daily_bars_adjusted
WITH bars AS (
    SELECT * FROM daily_bars_adjusted WHERE open_px > 0 AND close_px > 0
), positions AS (
    SELECT ticker, min(trade_date) AS buy_date, sell_date
    FROM (SELECT *, (SELECT min(trade_date) FROM signal_verdicts s
                     WHERE s.ticker = b.ticker AND s.verdict = 'COLLAPSE' AND s.trade_date > b.trade_date) AS sell_date
          FROM signal_verdicts b WHERE verdict = 'REBOUND')
    GROUP BY ticker, sell_date
), filled AS (
    SELECT ticker, buy_date, sell_date, min(bar_date) AS entry_date, arg_min(open_px, bar_date) AS entry_px,
           min(bar_date) FILTER (bar_date > sell_date) AS exit_date,
           coalesce(arg_min(open_px, bar_date) FILTER (bar_date > sell_date), arg_max(close_px, bar_date)) AS exit_px
    FROM positions JOIN bars USING (ticker)
    WHERE bar_date > buy_date
    GROUP BY ticker, buy_date, sell_date
), paths AS (
    SELECT ticker, buy_date, DATE '-infinity' AS day, entry_px AS px FROM filled
    UNION ALL
    SELECT ticker, buy_date, bar_date, close_px FROM filled JOIN bars USING (ticker)
    WHERE bar_date >= entry_date AND bar_date < coalesce(exit_date, DATE 'infinity')
    UNION ALL
    SELECT ticker, buy_date, DATE 'infinity', exit_px FROM filled
), falls AS (
    SELECT ticker, buy_date, count(DISTINCT a.day) - 2 AS bars_held, max(100 * (a.px - b.px) / a.px) AS drawdown_pct
    FROM paths a JOIN paths b USING (ticker, buy_date)
    WHERE a.day <= b.day
    GROUP BY ticker, buy_date
)
SELECT filled.*, bars_held, 100 * (exit_px - entry_px) / entry_px AS return_pct, drawdown_pct
FROM filled JOIN falls USING (ticker, buy_date)
