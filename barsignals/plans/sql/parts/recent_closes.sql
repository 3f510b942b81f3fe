-- uses: all_closes
SELECT * EXCLUDE (run_date)
FROM (SELECT *, (SELECT max(bar_date) FROM current_daily) AS run_date FROM all_closes)
WHERE place::DATE BETWEEN run_date - to_months(if(part = '1d', 36, 1)) AND run_date
