-- uses: file_headers
WITH lines AS (
    SELECT * EXCLUDE (lines), split(unnest(lines), ',') AS fields, generate_subscripts(lines, 1) AS line_no
    FROM file_headers
    WHERE fault IS NULL
), picked AS (
    SELECT *, list_select(fields, places) AS v, if(bar_size = '1d', fields[1] || ' 00:00:00', fields[1]) AS time_text
    FROM lines
    WHERE line_no > header_levels AND len(fields) = width
)
SELECT ticker, bar_size, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS bar_ts,
       try_cast(v[1] AS DOUBLE) AS open_px, try_cast(v[2] AS DOUBLE) AS high_px, try_cast(v[3] AS DOUBLE) AS low_px,
       try_cast(v[4] AS DOUBLE) AS close_px, try_cast(v[5] AS BIGINT) AS volume, file_id, line_no
FROM picked
WHERE strftime(bar_ts, '%Y-%m-%d %H:%M:%S') = time_text AND year(bar_ts) > 0
  AND regexp_full_match(array_to_string(v, ','), '(-?[0-9]+(\.[0-9]+)?,){4}-?[0-9]+') AND volume IS NOT NULL
