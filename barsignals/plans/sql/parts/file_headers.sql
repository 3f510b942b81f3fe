SELECT file_id, ticker, bar_size, lines, len(header) AS width,
       list_transform(['open', 'high', 'low', 'close', 'volume'],
                      lambda name: list_position(header[2:], name) + 1) AS places,
       if(starts_with(lines[2], 'Ticker,'), 2, 1) AS header_levels,
       CASE WHEN coalesce(len(lines), 0) = 0 THEN 'empty' WHEN list_count(places) < 5 THEN 'bad_header' END AS fault
FROM (
    SELECT *, split(lower(lines[1]), ',') AS header
    FROM (SELECT *, list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda l: l != '') AS lines FROM bar_files)
)
