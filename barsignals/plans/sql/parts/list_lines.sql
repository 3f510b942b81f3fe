-- The non-empty lines of every list download, numbered from 1 and split at the commas outside quotes.
WITH texts AS (
    SELECT download_id,
           list_filter(regexp_split_to_array(text, '\r?\n'), lambda l: l != '') AS lines
    FROM (SELECT download_id, regexp_replace(csv_text, '^\x{FEFF}', '') AS text FROM symbol_lists)
), lines AS (
    SELECT download_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts
), pieces AS (
    SELECT download_id, line_no, unnest(split(line, ',')) AS piece, generate_subscripts(split(line, ','), 1) AS piece_no
    FROM lines
), quoted AS (
    SELECT *, len(piece) - len(replace(piece, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY download_id, line_no ORDER BY piece_no) - quotes) % 2 = 0 AS starts_field
    FROM pieces
), fields AS (
    SELECT download_id, line_no, field_no, string_agg(piece, ',' ORDER BY piece_no) AS field, sum(quotes) AS quotes
    FROM (
        SELECT *, sum(starts_field::INT) OVER (PARTITION BY download_id, line_no ORDER BY piece_no) AS field_no
        FROM quoted
    )
    GROUP BY ALL
)
SELECT download_id, line_no, sum(quotes) % 2 = 1 AS open_quote,
       list(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) ORDER BY field_no) AS fields
FROM fields
GROUP BY ALL
