"""Parse vendor bar downloads: unquoted CSV with the timestamp first and the five OHLCV columns in any order.

Some versions of the vendor's client add a second header line that repeats the ticker.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import csv_text
from barsignals.functions.sql import columns, evaluate_once
from barsignals.sources.schemas import OHLCV_COLUMNS, DAILY, PRICE_COLUMNS

# Vendor format: lowercase column names and the patterns that values must match exactly.
HEADERS = {
    "open_px": "open",
    "high_px": "high",
    "low_px": "low",
    "close_px": "close",
    "volume": "volume",
}
SECOND_HEADER = "Ticker,"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
PRICE_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
VOLUME_PATTERN = r"-?[0-9]+"

FILE_COLUMNS = ("file_id", "ticker", "bar_size")
BAR_KEY = ("ticker", "bar_size", "bar_ts")


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per data line, with typed values and a `good` flag marking valid bars.

    A file without data lines produces one row with a null `line`. Its `fault` is 'empty', 'bad_header' or,
    for a header-only file, null. `line_no` is the 1-based position among the file's non-empty lines.
    """
    with_lines = files.selectExpr(
        *FILE_COLUMNS, evaluate_once(lines=csv_text.split_lines("csv_text"))
    )
    header_expr = f"split(translate(get(lines, 0), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), ',')"
    # The first column is the timestamp regardless of its name, so exclude it from the header lookup.
    position_exprs = {
        f"{name}_at": f"int(array_position(slice(header, 2, size(header)), '{HEADERS[name]}'))"
        for name in OHLCV_COLUMNS
    }
    with_header = (
        with_lines.selectExpr("*", f"{header_expr} AS header")
        .withColumns(columns(**position_exprs))
        .withColumns(
            columns(
                fault=f"CASE WHEN size(lines) = 0 THEN 'empty' WHEN least({', '.join(position_exprs)}) = 0 THEN 'bad_header' END",
                header_levels=f"if(startswith(get(lines, 1), '{SECOND_HEADER}'), 2, 1)",
                width="size(header)",
            )
        )
    )

    file_cols = (*FILE_COLUMNS, "fault", "header_levels")
    data_lines_expr = (
        "if(fault IS NULL, slice(lines, header_levels + 1, size(lines)), NULL)"
    )
    lines = with_header.selectExpr(
        *file_cols,
        "width",
        *position_exprs,
        f"posexplode_outer({data_lines_expr}) AS (place, line)",
    )
    time_expr = "get(fields, 0)"
    values_expr = evaluate_once(
        bar_ts=f"""if(bar_size = '{DAILY}',
            {_cast_if_matches(time_expr, DATE_PATTERN, "timestamp_ntz")}, {_cast_if_matches(time_expr, TIMESTAMP_PATTERN, "timestamp_ntz")})""",
        **{
            name: _cast_if_matches(f"get(fields, {name}_at)", PRICE_PATTERN, "double")
            for name in PRICE_COLUMNS
        },
        volume=_cast_if_matches("get(fields, volume_at)", VOLUME_PATTERN, "bigint"),
        fits_header="size(fields) = width",
    )
    parsed = lines.selectExpr("*", "split(line, ',') AS fields").selectExpr(
        "*", values_expr
    )
    is_valid_expr = " AND ".join(
        ["fits_header", *(f"{name} IS NOT NULL" for name in ("bar_ts", *OHLCV_COLUMNS))]
    )
    line_no_expr = "place + header_levels + 1 AS line_no"
    return parsed.selectExpr(
        *file_cols,
        line_no_expr,
        "line",
        "bar_ts",
        *OHLCV_COLUMNS,
        f"{is_valid_expr} AS good",
    )


def deduplicate_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by ticker, bar size and timestamp, keeping the last line from the latest file."""
    record = F.struct("file_id", "line_no", *OHLCV_COLUMNS)
    latest_bars = (
        lines.where("good").groupBy(*BAR_KEY).agg(F.max(record).alias("newest"))
    )
    return latest_bars.select(
        *BAR_KEY, *(f"newest.{name}" for name in (*OHLCV_COLUMNS, "file_id"))
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Return each file's `outcome` ('empty', 'bad_header', 'no_bars' or 'ok') and valid and invalid line counts."""
    line_counts = lines.groupBy(*FILE_COLUMNS, "fault", "header_levels").agg(
        F.count_if("good").alias("good_lines"), F.count("line").alias("data_lines")
    )
    has_valid_header = F.col("fault").isNull()
    return line_counts.select(
        *FILE_COLUMNS,
        F.coalesce(
            "fault", F.when(F.col("good_lines") == 0, "no_bars").otherwise("ok")
        ).alias("outcome"),
        F.when(has_valid_header, F.col("header_levels")).alias("header_levels"),
        F.when(has_valid_header, F.col("good_lines")).alias("good_lines"),
        F.when(has_valid_header, F.col("data_lines") - F.col("good_lines")).alias(
            "bad_lines"
        ),
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines, plus a row with a null `line` per file with no valid bars, each with a `reason`."""
    bad_lines = lines.where("NOT good AND line IS NOT NULL").select(
        *FILE_COLUMNS, "line_no", "line", F.lit("bad_line").alias("reason")
    )
    bad_files = (
        build_file_report(lines)
        .where("outcome != 'ok'")
        .select(*FILE_COLUMNS, F.col("outcome").alias("reason"))
    )
    return bad_lines.unionByName(bad_files, allowMissingColumns=True)


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts `expr` to `data_type`, or yields null if it doesn't fully match or the cast fails."""
    return rf"if({expr} RLIKE r'\A{pattern}\z', try_cast({expr} AS {data_type}), NULL)"
