"""Read and parse exchange constituent lists: CSV downloads with a header. Only the `Symbol` column is used."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import csv_text
from barsignals.functions.sql import evaluate_once
from barsignals.settings import DEFAULTS, Settings
from barsignals.sources.inputs import read_table
from barsignals.sources.locations import Location

log = logging.getLogger(__name__)

SYMBOL_HEADER = "Symbol"
OUTCOME_OK = "ok"
HTTP_OK, FIRST_HTTP_ERROR = 200, 400


def read_downloads(
    spark: SparkSession, data_dir: str, list_file: str | None = None
) -> DataFrame:
    """Read the list downloads table, or a single CSV list if `list_file` is given."""
    return (
        read_table(spark, data_dir, "symbol_lists")
        if list_file is None
        else read_list_file(spark, list_file)
    )


def read_list_file(spark: SparkSession, path: str, list_id: int = 0) -> DataFrame:
    """Read a small CSV file as a single download row. If it is unreadable, `http_status` and `csv_text` are null.

    The file is read eagerly by its literal path. Spark's readers would treat the path as a glob and defer any errors.
    """
    try:
        text, status = Location(spark, path).read_text(), HTTP_OK
    except (Py4JJavaError, PySparkException, UnicodeDecodeError) as error:
        reason = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else error
        )
        log.warning(
            "The list fell back to the default tickers, because %s can't be read: %s",
            path,
            reason,
        )
        text = status = None
    response = spark.range(1).select(
        F.lit(status).cast("int").alias("http_status"),
        F.lit(text).cast("string").alias("csv_text"),
    )
    return response.select(
        F.lit(list_id).cast("bigint").alias("download_id"),
        F.lit(list_id).cast("bigint").alias("list_id"),
        F.localtimestamp().alias("fetched_at"),
        "http_status",
        "csv_text",
    )


def parse_downloads(downloads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse each download into one row with its `outcome` and, if that is 'ok', its `tickers` in line order.

    The outcome is the first that applies: 'http_error', 'empty', 'no_symbol_column', 'malformed' (a line with
    an unclosed quote or more fields than the header), 'missing_symbol' (a data line without a symbol), 'ok'.
    One invalid line rejects the whole download. Parsing is case-sensitive, preserves whitespace and needs no shuffle.
    """
    passthrough_cols = [
        name for name in downloads.columns if name not in ("http_status", "csv_text")
    ]
    header_expr = f"transform({csv_text.split_quoted_fields('get(lines, 0)')}, name -> {csv_text.unquote('name')})"
    symbol_expr = csv_text.unquote("get(fields, symbol_at - 1)")
    outcome_expr = f"""CASE
        WHEN http_status IS NULL OR http_status >= {FIRST_HTTP_ERROR} THEN 'http_error'
        WHEN size(lines) = 0 THEN 'empty'
        WHEN symbol_at = 0 THEN 'no_symbol_column'
        WHEN exists(lines, line -> {csv_text.has_unclosed_quote("line")}) THEN 'malformed'
        WHEN exists(records, fields -> size(fields) > width) THEN 'malformed'
        WHEN exists(symbols, symbol -> symbol IS NULL OR symbol = '') THEN 'missing_symbol'
        ELSE '{OUTCOME_OK}' END"""
    steps = (
        evaluate_once(
            lines=csv_text.split_lines(csv_text.strip_byte_order_mark("csv_text"))
        ),
        evaluate_once(
            width=f"size({header_expr})",
            symbol_at=f"int(array_position({header_expr}, '{SYMBOL_HEADER}'))",
            records=f"transform(slice(lines, 2, size(lines)), line -> {csv_text.split_quoted_fields('line')})",
        ),
        evaluate_once(symbols=f"transform(records, fields -> {symbol_expr})"),
        evaluate_once(outcome=outcome_expr),
    )
    parsed = downloads.withColumn("suffix", F.lit(settings.exchange_suffix))
    for step in steps:
        parsed = parsed.selectExpr("*", step)
    return parsed.selectExpr(
        *passthrough_cols,
        "outcome",
        f"if(outcome = '{OUTCOME_OK}', transform(symbols, symbol -> symbol || suffix), NULL) AS tickers",
    )


def is_usable() -> Column:
    """Return a predicate that matches successfully parsed downloads."""
    return F.col("outcome") == OUTCOME_OK


def explode_list_entries(parsed: DataFrame) -> DataFrame:
    """Explode valid downloads into one row per data line, with a 1-based `entry_no`."""
    entries = parsed.select(
        "download_id",
        "list_id",
        "fetched_at",
        F.posexplode("tickers").alias("entry_no", "ticker"),
    )
    return entries.withColumn("entry_no", F.col("entry_no") + 1)
