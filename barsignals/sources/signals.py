"""Access to the signals table maintained by the jobs, falling back to the input table until it exists."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions.numbers import nan_as_null
from barsignals.sources import database
from barsignals.sources.inputs import read_table, table_path
from barsignals.sources.layouts import SIGNALS
from barsignals.sources.locations import Location
from barsignals.sources.schemas import INPUT_SCHEMAS, SIGNAL_VALUE_COLUMNS
from barsignals.sources.tables import Table

log = logging.getLogger(__name__)

UNREADABLE_FILE_ERROR = "FAILED_READ_FILE"


def read_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all signals from the table in `output_dir` if it exists, otherwise from the input table."""
    table = SIGNALS.within(spark, output_dir) if output_dir else None
    return (
        table.read()
        if table and table.exists
        else read_table(spark, data_dir, "daily_signals")
    )


def latest_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rows of `read_signals` for the latest trade date."""
    table = SIGNALS.within(spark, output_dir) if output_dir else None
    return read_latest_day(
        spark,
        table.path if table and table.exists else table_path(data_dir, "daily_signals"),
    )


def signals_version(spark: SparkSession, data_dir: str, output_dir: str) -> object:
    """Return a version token that changes whenever the result of `read_signals` does. Reads only metadata."""
    table = SIGNALS.within(spark, output_dir)
    return (
        table.commit
        if table.exists
        else Location(spark, table_path(data_dir, "daily_signals")).listing()
    )


def open_signals_table(spark: SparkSession, data_dir: str, output_dir: str) -> Table:
    """Open the signals table in `output_dir`, seeded from the input table. The input is never modified."""
    initial_rows = read_table(spark, data_dir, "daily_signals").withColumns(
        nan_as_null(*SIGNAL_VALUE_COLUMNS)
    )
    return SIGNALS.within(spark, output_dir, origin=initial_rows)


@contextmanager
def signals_database(
    spark: SparkSession, data_dir: str, connection: database.Connection | None = None
) -> Iterator[database.SignalDatabase]:
    """Open the signals table in a database, creating it from the input table if it doesn't exist.

    Uses `connection` if given, otherwise the connection configured in the environment. With neither, a local session
    uses an in-memory database for a trial run, and a cluster session fails fast.
    """
    with ExitStack() as stack:
        if connection is None and not database.is_configured():
            connection = stack.enter_context(database.trial_database(spark))
            log.warning(
                "No database is configured; making a trial run on an in-memory one."
            )
        signals_db = database.SignalDatabase(
            spark, connection or database.Connection.from_environment()
        )
        if not signals_db.exists():
            signals_db.create(read_table(spark, data_dir, "daily_signals"))
        yield signals_db


def read_latest_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows for the latest trade date from a signals table or plain Parquet files.

    If the table is missing, unreadable or empty, log an error and return an empty DataFrame.
    """
    table = Table(spark, path, SIGNALS)
    try:
        if table.exists:
            signals = table.read(table.periods[-1:])
        else:
            signals = spark.read.schema(INPUT_SCHEMAS["daily_signals"]).parquet(path)
        latest_date = signals.agg(F.max("trade_date")).first()[0]
    except (AnalysisException, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and UNREADABLE_FILE_ERROR not in str(error):
            raise
        log.error("No data: the signals at %s can't be read: %s", path, error)
        return table.read([])
    if latest_date is None:
        log.error("No data: there are no signals at %s", path)
        return table.read([])
    return signals.where(F.col("trade_date") == latest_date)
