"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from barsignals.sources.locations import Location
from barsignals.sources.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, oldest file first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a literal path to a single file.
        path = table_path(data_dir, "{" + name + "}")
    return reader.parquet(path)
