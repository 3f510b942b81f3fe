"""Convert raw documents to token ids: filter by quality, drop boilerplate, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve their input columns. Null text is treated as empty, and empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.decontamination import drop_contaminated
from barsignals.llm.jobs import WORD_TOKENIZER, read_corpus_table
from barsignals.llm.line_templates import TemplateOptions, drop_template_lines
from barsignals.llm.near_duplicates import MinHashOptions, drop_near_duplicates
from barsignals.llm.quality_classifier import drop_low_quality, fit_quality_model
from barsignals.llm.stages import resume_stages, run_stages
from barsignals.llm.vocabularies import read_vocabulary
from barsignals.llm.word_bpe import decode_ids, encode_texts
from barsignals.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table. Keep all if there are no labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents and recompute `n_chars`. No rows are dropped."""
    cleaned_df = drop_template_lines(
        docs, TemplateOptions(near_copies=MinHashOptions()), count_column=None
    )
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `token_ids` and `decoded_sha256`, a hash of the decoded text."""
    vocabulary = read_vocabulary(WORD_TOKENIZER)
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids AS token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written as Parquet and read by the next.

    Outputs go to the shared directory by default. With `output_dir`, they persist and reruns skip completed stages.
    """
    if output_dir is None:
        return run_stages(spark, STAGES, sf_dir)
    return resume_stages(spark, STAGES, sf_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids. A stopped run can be run again."
    )
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="the folder for the result of each stage",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barsignals").setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
