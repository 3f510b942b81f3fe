"""Corpus jobs. Each applies one operator to the tables at `<data_dir>/<name>.parquet` and returns per-row results.

Jobs that train a model exclude a fixed subset of documents from training and flag it as `held_out`, so their results
show how well the model performs on unseen text.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.decontamination import find_contamination
from barsignals.llm.html_extraction import extract_main_text
from barsignals.llm.language_id import fit_language_profiles, identify_languages
from barsignals.llm.language_model import fit_language_model, score_texts
from barsignals.llm.line_templates import drop_template_lines
from barsignals.llm.near_duplicates import MinHashOptions, find_near_duplicates
from barsignals.llm.quality_classifier import fit_quality_model, score_quality
from barsignals.llm.quality_rules import apply_quality_rules
from barsignals.llm.token_store import open_token_store, write_token_store
from barsignals.llm.vocabularies import read_vocabulary
from barsignals.llm.word_bpe import decode_ids, encode_texts
from barsignals.sources.inputs import table_path
from barsignals.sources.scratch import resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NEAR_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "sql/near_duplicate_groups.sql"
).read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a language model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    return _add_held_out_flag(
        score_texts(docs, fit_language_model(docs.where(~held_out))), held_out
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the weighted vote of the quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rule_results = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return rule_results.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 2/3 of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _add_held_out_flag(score_quality(docs, model), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language count using profiles fitted on 4/5 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, fit_language_profiles(docs.where(~held_out)))
    return _add_held_out_flag(
        predictions.select(
            "doc_id", "lang_pred", "score", F.size("mixture").alias("n_languages")
        ),
        held_out,
    )


def stored_token_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, read each document back by key, and return its offset, length and checksum."""
    path = f"{resolve_output_dir(spark, output_dir)}/token_store"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        docs, path, read_vocabulary(BYTE_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    store = open_token_store(spark, path)
    return store.read(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which one."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def word_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    vocabulary = read_vocabulary(WORD_TOKENIZER, tokenizer_dir)
    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose templates recur across the corpus, returning each document's text and dropped line count."""
    return drop_template_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashOptions(shingle_words=4)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate that selects the documents in the given fold.

    Folds are assigned by a checksum of the ID, so they stay stable as the corpus grows. Null IDs belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _add_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
