"""Remove boilerplate lines, including those with variable fields, using log template mining.

Lines are routed through a fixed-depth parse tree: first by token count, then by leading tokens (He et al.,
"Drain", 2017). Within a leaf, a token is constant if enough of the leaf's lines have it at the same position. All other
tokens, and any containing a digit, are masked as variable fields to form the line's template. For example, "Posted by
Ann on 3 May" and "Posted by Bo on 14 May" can both become "Posted by * on * May". Tokens found in the majority of a
leaf's lines form its main template, which is assigned to every sufficiently similar line.

Constants are derived from counts rather than by comparing each line with earlier ones. Templates are therefore
independent of input order, and a leaf of any size is handled by partial aggregation without being shuffled to one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm import arrays, minhash
from barsignals.llm.frames import (
    broadcast_if_small,
    doc_key,
    select_keyed_texts,
    skew_aware_join,
    prefiltered_join,
    workspace,
)
from barsignals.llm.near_duplicates import MinHashOptions
from barsignals.sources.scratch import materialize

# `cells` holds a hash of (token, position) for each token that contains no digits.
_LINES_SCHEMA = "key struct<doc_id long, text_hash long>, line_no int, leaf long, line long, n_tokens int, cells array<int>"
_SHINGLES_SCHEMA = (
    "key struct<doc_id long, text_hash long>, fanout long, shingles array<long>"
)


@dataclass(frozen=True)
class TemplateOptions:
    """Thresholds for boilerplate detection.

    Attributes:
        min_texts: Minimum number of distinct texts for a template to count as recurring. Exact duplicates count once.
        leading_tokens: Number of parse tree levels below the token count level.
        constant_share: Minimum fraction of a leaf's lines with a constant token. At least `min_texts` lines must have it.
        min_similarity: Minimum fraction of a line's tokens that must be constants or numbers for it to be generalised.
        min_constants: Minimum fraction that must be constants. Lines below either threshold are only matched exactly.
        passage_tokens: Lines with more tokens are passages, which count as recurring once in two distinct texts. A passage
            in fewer than `min_texts` texts is retained in the one with the lowest id and in its exact duplicates.
        near_copies: If set, two texts that meet this similarity threshold both retain their shared passages. Later
            near-duplicate removal can then drop one of them entirely, instead of failing to match what is left of it.
    """

    min_texts: int = 3
    leading_tokens: int = 2
    constant_share: float = 0.1
    min_similarity: float = 0.7
    min_constants: float = 0.3
    passage_tokens: int = 50
    near_copies: MinHashOptions | None = None


def drop_template_lines(
    docs: DataFrame,
    options: TemplateOptions = TemplateOptions(),
    count_column: str | None = "n_dropped_lines",
) -> DataFrame:
    """Remove lines with a recurring template from `text` and count them in `count_column`, keeping all rows and columns.

    Lines are split on line feeds, tokens on ASCII whitespace. Blank lines and lines repeated only within one text are
    retained. A text may become empty; a null text stays null. An existing `count_column` is overwritten.
    Duplicate rows are all retained and lose the same lines, even with null ids. Empty input gives empty output.
    """
    with workspace(docs.sparkSession) as persist:
        lines = _assign_templates(
            _lines_in_shared_leaves(select_keyed_texts(docs), options), options
        )
        lines_to_drop = _find_lines_to_drop(lines, options)
        if options.near_copies:
            lines_to_drop = _exempt_near_duplicates(
                select_keyed_texts(docs),
                materialize(lines_to_drop, "surplus-lines"),
                options.near_copies,
            )
        dropped_by_doc = persist(_collect_line_numbers(lines_to_drop), "dropped-lines")

    input_docs = docs.drop(count_column) if count_column else docs
    keyed_docs = input_docs.select(
        doc_key(input_docs).alias("key"), F.struct("*").alias("row")
    )
    joined = keyed_docs.join(
        broadcast_if_small(dropped_by_doc, 4 * F.size("gone")), "key", "left"
    )
    columns = [
        (F.col("text") if name == "text" else F.col("row")[name]).alias(name)
        for name in input_docs.columns
    ]
    if count_column:
        columns.append(
            F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias(count_column)
        )
    return _remove_lines(joined, F.col("row.text")).select(*columns)


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("key").agg(F.collect_set("line_no").alias("gone"))


def _remove_lines(df: DataFrame, text: Column) -> DataFrame:
    """Set the `text` column to the given text without the lines whose numbers are listed in `gone`."""
    with_lines = df.withColumn(
        "lines", F.when(F.isnotnull("gone"), F.split(text, "\n"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "gone"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return with_lines.withColumn(
        "text", F.when(F.isnull("gone"), text).otherwise(cleaned_text)
    )


def _is_recurring(count_column: str, options: TemplateOptions) -> Column:
    return F.expr(
        f"{count_column} >= {options.min_texts} OR ({count_column} >= 2 AND n_tokens > {options.passage_tokens})"
    )


def _find_lines_to_drop(lines: DataFrame, options: TemplateOptions) -> DataFrame:
    """Return `key` and `line_no` of the lines to drop, plus `keeper`, the key of the text that retains a passage."""
    template_stats = lines.groupBy("template").agg(
        F.count_distinct("key.text_hash").alias("n"),
        F.count("*").alias("fanout"),
        F.max("n_tokens").alias("n_tokens"),
        F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("first"),
    )
    retained_key = F.when(F.col("n") < options.min_texts, F.col("first")).alias(
        "keeper"
    )
    recurring = template_stats.where(_is_recurring("n", options)).select(
        "template", "fanout", retained_key
    )
    matched = skew_aware_join(
        lines, materialize(recurring, "recurring-templates"), "template", "key"
    )
    return matched.where("NOT keeper.text_hash <=> key.text_hash").select(
        "key", "line_no", "keeper"
    )


def _exempt_near_duplicates(
    texts: DataFrame, lines_to_drop: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Exclude passages from `lines_to_drop` where a text and its `keeper` are near duplicates after boilerplate removal."""
    pairs = lines_to_drop.where("keeper IS NOT NULL").select("key", "keeper").distinct()
    pair_keys = (
        pairs.selectExpr("explode(array(key, keeper)) AS key")
        .groupBy("key")
        .agg(F.count("*").alias("fanout"))
    )
    candidates = materialize(
        pair_keys.join(
            _collect_line_numbers(lines_to_drop.where("keeper IS NULL")), "key", "left"
        ),
        "sharing-texts",
    )
    candidate_texts = prefiltered_join(
        texts,
        candidates,
        "key",
        extra_bytes=F.expr("4 * coalesce(array_size(gone), 0)"),
    ).dropDuplicates(["key"])
    cleaned = _remove_lines(candidate_texts, F.col("text")).select(
        "key", "fanout", "text"
    )
    shingle_sets = materialize(
        cleaned.mapInArrow(
            partial(_shingle_batches, options.shingle_words), _SHINGLES_SCHEMA
        ),
        "shingle-sets",
    )
    pairs = skew_aware_join(
        pairs, shingle_sets, "key", "keeper", extra_bytes=8 * F.size("shingles")
    )
    pairs = skew_aware_join(
        pairs,
        shingle_sets.toDF("keeper", "fanout", "others"),
        "keeper",
        "key",
        extra_bytes=8 * F.size("others"),
    )
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("others")
    similar_pairs = pairs.where(
        (100 + options.min_percent) * intersection_size
        >= options.min_percent * total_size
    ).select("key", "keeper")
    return lines_to_drop.join(
        materialize(similar_pairs, "near-copies"), ["key", "keeper"], "left_anti"
    )


def _lines_in_shared_leaves(texts: DataFrame, options: TemplateOptions) -> DataFrame:
    """Return the lines in leaves large enough to contain a recurring template, with their `leaf_size`.

    Texts are parsed twice, to size the leaves and then to select their lines, as storing all lines would copy the corpus.
    """
    lines = texts.mapInArrow(
        partial(_parse_lines, options.leading_tokens), _LINES_SCHEMA
    )
    leaf_size = F.count_distinct("line", "key.text_hash").alias("leaf_size")
    leaves = lines.groupBy("leaf").agg(
        leaf_size, F.count("*").alias("fanout"), F.max("n_tokens").alias("n_tokens")
    )
    shared_leaves = materialize(
        leaves.where(_is_recurring("leaf_size", options)).drop("n_tokens"), "leaves"
    )
    return materialize(
        skew_aware_join(lines, shared_leaves, "leaf", "key"), "shared-lines"
    )


def _assign_templates(lines: DataFrame, options: TemplateOptions) -> DataFrame:
    """Return `key`, `line_no`, `n_tokens` and a `template` hash: the leaf's main template if it matches, else the line's own."""
    variants = lines.groupBy("leaf", "leaf_size", "line", "cells").agg(
        F.count_distinct("key.text_hash").alias("texts"), F.count("*").alias("uses")
    )
    # The `constant_share` threshold bounds the size of the lists collected per leaf.
    leaf_constants = (
        variants.select(
            "leaf", "leaf_size", "texts", "uses", F.explode("cells").alias("cell")
        )
        .groupBy("leaf", "leaf_size", "cell")
        .agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses"))
        .where(
            f"texts >= {options.min_texts} AND texts >= {options.constant_share} * leaf_size"
        )
        .groupBy("leaf")
        .agg(
            F.expr("collect_list(cell) AS constants"),
            F.expr("collect_list(cell) FILTER (WHERE 2 * texts > leaf_size) AS main"),
            F.expr("max(uses) AS fanout"),
        )
    )
    joined = skew_aware_join(
        lines,
        materialize(leaf_constants, "constants"),
        "leaf",
        "key",
        "left",
        8 * F.size("constants"),
    )
    matched = joined.withColumns(
        {name: F.array_intersect("cells", name) for name in ("main", "constants")}
    )

    def matches_template(column: str) -> Column:
        similarity_condition = f"size({column}) + n_tokens - size(cells) >= {options.min_similarity} * n_tokens"
        return F.expr(
            f"{similarity_condition} AND size({column}) >= {options.min_constants} * n_tokens"
        )

    template = F.when(matches_template("main"), F.col("leaf")).when(
        matches_template("constants"), F.xxhash64("leaf", "constants")
    )
    template = F.coalesce(template, "line").alias("template")
    return materialize(
        matched.select("key", "line_no", "n_tokens", template), "templates"
    )


def _shingle_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "text"):
        shingles, counts = minhash.compute_shingle_sets(batch["text"], length)
        yield batch.drop_columns("text").append_column(
            "shingles", arrays.to_list_array(shingles.view(np.int64), counts)
        )


def _parse_lines(
    leading_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "text", arrays.BATCH_BYTES // 2):
        lines = pc.split_pattern(batch["text"], "\n")
        line_counts = lines.value_lengths().to_numpy()
        tokens = arrays.split_words(lines.flatten())
        token_counts = tokens.counts
        positions = arrays.segment_positions(tokens.counts)
        positional_hashes = arrays.mix64(tokens.hashes() + positions.view(np.uint64))
        data, offsets = arrays.strings_to_bytes(tokens.distinct)
        is_word = (
            np.diff(
                arrays.segment_offsets((data >= ord("0")) & (data <= ord("9")))[offsets]
            )
            == 0
        )[tokens.codes]
        prefix_hashes = arrays.segment_sums(
            positional_hashes * (is_word & (positions < leading_tokens)), token_counts
        )
        word_counts = np.diff(arrays.segment_offsets(is_word)[tokens.offsets])
        parsed = {
            "key": batch["key"].take(arrays.segment_ids(line_counts)),
            "line_no": arrays.segment_positions(line_counts).astype(np.int32),
            "leaf": (arrays.mix64(token_counts) + prefix_hashes).view(np.int64),
            "line": arrays.segment_sums(positional_hashes, token_counts).view(np.int64),
            "n_tokens": token_counts.astype(np.int32),
            "cells": arrays.to_list_array(
                positional_hashes[is_word].astype(np.int32), word_counts
            ),
        }
        yield pa.record_batch(parsed).filter(token_counts > 0)
