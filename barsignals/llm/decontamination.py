"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

Text is tokenized into lowercase alphanumeric words, so punctuation and whitespace don't affect matching. A shingle's
weight decreases with the number of items that contain it; shingles in no item get full weight. For each item size, a
sliding window of that size over the documents is compared with the items in three steps:

1. Compute the window's 64-bit SimHash (Charikar, 2002) from prefix sums over its weighted shingles.
2. Split the fingerprint into blocks. A fingerprint within the Hamming radius of an item's differs from it by only a
   few bits in at least one block, and the index holds all such block values (Norouzi et al., "Multi-Index Hashing",
   2012). Joining on the blocks therefore finds every fingerprint within the radius.
3. Verify each candidate using the weighted Jaccard similarity of the window's and the item's shingles.

A window can only reach the similarity threshold if at least that fraction of its shingles occurs in the benchmark.
All other windows, nearly the entire corpus, are pruned before fingerprinting with no loss of recall.

To detect partial quotes, every span of 13 consecutive words of an item is also indexed and goes through the same
steps. Spans must match exactly, so their radius is 0.
"""

import math
import operator
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    skew_aware_join,
    prefiltered_join,
    get_shuffle_partitions,
    anti_join_docs,
    workspace,
)
from barsignals.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Integer weights keep sums exact, so identical windows get identical fingerprints.
FULL_WEIGHT = 100
WORD_PATTERN = r"[a-z0-9\p{L}\p{M}\p{N}]+"
# Target number of passage words per task. Each word needs kilobytes of memory for its prefix sums and windows.
WORDS_PER_TASK = 20_000

_MATCHES_SCHEMA = "key struct<doc_id long, text_hash long>, item_id long, similarity double, first_word int"


@dataclass(frozen=True)
class DecontaminationOptions:
    """Options for matching benchmark items in documents.

    Attributes:
        shingle_words: Number of words per shingle. A shorter item is a single shingle and must match exactly.
        min_percent: Minimum weighted Jaccard similarity between a window and an item, as a percentage.
        blocks: Number of blocks a fingerprint is split into.
        block_flips: The index holds all values within this Hamming distance of each of an item's blocks.
        passage_starts: Number of window start positions per passage when a long candidate region is split into
            overlapping passages. Limits row size without affecting the result.
        span_words: Number of consecutive item words that count as a match, regardless of overall similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    blocks: int = 6
    block_flips: int = 2
    passage_starts: int = 512
    span_words: int = 13

    def __post_init__(self) -> None:
        if self.span_words < self.shingle_words:
            raise ValueError("span_words must be at least shingle_words")

    @property
    def radius(self) -> int:
        """Maximum Hamming distance with full recall. The default, 17, covers 99% of windows at 80% similarity."""
        return self.blocks * (self.block_flips + 1) - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Check each document for items from `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `contaminated`, the number of matched items (`n_items`), and the best match's `item_id`,
    `similarity` and zero-based `first_word`. Clean documents have a null `item_id` and `first_word`, and similarity 0.
    Ties are broken by earliest position, then lowest ID. `similarity` is always measured against the full item, so it
    can be far below `min_percent` when only a span matches.

    Items without words never match, and duplicate items count once. A text shorter than an item is treated as if
    padded with unrelated words; a null text is clean. Every input row yields an output row, even with a null or
    duplicate ID. Other columns are ignored, and empty input gives an empty result.
    """
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("distance"), "first_word", "item_id")
    ).alias("closest")
    matches_by_doc = (
        _find_matches(docs, benchmark, options)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        select_keyed_texts(docs)
        .select("key")
        .join(matches_by_doc, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id",
            "coalesce(-closest.distance, 0) AS similarity",
            "closest.first_word",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    return anti_join_docs(docs, _find_matches(docs, benchmark, options))


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    """Join windows (`size`, `fingerprint`) to same-size items (`size`, `item_print`) within the Hamming radius.

    Bit i belongs to block i % `options.blocks`. Each pair is emitted once, for its first matching block.
    """
    bits_by_block = [
        range(block, FINGERPRINT_BITS, options.blocks)
        for block in range(options.blocks)
    ]
    flip_structs = [
        f"named_struct('block', {block}, 'flipped', {_bitmask_literal(flipped_bits)})"
        for block, block_bits in enumerate(bits_by_block)
        for num_flips in range(options.block_flips + 1)
        for flipped_bits in combinations(block_bits, num_flips)
    ]
    masks = [_bitmask_literal(block_bits) for block_bits in bits_by_block]
    mask_expr = f"array({', '.join(masks)})[block]"
    index = items.selectExpr("*", f"inline(array({', '.join(flip_structs)}))")
    index = materialize(
        index.withColumn("value", F.expr(f"(item_print ^ flipped) & {mask_expr}")).drop(
            "flipped"
        ),
        "blocks",
    )
    probes = windows.selectExpr(
        "*", f"explode(sequence(0, {options.blocks - 1})) AS block"
    )
    probes = probes.withColumn("value", F.expr(f"fingerprint & {mask_expr}"))

    xor_expr = "(fingerprint ^ item_print)"
    when_clauses = (
        f"WHEN bit_count({xor_expr} & {mask}) <= {options.block_flips} THEN {block}"
        for block, mask in enumerate(masks)
    )
    return (
        probes.join(broadcast_if_small(index), ["size", "block", "value"])
        .where(
            f"bit_count({xor_expr}) <= {options.radius} AND block = CASE {' '.join(when_clauses)} END"
        )
        .drop("block", "value")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    """Return the best window for each matching (document, item) pair."""
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with workspace(spark) as persist_result:
        items = benchmark.select(
            F.col("item_id").cast("long"), _tokenize("text").alias("words")
        ).where("size(words) > 0")
        items = items.distinct().withColumn(
            "width", F.least(F.size("words"), F.lit(options.shingle_words))
        )
        items = materialize(
            items.withColumn("item", F.monotonically_increasing_id()), "items"
        )
        # Safe to collect: items totaling N words have fewer than sqrt(2N) distinct sizes.
        sizes_by_width = (
            items.groupBy("width")
            .agg(F.collect_set(F.expr("size(words) - width + 1")))
            .collect()
        )
        matches_by_width = [
            _find_matches_for_width(
                texts,
                items.where(F.col("width") == width),
                width,
                sorted(sizes),
                options,
            )
            for width, sizes in sizes_by_width
        ]
        best_window = F.min(
            F.struct((-F.col("similarity")).alias("distance"), "first_word")
        ).alias("best")
        windows = reduce(
            DataFrame.union,
            matches_by_width or [spark.createDataFrame([], _MATCHES_SCHEMA)],
        )
        matches = windows.groupBy("key", "item_id").agg(best_window)
        return persist_result(
            matches.selectExpr(
                "key", "item_id", "-best.distance AS similarity", "best.first_word"
            ),
            "matches",
        )


def _find_matches_for_width(
    texts: DataFrame,
    items: DataFrame,
    width: int,
    sizes: list[int],
    options: DecontaminationOptions,
) -> DataFrame:
    """Find matches for items with `width`-word shingles. `sizes` lists the items' distinct shingle counts."""
    shingle_counts = _count_item_shingles(items, width)
    weight = F.ceil(FULL_WEIGHT / (1 + F.ln(F.count("*")))).alias("weight")
    benchmark_shingles = materialize(
        shingle_counts.groupBy("shingle").agg(weight), "weights"
    )
    weights = broadcast_if_small(benchmark_shingles)
    item_shingles = _apply_shingle_weights(shingle_counts, weights)
    item_fingerprints = _compute_item_fingerprints(item_shingles).withColumn(
        "whole_weight", F.col("item_weight")
    )

    occurrences = _find_candidate_passages(
        texts, benchmark_shingles, width, sizes, options
    )
    passages = _deduplicate_passages(occurrences)
    prefix_sums = _compute_prefix_sums(passages, weights, width)
    candidates = join_within_hamming_radius(
        _compute_window_fingerprints(prefix_sums, sizes, options),
        item_fingerprints,
        options,
    )
    verified_pairs = _verify_candidate_pairs(
        candidates, passages, item_shingles, width, options
    )
    if (span_size := options.span_words - width + 1) < sizes[-1]:
        exact_options = replace(options, min_percent=100, blocks=1, block_flips=0)
        span_shingles = _apply_shingle_weights(
            _count_item_shingles(
                _split_items_into_spans(items, options.span_words), width
            ),
            weights,
        )
        item_weights = item_shingles.groupBy(F.col("item").alias("whole")).agg(
            F.sum("weight").alias("whole_weight")
        )
        span_fingerprints = (
            _compute_item_fingerprints(span_shingles)
            .withColumn("whole", F.col("item.whole"))
            .join(item_weights, "whole")
        )
        span_candidates = join_within_hamming_radius(
            _compute_window_fingerprints(prefix_sums, [span_size], exact_options),
            span_fingerprints,
            exact_options,
        )
        verified_pairs = verified_pairs.union(
            _verify_candidate_pairs(
                span_candidates, passages, span_shingles, width, exact_options
            )
        )
    best_windows = materialize(_select_best_windows(verified_pairs), "verified")
    matches = skew_aware_join(
        occurrences.drop("words"),
        best_windows,
        "passage",
        "key",
        extra_bytes=48 * F.size("items"),
    )
    return matches.select("key", "offset", F.inline("items")).selectExpr(
        "key", "item_id", "similarity", "offset + start AS first_word"
    )


def _split_items_into_spans(items: DataFrame, span_words: int) -> DataFrame:
    """Explode items longer than `span_words` into overlapping spans, each a new item with the same `item_id`."""
    long_items = items.where(F.size("words") > span_words)
    return long_items.withColumn(
        "start", F.expr(f"explode(sequence(0, size(words) - {span_words}))")
    ).selectExpr(
        "struct(item AS whole, start) AS item",
        "item_id",
        f"slice(words, start + 1, {span_words}) AS words",
    )


def _count_item_shingles(items: DataFrame, width: int) -> DataFrame:
    return (
        _explode_shingles(items, width, "item", "item_id")
        .groupBy("item", "item_id", "shingle")
        .count()
    )


def _apply_shingle_weights(shingle_counts: DataFrame, weights: DataFrame) -> DataFrame:
    return materialize(
        shingle_counts.join(weights, "shingle").withColumn(
            "weight", F.expr("count * weight")
        ),
        "item-shingles",
    )


def _compute_item_fingerprints(item_shingles: DataFrame) -> DataFrame:
    totals = item_shingles.groupBy("item", "item_id").agg(
        F.sum("count").cast("int").alias("size"),
        F.sum("weight").alias("item_weight"),
        *map(F.expr, _bit_sums()),
    )
    return totals.select(
        "item",
        "item_id",
        "size",
        "item_weight",
        _build_fingerprint("b{0} > 0").alias("item_print"),
    )


def _find_candidate_passages(
    texts: DataFrame,
    benchmark_shingles: DataFrame,
    width: int,
    sizes: list[int],
    options: DecontaminationOptions,
) -> DataFrame:
    """Return the passages (document `key`, `offset`, `words`) that could contain a matching window."""
    min_hits = min(
        math.ceil(sizes[0] * options.min_percent / 100), options.span_words - width + 1
    )
    max_misses = sizes[-1] - math.ceil(sizes[-1] * options.min_percent / 100)
    shingles = _explode_shingles(
        texts.select("key", _tokenize("text").alias("words")), width, "key"
    )
    hits = (
        prefiltered_join(
            shingles, benchmark_shingles.select("shingle"), "shingle", salt="key"
        )
        .select("key", "position")
        .distinct()
    )
    window_spec = Window.partitionBy("key").orderBy("position")
    starts_new_region = (
        F.col("position") - F.lag("position").over(window_spec) > max_misses + 1
    )
    regions = (
        hits.withColumn("stretch", F.count_if(starts_new_region).over(window_spec))
        .groupBy("key", "stretch")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.count("*").alias("hits"),
        )
        .where(F.col("hits") >= min_hits)
    )
    offset = F.expr(
        f"explode(sequence(greatest(first - {max_misses}, 0), last, {options.passage_starts}))"
    )
    length = F.expr(
        f"least(last - offset + {max_misses}, {options.passage_starts + sizes[-1] - 2}) + {width}"
    )
    spans = F.collect_list(F.struct("offset", length.alias("length"))).alias("spans")
    spans_by_doc = materialize(
        regions.withColumn("offset", offset).groupBy("key").agg(spans), "stretches"
    )
    return materialize(
        _extract_passages(texts, spans_by_doc, overhang=max_misses), "passages"
    )


def _extract_passages(
    texts: DataFrame, spans_by_doc: DataFrame, overhang: int
) -> DataFrame:
    """Extract the `words` of each text's `spans`, with their hash as `passage`. Each text is tokenized only once.

    Spans may extend past the end of the text. They are padded with negative numbers, as no word has a minus sign.
    """
    padded_words = F.concat(
        _tokenize("text"),
        F.expr(f"CAST(sequence(-1, {-1 - overhang}) AS array<string>)"),
    )
    candidate_texts = prefiltered_join(
        texts, spans_by_doc, "key", extra_bytes=32 * F.size("spans")
    )
    spans = candidate_texts.select("key", "spans", padded_words.alias("words")).select(
        "key", "words", F.inline("spans")
    )
    passages = spans.selectExpr(
        "key", "offset", "slice(words, offset + 1, length) AS words"
    )
    return passages.withColumn("passage", F.unhex(F.md5(F.concat_ws(" ", "words"))))


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Deduplicate passages, record each one's occurrence count as `fanout`, and size partitions by word count.

    Passages are small but expand into many windows, so AQE would give them too few partitions. They are materialized
    first because Spark optimizes away a repartition that directly follows an aggregation on the same key.
    """
    distinct_passages = occurrences.groupBy("passage").agg(
        F.first("words").alias("words"), F.count("*").alias("fanout")
    )
    passages = materialize(distinct_passages, "distinct-passages")
    total_words = passages.agg(F.sum(F.size("words"))).first()[0] or 0
    return passages.repartition(
        max(
            get_shuffle_partitions(occurrences.sparkSession),
            total_words // WORDS_PER_TASK + 1,
        ),
        "passage",
    )


def _compute_prefix_sums(
    passages: DataFrame, weights: DataFrame, width: int
) -> DataFrame:
    """Compute each passage's prefix sums, where `sums[n]` aggregates its first n shingles."""
    shingles = _explode_shingles(passages, width, "passage").join(
        weights, "shingle", "left"
    )
    shingles = shingles.withColumns(
        {
            "hit": F.isnotnull("weight"),
            "weight": F.coalesce("weight", F.lit(FULL_WEIGHT)),
        }
    )
    over_clause = (
        "OVER (PARTITION BY passage ORDER BY position ROWS UNBOUNDED PRECEDING)"
    )
    sum_exprs = [
        f"count_if(hit) {over_clause} AS hits",
        f"sum(weight) {over_clause} AS total",
        *_bit_sums(over_clause),
    ]
    running_sums = shingles.selectExpr("passage", "position", *sum_exprs)
    fields = running_sums.columns[1:]
    zero_entry = F.expr(
        f"array(struct({', '.join(f'0 AS {name}' for name in fields)}))"
    )
    sorted_sums = F.sort_array(F.collect_list(F.struct(*fields)))
    return running_sums.groupBy("passage").agg(
        F.concat(zero_entry, sorted_sums).alias("sums")
    )


def _compute_window_fingerprints(
    prefix_sums: DataFrame, sizes: list[int], options: DecontaminationOptions
) -> DataFrame:
    """Compute the `fingerprint` and `total` weight of each window (`start`, `size`) with enough benchmark shingles.

    Each window row carries only the prefix sums at its two endpoints. Spark may buffer all rows generated from one
    passage, which would take gigabytes if each carried the full `sums` array.
    """
    has_enough_hits = (
        f"100 * (sums[n + size].hits - sums[n].hits) >= {options.min_percent} * size"
    )
    starts_expr = f"filter(sequence(0, size(sums) - size - 1), n -> {has_enough_hits})"
    endpoints_expr = f"inline(transform({starts_expr}, n -> struct(n AS start, sums[n] AS before, sums[n + size] AS after)))"
    return (
        prefix_sums.withColumn(
            "size",
            F.explode(F.filter(F.lit(sizes), lambda size: size < F.size("sums"))),
        )
        .selectExpr("passage", "size", endpoints_expr)
        .withColumn("fingerprint", _build_fingerprint("after.b{0} > before.b{0}"))
        .selectExpr(
            "passage",
            "start",
            "size",
            "fingerprint",
            "after.total - before.total AS total",
        )
    )


def _verify_candidate_pairs(
    candidates: DataFrame,
    passages: DataFrame,
    item_shingles: DataFrame,
    width: int,
    options: DecontaminationOptions,
) -> DataFrame:
    """Return the (window, item or span) pairs that meet the similarity threshold, with their `shared` weight."""
    pair_columns = [
        "passage",
        "fanout",
        "start",
        "total",
        "item",
        "item_id",
        "item_weight",
        "whole_weight",
    ]
    # Each task needs only a few passages, so use a shuffle hash join to avoid a broadcast or sort.
    candidates_with_words = candidates.join(passages.hint("shuffle_hash"), "passage")
    windows = candidates_with_words.withColumn(
        "words", F.expr(f"slice(words, start + 1, size + {width - 1})")
    )
    window_shingles = _explode_shingles(windows, width, *pair_columns)
    shingle_lookup = broadcast_if_small(
        item_shingles.select("item", "shingle", "count", "weight")
    )
    return (
        window_shingles.join(shingle_lookup, ["item", "shingle"])
        .groupBy(*pair_columns, "shingle", "count", "weight")
        .agg(F.expr("least(count(*), count) * weight DIV count AS shared"))
        .groupBy(*pair_columns)
        .agg(F.sum("shared").alias("shared"))
        .where(
            f"100 * shared >= {options.min_percent} * (total + item_weight - shared)"
        )
        .drop("item")
    )


def _select_best_windows(verified_pairs: DataFrame) -> DataFrame:
    """Collect each passage's matched `items`, each with the `similarity` and `start` of its best window."""
    best_window = F.expr(
        "min(struct(-shared / (total + whole_weight - shared) AS distance, start)) AS best"
    )
    matched_items = F.expr(
        "collect_list(struct(item_id, -best.distance AS similarity, best.start)) AS items"
    )
    return (
        verified_pairs.groupBy("passage", "fanout", "item_id")
        .agg(best_window)
        .groupBy("passage", "fanout")
        .agg(matched_items)
    )


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(text_column), F.lit(WORD_PATTERN), 0)


def _explode_shingles(df: DataFrame, width: int, *columns: str) -> DataFrame:
    """Explode `words` into one row per `shingle` hash and its start `position`."""
    position_expr = f"explode(if(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)) AS position"
    shingle_expr = f"xxhash64({', '.join(f'words[position + {n}]' for n in range(width))}) AS shingle"
    return df.selectExpr(*columns, "words", position_expr).selectExpr(
        *columns, "position", shingle_expr
    )


def _bit_sums(over_clause: str = "") -> list[str]:
    """Build one SQL sum per bit that adds a shingle's weight if the bit is set and subtracts it otherwise."""
    return [
        f"sum(if(getbit(shingle, {bit}) = 1, weight, -weight)) {over_clause} AS b{bit}"
        for bit in range(FINGERPRINT_BITS)
    ]


def _build_fingerprint(bit_condition: str) -> Column:
    """Build a fingerprint with each bit set where `bit_condition` holds. `{0}` is the placeholder for the bit index."""
    bits_by_byte = (
        range(first_bit, first_bit + 8) for first_bit in range(0, FINGERPRINT_BITS, 8)
    )
    byte_exprs = (
        " + ".join(
            f"if({bit_condition.format(bit)}, {_bitmask_literal([bit])}, 0L)"
            for bit in bits
        )
        for bits in bits_by_byte
    )
    return reduce(operator.add, map(F.expr, byte_exprs))


def _bitmask_literal(bits: Iterable[int]) -> str:
    """Return a SQL BIGINT literal with the given bits set."""
    return f"{sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)}L"
