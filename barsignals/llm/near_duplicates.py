"""Cluster near-duplicate documents with MinHash LSH.

1. Documents with the same shingle set are collapsed into one node, so exact duplicates add no downstream cost.
2. Nodes whose signatures match in a band share a bucket. A bucket of n nodes yields n - 1 candidate edges,
   a star centred on its minimum node, instead of all n (n - 1) / 2 pairs.
3. Each candidate edge is verified by exact Jaccard similarity on the full shingle sets.
4. Two leaves of a star may be similar to each other but not to its centre. Leaves that are still in different
   components are therefore compared pairwise, in bounded-size tiles that emit only spanning edges.

There are thus no false-positive edges, and a similar pair ends up in the same cluster as long as it shares a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm import arrays, minhash
from barsignals.llm.frames import (
    doc_key,
    select_keyed_texts,
    skew_aware_join,
    prefiltered_join,
    anti_join_docs,
    workspace,
)
from barsignals.llm.graphs import find_connected_components, build_spanning_stars
from barsignals.sources.scratch import materialize

_SIGNATURES_SCHEMA = "key struct<doc_id long, text_hash long>, n_shingles long, set_hash binary, buckets array<long>"


@dataclass(frozen=True)
class MinHashOptions:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity for two documents to be linked, in percent.
        bands: Number of LSH bands. With the default bands and rows, the false-negative rate is 5 in a million for
            pairs at exactly 80% similarity, and 6 in a billion at 85%.
        band_rows: Number of signature values per band.
        block_sets: Approximate maximum number of sets per block. Each tile compares two blocks.
        block_shingles: Approximate maximum number of shingles per block.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    block_sets: int = 256
    block_shingles: int = 500_000


def find_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (lowest id in its connected component) and `kept`.

    `kept` is true when the two ids are equal. Texts that are null or have no words are never linked. Rows are
    linked by text, not by duplicate ids, and `component_id` is null only if all ids in the component are null.
    Returns one row per input row, including null or duplicate ids. Other columns are ignored; empty input is allowed.
    """
    clustered = _assign_representatives(docs, options).selectExpr(
        "key.doc_id", "n_shingles", "leader.doc_id AS component_id"
    )
    return clustered.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, with all its columns. If that row is duplicated, keep one copy."""
    key_counts = _assign_representatives(docs, options).groupBy("key", "leader").count()
    duplicates = materialize(
        key_counts.where("key != leader OR count > 1"), "surplus-rows"
    )
    repeated_representatives = duplicates.where("key = leader").select("key")
    if repeated_representatives.isEmpty():
        return anti_join_docs(docs, duplicates)
    keyed_docs = docs.select(doc_key(docs).alias("key"), F.struct("*").alias("row"))
    deduplicated = prefiltered_join(
        keyed_docs, repeated_representatives, "key"
    ).dropDuplicates(["key"])
    return anti_join_docs(docs, duplicates).union(deduplicated.select("row.*"))


def _assign_representatives(docs: DataFrame, options: MinHashOptions) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `leader`, the key of its cluster's representative."""
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as persist:
        signatures = materialize(
            texts.mapInArrow(
                partial(_compute_signature_batches, options), _SIGNATURES_SCHEMA
            ),
            "signatures",
        )
        distinct_sets = (
            signatures.where("n_shingles > 0")
            .groupBy("set_hash")
            .agg(
                F.min(F.struct(F.isnull("key.doc_id"), "key")).alias("first"),
                F.first("buckets").alias("buckets"),
                F.count("*").alias("fanout"),
            )
        )
        nodes = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        star_edges = _build_star_edges(nodes)
        shingle_sets = _recompute_shingle_sets(texts, nodes, star_edges, options)
        components = find_connected_components(
            _verify_star_edges(star_edges, shingle_sets, options)
        )
        components = find_connected_components(
            components.union(
                _find_edges_between_leaves(
                    star_edges, components, shingle_sets, options
                )
            )
        )
        assignments = skew_aware_join(
            signatures.drop("buckets"),
            _select_representatives(nodes, components),
            "set_hash",
            "key",
            "left",
        )
        return persist(
            assignments.select(
                "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
            ),
            "near-duplicates",
        )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return the distinct candidate edges from each `node` to the `centre` of each of its buckets."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("fanout")
    )
    edges = skew_aware_join(
        members, materialize(buckets.where("fanout > 1"), "buckets"), "bucket", "node"
    )
    return materialize(
        edges.where("node != centre").select("node", "centre").distinct(), "stars"
    )


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, star_edges: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Recompute `shingles` for each `node` in a star, with its number of leaves as `fanout`."""
    endpoints = star_edges.selectExpr("stack(2, node, 0, centre, 1) AS (node, leaves)")
    candidates = (
        endpoints.groupBy("node")
        .agg(F.sum("leaves").alias("fanout"))
        .join(nodes.select("node", "first.key"), "node")
    )
    candidate_texts = prefiltered_join(
        texts, materialize(candidates, "candidates"), "key"
    ).dropDuplicates(["node"])
    shingle_fn = partial(_shingle_batches, options.shingle_words)
    shingle_sets = candidate_texts.select("node", "fanout", "text").mapInArrow(
        shingle_fn, "node long, fanout long, shingles array<long>"
    )
    return materialize(
        shingle_sets.withColumn("size", F.size("shingles").cast("long")), "shingle-sets"
    )


def _verify_star_edges(
    star_edges: DataFrame, shingle_sets: DataFrame, options: MinHashOptions
) -> DataFrame:
    centres = shingle_sets.selectExpr(
        "node AS centre", "shingles AS others", "size AS other_size", "fanout"
    )
    leaves = star_edges.join(shingle_sets.drop("fanout"), "node")
    pairs = skew_aware_join(
        leaves,
        centres.where("fanout > 0"),
        "centre",
        "node",
        extra_bytes=F.expr("8 * other_size"),
    )
    # Jaccard threshold, rearranged using union size = size + other_size - intersection_size.
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("long")
    is_similar = (
        100 + options.min_percent
    ) * intersection_size >= options.min_percent * F.expr("size + other_size")
    return pairs.where(is_similar).selectExpr("node", "centre AS root")


def _find_edges_between_leaves(
    star_edges: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    options: MinHashOptions,
) -> DataFrame:
    """Return edges between components that are still disconnected but contain similar leaves of the same star."""
    leaves = star_edges.join(components, "node", "left").join(
        shingle_sets.select("node", "size"), "node"
    )
    leaves = _filter_multi_component_stars(
        materialize(leaves.withColumn("root", F.coalesce("root", "node")), "leaves"),
        options,
    )
    candidates = _prune_candidate_sets(
        shingle_sets.join(leaves, "node", "left_semi"), options
    )
    # The star's largest component is assigned the last blocks, which need not be compared with each other.
    block_expr = "if(root = main_root, minor_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), minor_blocks))"
    partner_expr = (
        "explode(sequence(0, minor_blocks + if(root = main_root, 0, main_blocks) - 1))"
    )
    tiles = (
        _filter_multi_component_stars(
            leaves.select("node", "centre", "root", "size").join(
                candidates, "node", "left_semi"
            ),
            options,
        )
        .selectExpr(
            "node",
            "root",
            "centre",
            f"{block_expr} AS block",
            f"{partner_expr} AS partner",
        )
        .join(candidates, "node")
        .selectExpr(
            "centre",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "root",
            "shingles",
        )
    )
    by_tile = tiles.groupBy("centre", "low", "high")
    return by_tile.applyInArrow(
        lambda tile: _compare_tile(options.min_percent, tile), "node long, root long"
    )


def _filter_multi_component_stars(
    leaves: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Return the leaves of stars that span multiple components, with block counts for the largest component and the rest."""
    load = F.greatest(
        F.col("size") / options.block_shingles, F.lit(1 / options.block_sets)
    )
    component_stats = leaves.groupBy("centre", "root").agg(
        F.sum(F.least(load, F.lit(1))).alias("load"), F.count("*").alias("n")
    )
    star_stats = component_stats.groupBy("centre").agg(
        F.count("*").alias("parts"),
        F.sum("n").alias("fanout"),
        F.max_by("root", "load").alias("main_root"),
        F.ceil(F.max("load")).alias("main_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("minor_blocks"),
    )
    return skew_aware_join(
        leaves,
        materialize(star_stats.where("parts > 1").drop("parts"), "divided-stars"),
        "centre",
        "node",
    )


def _prune_candidate_sets(
    shingle_sets: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Drop sets that cannot reach the similarity threshold because too many of their shingles occur in no other set.

    This eliminates the large buckets that form when otherwise unrelated texts share a passage.
    """
    by_shingle = shingle_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_counts = (
        by_shingle.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("node")
        .count()
    )
    overlap_condition = (
        f"100 * (size - coalesce(count, 0)) >= {options.min_percent} * size"
    )
    return materialize(
        shingle_sets.join(unshared_counts, "node", "left")
        .where(overlap_condition)
        .select("node", "shingles"),
        "viable-sets",
    )


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the representative key (`leader`) for each `set_hash`, excluding single-row clusters."""
    node_roots = components.union(
        components.selectExpr("root AS node", "root").distinct()
    )
    members = (
        nodes.drop("buckets")
        .join(node_roots, "node", "left")
        .where("root IS NOT NULL OR fanout > 1")
    )
    members = materialize(
        members.withColumn("root", F.coalesce("root", "node")), "group-members"
    )
    clusters = members.groupBy("root").agg(
        F.min("first")["key"].alias("leader"), F.count("*").alias("fanout")
    )
    return skew_aware_join(
        members, materialize(clusters, "groups"), "root", "node"
    ).select("set_hash", "leader", "fanout")


def _compute_signature_batches(
    options: MinHashOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "text", arrays.BATCH_BYTES // 2):
        shingles, counts = minhash.compute_shingle_sets(
            batch["text"], options.shingle_words
        )
        signatures = minhash.compute_signatures(
            shingles, counts, options.bands * options.band_rows
        )
        buckets = minhash.compute_band_hashes(signatures, options.bands)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": counts,
                "set_hash": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, np.cumsum(counts[:-1]))
                ],
                "buckets": arrays.to_list_array(
                    buckets.ravel(), np.full(len(batch), options.bands)
                ),
            }
        )


def _shingle_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "text"):
        shingles, counts = minhash.compute_shingle_sets(batch["text"], length)
        yield batch.drop_columns("text").append_column(
            "shingles", arrays.to_list_array(shingles.view(np.int64), counts)
        )


def _compare_tile(min_percent: int, tile: pa.Table) -> pa.Table:
    shingle_sets = tile["shingles"].combine_chunks()
    roots = tile["root"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    intersection_sizes = minhash.compute_intersection_sizes(
        shingle_sets.flatten().to_numpy(), sizes
    )
    is_similar = 100 * intersection_sizes >= min_percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
    src, dst = np.nonzero(is_similar & (roots[:, None] < roots))
    return build_spanning_stars(roots[src], roots[dst])
