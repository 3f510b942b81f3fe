"""Tests for near-duplicate detection against brute force, and for MinHash signatures against exact Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barsignals.llm import minhash
from barsignals.llm.graphs import find_connected_components
from barsignals.llm.near_duplicates import MinHashOptions, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    reference_tokenize,
    generate_text,
)
from tests.support import make_df, collect_tuples


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def make_near_duplicate(seed: int) -> str:
    """Generate a random variant of a fixed text. Most pairs of variants fall below the similarity threshold."""
    rng = random.Random(seed)
    words = generate_text(1, 150).split()
    for position in rng.sample(range(0, 150, 10), rng.randint(1, 5)):
        words[position] = "changed"
    return " ".join(words)


TEXTS = [
    *(make_near_duplicate(n) for n in range(60)),
    *[generate_text(2, 40), generate_text(2, 40).upper().replace(" ", "\n ")] * 10,
    *(numbered_words(8 * n, 8 * n + 104) for n in range(12)),
    *(numbered_words(1000, stop) for stop in (1104, 1084)),
    *(numbered_words(2000, stop) for stop in (2104, 2083)),
    *(f"{generate_text(3, 60)} {generate_text(n, 20)}" for n in range(200, 220)),
    *("two words", "Two Words", "two words more", "É", "é"),
]
ROWS = [
    *zip(random.Random(0).sample(range(1000), len(TEXTS)), TEXTS),
    (None, generate_text(2, 40)),
    *EDGE_CASE_ROWS,
]


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    tokenized_texts = [reference_tokenize(text, lower=True) for _, text in rows]
    shingle_sets = [
        (
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized_texts
    ]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = {
        group: [
            n
            for (n, _), row_group in zip(rows, groups)
            if row_group == group and n is not None
        ]
        for group in groups
    }
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return [
        (n, len(shingles), min_id, n == min_id)
        for (n, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_duplicate_groups_match_brute_force(cramped):
    result_df = find_near_duplicates(
        make_documents(cramped, ROWS), MinHashOptions(block_sets=6)
    )
    assert sort_rows(collect_tuples(result_df)) == sort_rows(
        reference_duplicate_groups(ROWS)
    )


def test_empty_input_returns_no_rows(session):
    assert find_near_duplicates(make_documents(session, [])).isEmpty()


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    starts = range(0, 100 * size, size)
    texts = [
        numbered_words(start, start + count)
        for start in starts
        for count in (size, size * 4 // 5)
    ]
    signatures = minhash.compute_signatures(
        *minhash.compute_shingle_sets(pa.array(texts), 1), bins=240
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.015)
    bands = minhash.compute_band_hashes(signatures, 40)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_merges_connected_components_across_tasks(session):
    edges_df = make_df(
        session, "node bigint, root bigint", [(n, n + 2) for n in range(8)]
    )
    assert sorted(
        collect_tuples(find_connected_components(edges_df, task_edges=5))
    ) == [(n, n % 2) for n in range(2, 10)]
