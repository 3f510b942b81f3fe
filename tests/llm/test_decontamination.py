"""Tests for decontamination against a brute-force comparison of every window with every benchmark item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barsignals.llm.decontamination import (
    DecontaminationOptions,
    find_contamination,
    join_within_hamming_radius,
)
from barsignals.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_same_rows, make_df, collect_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the following statements is true"
BENCHMARK_ITEMS = [
    (0, generate_text(100, 20)),
    (0, generate_text(100, 20)),
    (1, generate_text(101, 90)),
    (2, f"{QUESTION}? {generate_text(102, 12)}"),
    (3, f"{QUESTION}? {generate_text(103, 12)}"),
    (4, "Three unusual words"),
    (5, "so it goes " * 8),
    (6, "?!"),
    (7, None),
    (None, generate_text(108, 15)),
]


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "changed" if n in positions else word for n, word in enumerate(text.split())
    )


ROWS = [
    (0, generate_text(100, 20)),
    (1, f"{generate_text(1, 3000)} {generate_text(100, 20)}"),
    (
        2,
        "%%% \n".join(
            f"{generate_text(100, 20)} {generate_text(2, 30)}".upper().split()
        ),
    ),
    (
        3,
        f"{generate_text(3, 40)} {replace_words(generate_text(101, 90), 45)} {generate_text(4, 40)}",
    ),
    (
        4,
        f"{generate_text(3, 40)} {replace_words(generate_text(101, 90), 20, 45, 70)} {generate_text(4, 40)}",
    ),
    (
        5,
        f"{generate_text(5, 10)} {replace_words(generate_text(100, 20), 0)} {generate_text(6, 200)} {QUESTION} {generate_text(103, 12)}",
    ),
    (6, f"{QUESTION}? {generate_text(7, 50)}"),
    (7, "Just three unusual words, and three unusual ones"),
    (8, "so it goes " * 100),
    (9, "so it goes " * 5),
    (10, generate_text(108, 15)),
    *[(11, f"{generate_text(11, 5)} {generate_text(100, 20)}")] * 8,
    (12, generate_text(101, 88)),
    (13, generate_text(101, 90).split(maxsplit=2)[2]),
    (14, generate_text(101, 75)),
    (15, " ".join(text or "" for _, text in BENCHMARK_ITEMS * 4)),
    (None, generate_text(101, 90)),
    *EDGE_CASE_ROWS,
]


def find_closest_items(text: str | None) -> list[tuple[float, int, int | None]]:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (raw_text or "").lower())

    def make_shingles(tokens: list[str], width: int) -> list[tuple]:
        return list(zip(*(tokens[n:] for n in range(width))))

    items = {
        n: Counter(make_shingles(terms, min(len(terms), 5)))
        for n, item in BENCHMARK_ITEMS
        if (terms := tokenize(item))
    }
    spans = {
        n: set(make_shingles(make_shingles(tokenize(item), 5), 9))
        for n, item in BENCHMARK_ITEMS
    }
    item_frequency = Counter(shingle for item in items.values() for shingle in item)

    def sum_weights(bag: Counter) -> int:
        return sum(
            count * math.ceil(100 / (1 + math.log(item_frequency[shingle] or 1)))
            for shingle, count in bag.items()
        )

    best_matches = []
    for item_id, item in items.items():
        size = item.total()
        terms = make_shingles(
            [*tokenize(text), *(f"unrelated{n}" for n in range(size))],
            len(next(iter(item))),
        )
        starts = range(len(terms) - size + 1) if item.keys() & terms else []
        windows = ((Counter(terms[start : start + size]), start) for start in starts)
        best_window = min(
            (
                (-sum_weights(bag & item) / sum_weights(bag | item), start)
                for bag, start in windows
            ),
            default=(0, 0),
        )
        quotes = (
            (Counter(span), start)
            for start, span in enumerate(make_shingles(terms, 9))
            if span in spans[item_id]
        )
        matches = [best_window] * (best_window[0] <= -0.8) + [
            (-sum_weights(bag) / sum_weights(item), start) for bag, start in quotes
        ]
        best_matches += [(*min(matches), item_id)] if matches else []
    return sorted(best_matches)


@pytest.mark.parametrize(
    ("limits", "passage_starts"), [("cramped", 512), ("session", 7)]
)
def test_contamination_matches_brute_force(request, limits, passage_starts):
    spark = request.getfixturevalue(limits)
    options = DecontaminationOptions(passage_starts=passage_starts)
    expected = [
        (
            (n, True, len(matches), matches[0][2], -matches[0][0], matches[0][1])
            if matches
            else (n, False, 0, None, 0.0, None)
        )
        for n, text in ROWS
        for matches in [find_closest_items(text)]
    ]
    full_match_ids = {0, 1, 2, 3, 5, 7, 8, 10, 11, 12, 13, 15, None}
    partial_match_ids = {4, 9, 14}
    assert {
        n for n, *_, similarity, _ in expected if similarity >= 0.8
    } == full_match_ids
    assert {
        n for n, contaminated, *_ in expected if contaminated
    } == full_match_ids | partial_match_ids
    result_df = find_contamination(
        make_documents(spark, ROWS),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        options,
    )
    assert_same_rows(collect_tuples(result_df), expected)


def test_detects_any_thirteen_consecutive_item_words_but_not_twelve(session):
    item_words = generate_text(101, 90).split()
    quotes = [
        item_words[start : start + length]
        for length in (12, 13)
        for start in range(len(item_words) - length + 1)
    ]
    rows = [
        (n, f"just before {' '.join(quote)} afterwards")
        for n, quote in enumerate(quotes)
    ]
    result_df = find_contamination(
        make_documents(session, rows),
        make_df(session, BENCHMARK_SCHEMA, [(1, " ".join(item_words))]),
    )
    expected = [
        (n, 1, 2) if len(quote) == 13 else (n, None, None)
        for n, quote in enumerate(quotes)
    ]
    assert (
        sorted(collect_tuples(result_df.select("doc_id", "item_id", "first_word")))
        == expected
    )


def test_counts_all_concatenated_items_of_varying_length(session):
    items = [(n, generate_text(200 + n, 20 + n)) for n in range(60)]
    docs_df = make_documents(session, [(1, " ".join(text for _, text in items))])
    assert collect_tuples(
        find_contamination(docs_df, make_df(session, BENCHMARK_SCHEMA, items))
    ) == [(1, True, 60, 0, 1.0, 0)]


def test_verifies_distinct_passages_in_small_partitions_without_broadcast(
    session, monkeypatch
):
    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        if purpose == "verified":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            rows_per_file.extend(
                count
                for _, count in collect_tuples(
                    materialized_df.groupBy(F.input_file_name()).count()
                )
            )
        return materialized_df

    plans = []
    rows_per_file = []
    item = generate_text(101, 60)
    monkeypatch.setattr("barsignals.llm.decontamination.materialize", materialize_spy)
    rows = [(n, f"before{n} {item} after{n}") for n in range(1500)]
    result_df = find_contamination(
        make_documents(session, rows), make_df(session, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert sorted(collect_tuples(result_df)) == [
        (n, True, 1, 1, 1.0, 1) for n, _ in rows
    ]
    assert sum(rows_per_file) == len(rows) and max(rows_per_file) < 400
    assert not any("BroadcastHashJoin [passage" in plan for plan in plans)


def test_hamming_join_returns_each_fingerprint_within_radius_once(session):
    rng = random.Random(7)
    options = DecontaminationOptions()
    item_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), count) for count in range(24) for _ in range(10)]
    # Consecutive bit flips are spread evenly across the blocks, which is the worst case.
    bit_flips += [
        range(start, start + count)
        for start in range(40)
        for count in (options.radius, options.radius + 1)
    ]
    fingerprint_rows = [
        (n, 9, (item_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63)
        for n, bits in enumerate(bit_flips)
    ]
    windows_df = make_df(
        session, "n int, size int, fingerprint bigint", fingerprint_rows
    )
    items_df = make_df(
        session,
        "size int, item_print bigint",
        [(9, item_fingerprint - 2**63), (8, item_fingerprint - 2**63)],
    )
    actual = sorted(
        collect_tuples(
            join_within_hamming_radius(windows_df, items_df, options).select("n")
        )
    )
    assert actual == [
        (n,) for n, bits in enumerate(bit_flips) if len(bits) <= options.radius
    ]


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS[:1]), (ROWS[:2], [])])
def test_empty_documents_or_benchmark_yield_no_contamination(session, rows, items):
    result_df = find_contamination(
        make_documents(session, rows), make_df(session, BENCHMARK_SCHEMA, items)
    )
    assert sorted(collect_tuples(result_df.select("doc_id", "contaminated"))) == [
        (n, False) for n, _ in rows
    ]
