"""Test that Bloom filters have no false negatives, have few false positives and preserve join results."""

import pytest
from pyspark.sql import functions as F

from barsignals.llm.frames import (
    BROADCAST_BYTES_OPTION,
    select_keyed_texts,
    prefiltered_join,
    anti_join_docs,
)
from barsignals.sources.sieves import PAGE_BYTES, BloomFilter
from tests.llm.conftest import LOW_PARALLELISM_OPTIONS
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
)
from tests.support import new_session, collect_tuples

MEMBER_ROWS = (
    [(n, f"listed {n}") for n in range(1500)] + EDGE_CASE_ROWS[:2] + EDGE_CASE_ROWS[-6:]
)
NON_MEMBER_ROWS = [(n, f"other {n}") for n in range(1500)] + EDGE_CASE_ROWS[2:-6]


@pytest.fixture(scope="module")
def sieving(spark):
    """Return a session whose broadcast limit fits a Bloom filter of the member keys, but not the keys themselves."""
    broadcast_conf = {
        BROADCAST_BYTES_OPTION: str(2 * PAGE_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return new_session(spark, LOW_PARALLELISM_OPTIONS | broadcast_conf)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(session):
    df = session.range(0, 50_000, 1, 2)
    bloom_filter = BloomFilter.of(df.where("id < 5000"), "id", max_bytes=1 << 20)
    match_counts = dict(
        collect_tuples(
            bloom_filter.passing(df, df["id"]).groupBy(F.col("id") < 5000).count()
        )
    )
    assert match_counts[True] == 5000 and match_counts[False] < 45_000 / 100


def test_bloom_filter_is_built_only_if_it_fits_max_bytes(session):
    keys_df = session.range(0, 5000, 1, 2)
    assert BloomFilter.of(keys_df, "id", max_bytes=6 * PAGE_BYTES).pages.count() == 6
    assert BloomFilter.of(keys_df, "id", max_bytes=4 * PAGE_BYTES) is None


def test_prefiltered_join_and_anti_join_return_exact_results(sieving, capsys):
    docs_df = make_documents(sieving, MEMBER_ROWS + NON_MEMBER_ROWS)
    keys_df = (
        select_keyed_texts(make_documents(sieving, MEMBER_ROWS))
        .select("key")
        .distinct()
    )
    matched_df = prefiltered_join(select_keyed_texts(docs_df), keys_df, "key")
    unmatched_df = anti_join_docs(docs_df, keys_df)
    assert sort_rows(
        collect_tuples(matched_df.select("key.doc_id", "text"))
    ) == sort_rows((doc_id, text or "") for doc_id, text in MEMBER_ROWS)
    assert sort_rows(collect_tuples(unmatched_df)) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in NON_MEMBER_ROWS
    )
    for result_df in (matched_df, unmatched_df):
        result_df.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
