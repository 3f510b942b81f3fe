"""Tests for joins on skewed keys."""

import pytest

from barsignals.llm.frames import skew_aware_join, prefiltered_join
from tests.llm.corpora import sort_rows
from tests.support import collect_tuples


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(cramped, how, capsys):
    skewed_df = cramped.range(0, 300, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id) AS name", "id"
    )
    lookup_df = (
        skewed_df.where("name != 1")
        .groupBy("name")
        .count()
        .selectExpr("*", "count AS fanout")
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, "name", "id", how)
    assert sort_rows(collect_tuples(joined_df)) == sort_rows(
        collect_tuples(skewed_df.join(lookup_df.drop("fanout"), "name", how))
    )
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out


def test_prefiltered_join_salts_skewed_key(cramped, capsys):
    skewed_df = cramped.range(0, 300, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id) AS name", "struct(id) AS place"
    )
    joined_df = prefiltered_join(
        skewed_df, cramped.range(0, 3, 1, 1).toDF("name"), "name", salt="place"
    )
    assert sorted(collect_tuples(joined_df.select("place.id"))) == [
        (n,) for n in range(300) if n < 3 or n % 3 == 0
    ]
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out
