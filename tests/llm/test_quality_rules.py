"""Test text metrics against a pure-Python reference and the label model against known accuracies."""

import random
from collections import Counter

import pytest

from barsignals.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    reference_tokenize,
    generate_text,
)
from tests.support import collect_tuples

CLEAN_DOCS = [(n, generate_text(n, 80 + n)) for n in range(40)]
# The prices in this document cause one rule to vote BAD.
PRICE_LIST = (40, " ".join(f"{generate_text(n, 8)}. ${n}" for n in range(10)))
JUNK_DOCS = [
    (100, "### ".join(generate_text(100, 90).split())),
    (101, "!! ".join(generate_text(101, 90).upper().split())),
    (
        102,
        " | ".join(word for word in generate_text(102, 120).split() if len(word) > 4),
    ),
    (103, "again " * 90),
]
REPETITIVE_DOCS = [
    (200, "a b c x a b c y a b"),
    (201, "a a a a"),
    (202, "one\n\n \none\none \n\none"),
    (203, " ".join(random.Random(2).choices("abcdef", k=300))),
    (
        204,
        f"{generate_text(204, 25)} {generate_text(205, 50)} {generate_text(204, 25)}",
    ),
    (
        205,
        f"{generate_text(204, 25)} {generate_text(205, 49)} {generate_text(204, 25)}",
    ),
    (206, generate_text(206, 49)),
    (207, generate_text(207, 50)),
]
ROWS = [*CLEAN_DOCS, PRICE_LIST, *JUNK_DOCS, *REPETITIVE_DOCS, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def judged(session):
    return apply_quality_rules(make_documents(session, ROWS))


def reference_quality_metrics(text: str | None) -> tuple:
    words = reference_tokenize(text)
    lines = [line for line in (text or "").split("\n") if reference_tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_reference(judged):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert sort_rows(collect_tuples(judged.select(*columns))) == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in ROWS
    )


def test_drops_junk_and_tolerates_single_bad_vote(judged):
    rows_by_id = {row.doc_id: row for row in judged.collect()}
    assert (
        all(rows_by_id[doc_id].kept for doc_id, _ in [*CLEAN_DOCS, PRICE_LIST])
        and BAD in rows_by_id[PRICE_LIST[0]].votes
    )
    assert not any(rows_by_id[doc_id].kept for doc_id, _ in JUNK_DOCS)
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    assert set(rows_by_id[9001].votes) == {ABSTAIN}


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(5)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    true_labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=40_000)
    vote_counts = Counter(
        tuple(
            rng.choices([label, -label, ABSTAIN], [accuracy, 1 - accuracy, 0.3])[0]
            for accuracy in accuracies
        )
        for label in true_labels
    )
    model = fit_label_model(vote_counts)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


def test_text_metrics_plan_has_no_python_udf_or_shuffle(session, capsys):
    compute_text_metrics(make_documents(session, CLEAN_DOCS)).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_input_returns_no_rows(session):
    assert apply_quality_rules(make_documents(session, [])).isEmpty()
