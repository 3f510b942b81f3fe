"""Tests that boilerplate lines, including those with variable fields, are removed and all other text is preserved."""

import pytest

from barsignals.llm.line_templates import TemplateOptions, drop_template_lines
from barsignals.llm.near_duplicates import MinHashOptions
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
)
from tests.support import collect_tuples

PASSAGE = generate_text(1, 80)


def test_removes_only_recurring_template_lines(cramped):
    cases = [
        (
            f"Posted by {generate_text(n, 3).replace(' ', '')} on {n} May\n{body}\n\n  All rights\treserved\r",
            f"{body}\n",
            2,
        )
        for n in range(12)
        for body in [f"Posted by {generate_text(100 + n, 4)}"]
    ]
    cases += [
        (
            f"{generate_text(n, 9)}\n{PASSAGE}\n{n} readers like this",
            generate_text(n, 9),
            2,
        )
        for n in (20, 21, 22)
    ]
    cases += [("All rights reserved", "", 1), (f"{PASSAGE}xyz\nrest", "rest", 1)]
    unchanged_texts = [
        *(f"Only two texts have this line\n{generate_text(n, 9)}" for n in (30, 31)),
        *[f"{generate_text(32, 9)}\n{generate_text(33, 9)}"] * 5,
        "One text repeats this\n" * 5,
        *(f"{n} {n + 1} {n + 2}" for n in range(5)),
        "all rights reserved",
    ]
    cases += [(text, text, 0) for text in unchanged_texts]
    rows = (
        [(n, text) for n, (text, _, _) in enumerate(cases)]
        + [(None, cases[0][0])] * 2
        + EDGE_CASE_ROWS
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)] + [
        (None, *cases[0][1:])
    ] * 2
    expected += [(n, text, 0) for n, text in EDGE_CASE_ROWS]

    result_df = drop_template_lines(
        make_documents(cramped, rows).selectExpr("*", "-1 AS n_dropped_lines")
    )
    assert sort_rows(collect_tuples(result_df)) == sort_rows(
        (n, text, *CONFLICTING_COLUMNS, count) for n, text, count in expected
    )


@pytest.mark.parametrize("near_copies", [None, MinHashOptions()])
def test_keeps_shared_passage_only_in_first_text_unless_near_duplicates_are_exempt(
    session, near_copies
):
    passage = generate_text(2, 51)
    short_passage = generate_text(3, 50)
    footer = generate_text(4, 40)
    first_text = f"{generate_text(5, 30)}\n{passage}"
    cases = [
        *((n, first_text, first_text) for n in (1, 9)),
        *(
            (n, f"{passage}\n{generate_text(6, 30)}", generate_text(6, 30))
            for n in (None, 2)
        ),
        *(
            (
                n,
                f"{short_passage}\n{generate_text(n, 30)}\n{footer}",
                f"{short_passage}\n{generate_text(n, 30)}",
            )
            for n in (13, 14)
        ),
        (20, f"{PASSAGE}\nOne ending", f"{PASSAGE}\nOne ending"),
        (
            21,
            f"{PASSAGE}\nAnother\n{footer}",
            f"{PASSAGE}\nAnother" if near_copies else "Another",
        ),
    ]
    docs_df = make_documents(session, [(n, text) for n, text, _ in cases])
    result_df = drop_template_lines(docs_df, TemplateOptions(near_copies=near_copies))
    assert sort_rows(collect_tuples(result_df.select("doc_id", "text"))) == sort_rows(
        (n, text) for n, _, text in cases
    )


def test_empty_input_returns_no_rows(session):
    assert drop_template_lines(make_documents(session, [])).isEmpty()
