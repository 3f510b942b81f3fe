"""Tests for language identification and mixture estimation on unseen texts."""

import pytest

from barsignals.llm.language_id import fit_language_profiles, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(session):
    rows = [
        (language, generate_text(n, 300, language))
        for n, language in enumerate([*SYLLABLES, "en", "en"] * 4)
    ]
    rows += [(None, generate_text(1, 50)), ("de", None), ("xx", "12 !"), ("xx", "")]
    return fit_language_profiles(
        with_conflicting_columns(make_df(session, LABELLED_SCHEMA, rows).coalesce(2))
    )


def test_identifies_language_of_unseen_monolingual_texts(session, profiles):
    languages = list(SYLLABLES) * 20
    docs_df = make_documents(
        session,
        [
            (n, generate_text(100 + n, 3 + 5 * n, language))
            for n, language in enumerate(languages)
        ],
    )
    predictions = sorted(
        collect_tuples(
            identify_languages(docs_df, profiles).select(
                "doc_id", "lang_pred", "mixture.lang", "score"
            )
        )
    )
    assert [row[:3] for row in predictions] == [
        (n, language, [language]) for n, language in enumerate(languages)
    ]
    assert all(0.9 < score <= 1 for *_, score in predictions)


def test_estimates_proportions_and_ignores_single_foreign_word(session, profiles):
    mixtures = [
        {"de": 140, "en": 60},
        {"el": 100, "en": 60, "de": 40},
        {"en": 199, "el": 1},
    ]
    texts = [
        " ".join(
            generate_text(num_words, num_words, language)
            for language, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = sorted(
        identify_languages(
            make_documents(session, enumerate(texts)), profiles
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == ["de", "el", "en"]
    for row, mixture in zip(predictions, [*mixtures[:2], {"en": 200}]):
        assert dict(row.mixture) == pytest.approx(
            {language: num_words / 200 for language, num_words in mixture.items()},
            abs=0.03,
        )


def test_texts_without_letters_are_undetermined(session, profiles):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 😀 ́"), (2, "語")]
    predictions = collect_tuples(
        identify_languages(make_documents(session, rows), profiles)
    )
    expected_undetermined = [
        (n, not any(map(str.isalpha, text or ""))) for n, text in rows
    ]
    assert sort_rows(
        (n, language == "und") for n, language, _, _ in predictions
    ) == sort_rows(expected_undetermined)
    assert profiles.languages == ("de", "el", "en") and all(
        0 <= score <= 1 for _, _, score, _ in predictions
    )


def test_handles_empty_training_set_and_empty_input(session, profiles):
    empty_profiles = fit_language_profiles(make_df(session, LABELLED_SCHEMA, []))
    assert collect_tuples(
        identify_languages(make_documents(session, [(1, "text")]), empty_profiles)
    ) == [(1, "und", 0.0, [])]
    assert identify_languages(make_documents(session, []), profiles).isEmpty()
