"""Tests for the language model's token counts, normalization, gradients and gains on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barsignals.llm import log_bilinear
from barsignals.llm.frames import BROADCAST_BYTES_OPTION
from barsignals.llm.language_model import (
    LanguageModelOptions,
    fit_language_model,
    score_texts,
)
from barsignals.operators.skew import CHUNK_ROWS_OPTION
from barsignals.session import session_options
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    reference_tokenize,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples

TRAINING_ROWS = [
    (n, generate_text(n, 400, language))
    for n, language in enumerate(list(SYLLABLES) * 40)
] + EDGE_CASE_ROWS
HELD_OUT_ROWS = [
    (n, generate_text(n, 200, language))
    for n, language in enumerate(SYLLABLES, start=500)
]
# A low common_tokens limit forces most token lookups through the join.
OPTIONS = LanguageModelOptions(common_tokens=100, phases=2, step_tokens=256)


@pytest.fixture(scope="module")
def model(session):
    return fit_language_model(make_documents(session, TRAINING_ROWS), OPTIONS)


def tokenize(text: str | None) -> list[str | None]:
    return [*reference_tokenize(text, lower=True), None]


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES_OPTION: "0", CHUNK_ROWS_OPTION: "5"}],
    ids=["sent", "salted"],
)
def test_counts_and_base_scores_match_python_reference(session, model, limits):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    total = counts.total()
    expected = [
        (doc_id, len(tokens), sum(token in counts for token in tokens), total)
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, text in EDGE_CASE_ROWS + HELD_OUT_ROWS
        for tokens in [tokenize(text)]
    ]
    with session_options(session, limits):
        scored_rows = collect_tuples(
            score_texts(make_documents(session, EDGE_CASE_ROWS + HELD_OUT_ROWS), model)
        )
    assert_same_rows([row[:5] for row in scored_rows], expected)
    assert all(-math.inf < score < 0 for *_, score, _ in scored_rows)


def test_context_improves_scores_on_held_out_texts_but_not_shuffled_multilingual_text(
    session, model
):
    words = [word for _, text in HELD_OUT_ROWS for word in text.split()]
    shuffled_text = " ".join(np.random.default_rng(0).permutation(words))
    scored_df = score_texts(
        make_documents(session, [*HELD_OUT_ROWS, (0, shuffled_text)]), model
    )
    gains = dict(
        collect_tuples(
            scored_df.selectExpr("doc_id", "(score - base_score) / n_tokens")
        )
    )
    # Knowing a word's language gains at most -log10 of its corpus share. The long edge-case row raises the English share.
    max_gains = {500: -math.log10(0.6), 501: -math.log10(0.2), 502: -math.log10(0.2)}
    assert gains.pop(0) < 0 and all(
        gain > max_gains[n] / 3 for n, gain in gains.items()
    )


def test_probabilities_sum_to_one_over_vocabulary_and_one_unknown_per_shared_unit(
    model,
):
    network = model.network
    counts = model.counts.toArrow()
    units = network.units.outputs(pa.concat_arrays(counts["token"].chunks))
    units = np.append(units, np.arange(OPTIONS.output_units // 2, OPTIONS.output_units))
    weights = np.append(
        counts["count"].to_numpy() + 1, np.ones(OPTIONS.output_units // 2)
    )
    contexts = np.tile([5, 1500, 40], (len(units), 1))
    unit_probs = np.exp(
        log_bilinear.log_probabilities(
            network.parameters, network.noise, contexts, units
        )
    )
    assert (unit_probs * weights / network.masses[units]).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_contrastive_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_params = log_bilinear.initialize_parameters(6, 5, 2, 3)
    weights = rng.normal(size=log_bilinear.flatten(initial_params).size)
    contexts = rng.integers(0, 6, (7, 2))
    targets = rng.integers(0, 5, 7)
    noise_samples = np.array([0, 3, 3, 4])

    def log_likelihood(flat_params: np.ndarray) -> float:
        params = log_bilinear.unflatten_parameters(initial_params, flat_params)
        logits = (
            params.inputs[contexts].reshape(7, -1) @ params.positions @ params.outputs.T
            + params.biases
            - np.log(len(noise_samples))
        )
        return (
            -np.logaddexp(0, -logits[np.arange(7), targets]).sum()
            - np.logaddexp(0, logits[:, noise_samples]).sum()
        )

    numeric_grads = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    analytic_grads = log_bilinear.contrastive_gradients(
        log_bilinear.unflatten_parameters(initial_params, weights),
        contexts,
        targets,
        noise_samples,
    )
    assert log_bilinear.flatten(analytic_grads) == pytest.approx(
        numeric_grads, abs=1e-5
    )


def test_all_tokens_are_unknown_with_empty_training_set(session):
    empty_model = fit_language_model(
        make_documents(session, []), LanguageModelOptions(phases=1)
    )
    ((*baseline_fields, score, _),) = collect_tuples(
        score_texts(make_documents(session, [(1, "two words")]), empty_model)
    )
    assert baseline_fields == [1, 3, 0, 0, 0.0] and score == pytest.approx(
        -3 * math.log10(256)
    )
    assert score_texts(make_documents(session, []), empty_model).isEmpty()
