"""Language identification for documents that may be multilingual.

Each language is modelled as a distribution over hashed byte n-grams of words, counted across all labelled documents.
Each word in a document is assumed to come from one of its languages. Expectation-maximisation estimates the mixture
weights, and languages are added greedily while they improve the likelihood by more than a penalty (based on Lui, Lau
and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014). Document text is
never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm import arrays
from barsignals.llm.frames import limit_arrow_batch_size, select_texts

UNDETERMINED = "und"
NGRAM_HASH_BITS = 16
NUM_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
MAX_NGRAM_LENGTH = 4
SMOOTHING = 0.1
# Caps the model, which stores one value per language and n-gram bucket, at 64 MB.
MAX_LANGUAGES = 256
# Caps the odds that one word contributes against a language, so a name or a typo can't outweigh a sentence.
MAX_WORD_ODDS = 1e4
EM_STEPS = 12
# Batch size limit for likelihood computation, measured as languages times bytes of text.
CELLS_PER_BATCH = 16 << 20

OUTPUT_SCHEMA = "doc_id long, lang_pred string, score double, mixture array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in alphabetical order, with one row of n-gram log-probabilities per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's likelihood in each language, relative to its most likely language."""
        log_likelihoods = np.zeros((len(self.languages), len(words)), np.float32)
        for ngrams, counts in _hash_char_ngrams(words):
            for total, profile in zip(log_likelihoods, self.log_probabilities):
                total += arrays.segment_sums(profile.take(ngrams), counts)
        # N-grams of different lengths cover the same bytes, so average their log-likelihoods.
        relative = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)) / MAX_NGRAM_LENGTH
        )
        return np.maximum(relative, 1 / MAX_WORD_ODDS)


@dataclass(frozen=True)
class WordLikelihoods:
    """Likelihoods of each document's distinct words, stored contiguously by document.

    Attributes:
        likelihoods: A matrix with one row per language and one column per word.
        repeats: The frequency of each word within its document.
        counts: The number of columns for each document, at least 1.
    """

    likelihoods: np.ndarray
    repeats: np.ndarray
    counts: np.ndarray

    def of(self, doc_mask: np.ndarray) -> WordLikelihoods:
        word_mask = np.repeat(doc_mask, self.counts)
        return WordLikelihoods(
            self.likelihoods.compress(word_mask, axis=1),
            self.repeats[word_mask],
            self.counts[doc_mask],
        )

    def total(self, per_word: np.ndarray | float) -> np.ndarray:
        return arrays.segment_sums(per_word * self.repeats, self.counts)

    def fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit each document's mixture weights over its allowed languages, returning weights and log-likelihoods."""
        weights = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
        for _ in range(EM_STEPS):
            joint = self._joint(weights)
            joint *= self.repeats / joint.sum(axis=0)
            expected_counts = arrays.segment_sums(joint, self.counts)
            weights = expected_counts / expected_counts.sum(axis=0)
            # Flush tiny weights to zero before they become subnormal floats, which make arithmetic very slow.
            weights[weights < 1e-12] = 0
        return weights, self.total(
            np.log(self._joint(weights).sum(axis=0), dtype=np.float64)
        )

    def _joint(self, weights: np.ndarray) -> np.ndarray:
        joint = np.repeat(weights, self.counts, axis=1)
        joint *= self.likelihoods
        return joint


def fit_language_profiles(labelled_docs: DataFrame) -> LanguageProfiles:
    """Fit profiles from the n-gram counts of all (`text`, `lang`) rows, ignoring those with no language or letters."""
    limit_arrow_batch_size(labelled_docs.sparkSession)
    rows = labelled_docs.select(F.col("lang").cast("string"), "text").dropna()
    if rows.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different languages")
    partial_counts = rows.mapInArrow(
        _count_ngrams, "lang string, gram int, count double"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    language_indices = pc.index_in(
        ngram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), NUM_NGRAM_BUCKETS))
    counts[language_indices, ngram_counts["gram"].to_numpy()] = ngram_counts[
        "count"
    ].to_numpy()
    # Interpolate with a uniform distribution so that an n-gram unseen in training is equally likely in all languages.
    smoothed = (1 - SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / NUM_NGRAM_BUCKETS
    return LanguageProfiles(tuple(languages), np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 2.0
) -> DataFrame:
    """Return each document's `doc_id`, primary language `lang_pred`, `score` from 0 to 1, and language `mixture`.

    The mixture lists the document's languages and their word shares in descending order, with ties broken
    alphabetically. Each additional language must improve the log-likelihood by `penalty * log(1 + word count)`.
    The score is the primary language's share times the probability that the best single language is in the mixture.
    If the text is null or has no letters, or the profiles are empty, the result is `und`, score 0 and an empty mixture.
    Returns one row per input row, even for null or duplicate IDs. Other columns are ignored; empty input is allowed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return select_texts(docs).mapInArrow(
        partial(_identify_language_batches, profiles, penalty), OUTPUT_SCHEMA
    )


def select_mixtures(
    word_likelihoods: WordLikelihoods, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture weights (0 for unselected languages) and the confidence in the selected set.

    Candidates are tried in descending order of their weight in a mixture fitted over all languages.
    """
    monolingual_loglik = word_likelihoods.total(
        np.log(word_likelihoods.likelihoods)
    ).astype(np.float64)
    language_indices = np.arange(len(monolingual_loglik))[:, None]
    selected = language_indices == monolingual_loglik.argmax(axis=0)
    weights = selected.astype(np.float64)
    best_loglik = monolingual_loglik.max(axis=0)
    min_gain = penalty * np.log1p(word_likelihoods.total(1.0))
    # The log-likelihood has an upper bound of 0, reached by assigning every word its most likely language.
    active = best_loglik + min_gain < 0
    full_mixture_weights = np.zeros_like(weights)
    full_mixture_weights[:, active] = word_likelihoods.of(active).fit(
        np.ones_like(selected[:, active])
    )[0]
    while (
        active := active & (best_loglik + min_gain < 0) & ~selected.all(axis=0)
    ).any():
        candidate = selected | (
            language_indices
            == np.where(selected, -1, full_mixture_weights).argmax(axis=0)
        )
        fitted_weights, loglik = word_likelihoods.of(active).fit(candidate[:, active])
        improved = loglik > (best_loglik + min_gain)[active]
        active[np.flatnonzero(active)] = improved
        selected[:, active], weights[:, active], best_loglik[active] = (
            candidate[:, active],
            fitted_weights[:, improved],
            loglik[improved],
        )
    odds = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
    return weights / weights.sum(axis=0), (odds * selected).sum(axis=0) / odds.sum(
        axis=0
    )


def _identify_language_batches(
    profiles: LanguageProfiles, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *profiles.languages])
    for batch in arrays.split_batches_by_size(
        batches, "text", min(arrays.BATCH_BYTES, CELLS_PER_BATCH // len(labels))
    ):
        weights = np.zeros((len(batch), len(labels)))
        confidence = np.zeros(len(batch))
        words = _extract_alphabetic_words(batch["text"])
        if profiles.languages and len(words.codes):
            has_words = words.counts > 0
            mixtures, confidence[has_words] = select_mixtures(
                _compute_word_likelihoods(words, profiles), penalty
            )
            weights[has_words, 1:] = mixtures.T
        order = np.argsort(-weights, axis=1, kind="stable")
        sorted_weights = np.take_along_axis(weights, order, axis=1)
        components = pa.StructArray.from_arrays(
            [
                labels.take(order[sorted_weights > 0]),
                sorted_weights[sorted_weights > 0],
            ],
            ["lang", "share"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(order[:, 0]),
                "score": np.minimum(sorted_weights[:, 0] * confidence, 1),
                "mixture": arrays.to_list_array(
                    components, (sorted_weights > 0).sum(axis=1)
                ),
            }
        )


def _compute_word_likelihoods(
    words: arrays.TokenizedBatch, profiles: LanguageProfiles
) -> WordLikelihoods:
    """Compute word likelihoods for the documents that contain at least one word."""
    doc_word_keys, frequencies = np.unique(
        words.owners.astype(np.int64) << 32 | words.codes, return_counts=True
    )
    counts = np.bincount(doc_word_keys >> 32)
    likelihoods = profiles.word_likelihoods(words.distinct).take(
        doc_word_keys & 0xFFFFFFFF, axis=1
    )
    return WordLikelihoods(
        likelihoods, frequencies.astype(np.float32), counts[counts > 0]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(partial(np.zeros, NUM_NGRAM_BUCKETS))
    for batch in arrays.split_batches_by_size(batches, "text"):
        for language in batch["lang"].unique():
            words = _extract_alphabetic_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            frequencies = np.bincount(words.codes, minlength=len(words.distinct))
            for ngrams, counts in _hash_char_ngrams(words.distinct):
                totals[language.as_py()] += np.bincount(
                    ngrams, np.repeat(frequencies, counts), NUM_NGRAM_BUCKETS
                )
    for language, total in totals.items():
        buckets = np.flatnonzero(total).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "gram": buckets,
                "count": total[buckets],
            }
        )


def _extract_alphabetic_words(texts: pa.Array) -> arrays.TokenizedBatch:
    """Return the words that contain a letter, lowercased and stripped of everything but letters and combining marks."""
    words = arrays.split_words(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\p{L}\p{M}]+", ""
    ).dictionary_encode()
    codes = cleaned.indices.to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(cleaned.dictionary, r"\p{L}").to_numpy(
        zero_copy_only=False
    )[codes]
    return arrays.TokenizedBatch(
        cleaned.dictionary,
        codes[has_letter],
        arrays.segment_offsets(has_letter)[words.offsets],
    )


def _hash_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashed byte n-grams of the space-padded words and the n-gram count per word."""
    data, offsets = arrays.strings_to_bytes(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    sizes = np.diff(offsets)
    bytes_left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    packed = np.zeros(len(data), np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        packed = packed << np.uint32(8) | np.roll(data, 1 - length)
        ngrams = packed[bytes_left >= length] * np.uint32(0x9E3779B1) >> np.uint32(
            32 - NGRAM_HASH_BITS
        )
        yield ngrams.astype(np.intp), np.maximum(sizes - length + 1, 0)
