"""Text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by its
log-count ratio between the two classes (Wang and Manning, "Baselines and Bigrams", 2012), and a linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008). Training uses a bounded sample of the labelled
rows; scoring is a single pass over all texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm import arrays
from barsignals.llm.frames import limit_arrow_batch_size, select_texts, workspace
from barsignals.sources.scratch import materialize

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
# Word shapes collapse runs of uppercase letters, other letters and digits to A, a and 0 respectively.
SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)
# Maps the margins -1, 0 and 1 to the scores 0.05, 0.5 and 0.95.
SCORE_SLOPE = 3.0
ACCEPT_THRESHOLD = 0.5


@dataclass(frozen=True)
class ClassifierOptions:
    """Training options for the classifier.

    Attributes:
        max_rows: Maximum number of labelled rows to train on, sampled by a hash of their id.
        max_indicators: Maximum total number of n-gram indicators in the sample. Each takes 4 bytes during training.
        smoothing: Additive smoothing applied to every n-gram count in each class.
        cost: The SVM's C parameter: the weight of the hinge loss relative to the L2 penalty.
        max_epochs: Maximum number of coordinate descent passes.
        tolerance: Training stops once no projected gradient exceeds this value.
    """

    max_rows: int = 20_000
    max_indicators: int = 12_000_000
    smoothing: float = 1.0
    cost: float = 1.0
    max_epochs: int = 30
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: per-feature log-count ratios and weights, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, counts = extract_features(texts)
        feature_values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(arrays.segment_sums(feature_values**2, counts))
        dot_products = arrays.segment_sums(
            feature_values * self.weights[features], counts
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return (1 + np.tanh(SCORE_SLOPE * margins / 2)) / 2


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, options: ClassifierOptions = ClassifierOptions()
) -> QualityModel:
    """Fit a model to the documents that `labels` (`doc_id`, `quality`) marks as good (1) or bad (0).

    Other label values, null ids and labels with no matching document are ignored. Rows are deduplicated, and ids with
    conflicting labels are dropped. With no labels, every text scores 0.5; with one class, it is always predicted.
    """
    with workspace(docs.sparkSession):
        model = _fit_on_sample(
            _build_training_sample(select_texts(docs), labels, options).toArrow(),
            options,
        )
    arrays.release_memory()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1, higher is better) and `predicted` (1 if score >= 0.5, else 0) per document.

    A text that is null or has no words is scored by the intercept alone.
    Returns one row per input row, including those with null or duplicate ids. Other columns are ignored.
    """
    texts = select_texts(docs)
    scored = texts.select("doc_id", _build_score_column(model, texts).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows that score at least `ACCEPT_THRESHOLD`, preserving all columns."""
    return docs.where(_build_score_column(model, docs) >= ACCEPT_THRESHOLD)


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, and the feature count per text.

    Features are word unigrams and bigrams, and word-shape unigrams and trigrams. A word that repeats the previous
    word gets a different shape hash, because binary features could not otherwise capture repetition.
    """
    words = arrays.split_words(texts)
    counts, text_indices = words.counts, words.owners
    word_hashes = arrays.hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    is_run_start = arrays.run_start_mask(word_hashes) | arrays.run_start_mask(
        text_indices
    )
    shape_hashes = (
        _hash_word_shapes(words.distinct)[words.codes] + np.uint64(1) + is_run_start
    )
    text_bits = text_indices.astype(np.uint64) << np.uint64(FEATURE_BITS)
    ngram_keys = [
        arrays.sorted_distinct(
            text_bits
            | arrays.hash_ngrams(hashes, counts, n) >> np.uint64(64 - FEATURE_BITS)
        )
        for hashes, n in (
            (word_hashes, 1),
            (word_hashes, 2),
            (shape_hashes, 1),
            (shape_hashes, 3),
        )
    ]
    keys = arrays.sorted_distinct(np.concatenate(ngram_keys)).view(np.int64)
    return (keys & NUM_FEATURES - 1).astype(np.int32), np.bincount(
        keys >> FEATURE_BITS, minlength=len(texts)
    )


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in good versus bad rows, or 0 if unseen."""
    good_counts, bad_counts = np.zeros((2, NUM_FEATURES), np.int32)
    for row, label in zip(rows, labels):
        (good_counts if label > 0 else bad_counts)[row] += 1
    seen = good_counts + bad_counts > 0
    good_counts = good_counts[seen] + smoothing
    bad_counts = bad_counts[seen] + smoothing
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[seen] = np.log(good_counts / good_counts.sum()) - np.log(
        bad_counts / bad_counts.sum()
    )
    return ratios


def dual_coordinate_descent(
    rows: list[np.ndarray],
    scales: np.ndarray,
    labels: np.ndarray,
    options: ClassifierOptions,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise half their squared L2 norm plus `cost` times the hinge loss.

    Each row's vector holds the `scales` of its features, L2-normalized. Each step solves for the dual variable of
    one row. The intercept is modelled as the weight of a constant feature.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    norms = [float(np.linalg.norm(scales[row])) for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(options.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            vector = scales.take(rows[i]) / (norms[i] or 1)
            gradient = labels[i] * (weights.take(rows[i]) @ vector + bias) - 1
            new_dual = min(
                max(duals[i] - gradient / (2 if norms[i] else 1), 0.0), options.cost
            )
            if new_dual != duals[i]:
                step = (new_dual - duals[i]) * labels[i]
                weights[rows[i]] += step * vector
                bias, duals[i], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= options.tolerance:
            break
    return weights, float(bias)


def _fit_on_sample(sample: pa.Table, options: ClassifierOptions) -> QualityModel:
    order = pc.sort_indices(
        sample, [("draw", "ascending"), ("text_hash", "ascending")]
    ).to_pylist()
    rows = [sample["features"][index].values.to_numpy() for index in order]
    labels = 2.0 * sample["quality"].to_numpy()[order] - 1
    if len(set(labels)) < 2:
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(zeros, zeros, float(np.sign(labels.sum())))
    ratios = log_count_ratios(rows, labels, options.smoothing)
    weights, bias = dual_coordinate_descent(rows, ratios, labels, options)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _build_training_sample(
    texts: DataFrame, labels: DataFrame, options: ClassifierOptions
) -> DataFrame:
    """Return the features and labels to train on. The sampled ids are broadcast to avoid shuffling the texts."""
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where("quality = highest")
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    candidates = valid_labels.select(
        "doc_id", "quality", F.xxhash64("doc_id").alias("draw")
    ).orderBy("draw", "doc_id")
    sample = texts.join(F.broadcast(candidates.limit(options.max_rows)), "doc_id")
    features = F.arrow_udf(_extract_feature_batches, "array<int>")("text").alias(
        "features"
    )
    featurized = materialize(
        sample.select(
            "draw", F.xxhash64("text").alias("text_hash"), "quality", features
        ),
        "sample",
    )

    keys = ["draw", "text_hash"]
    sizes = (
        featurized.select(*keys, F.size("features").alias("size"))
        .distinct()
        .orderBy(*keys)
        .limit(options.max_rows)
    )
    cumulative_sizes = sizes.select(
        *keys, F.sum("size").over(Window.orderBy(*keys)).alias("so_far")
    )
    within_budget = cumulative_sizes.where(F.col("so_far") <= options.max_indicators)
    return featurized.join(
        F.broadcast(within_budget), keys, "left_semi"
    ).dropDuplicates(keys)


def _extract_feature_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in arrays.split_arrays_by_size(batches, arrays.BATCH_BYTES // 4):
        yield arrays.to_list_array(*extract_features(texts))


def _build_score_column(model: QualityModel, docs: DataFrame) -> Column:
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.split_arrays_by_size(batches, arrays.BATCH_BYTES // 4):
            yield pa.array(model.scores(texts))

    limit_arrow_batch_size(docs.sparkSession)
    return F.arrow_udf(score_batches, "double")(docs["text"])


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    codes = np.arange(len(words))
    for pattern, replacement in SHAPE_RULES:
        encoded = pc.replace_substring_regex(
            words, pattern, replacement
        ).dictionary_encode()
        words = encoded.dictionary
        codes = encoded.indices.to_numpy()[codes]
    return arrays.hash_strings(words)[codes]
