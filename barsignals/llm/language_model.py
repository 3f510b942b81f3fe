"""Score texts with a log-bilinear language model trained on the whole corpus.

A text is tokenized into ASCII-lowercased words followed by an EOS token. The network predicts the next token's
unit: the most frequent tokens each have a dedicated unit, and the rest are hashed into shared units by prefix. Within
a shared unit, a token's probability is its add-one smoothed count divided by the unit's total, which reserves mass for
one unknown token. The model is thus normalised over the full vocabulary, which stays in a table and grows with the corpus.

Training runs for one epoch, split into several phases. In each phase, every task updates the current model on its
partition of the texts, and Spark averages the resulting parameters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm import arrays, log_bilinear
from barsignals.llm.frames import skew_aware_join, select_texts, workspace
from barsignals.llm.log_bilinear import Parameters
from barsignals.sources.scratch import materialize

# Words are never empty, so the empty string is safe to use as the end-of-sequence marker.
EOS_TOKEN = ""
# Longer tokens are never sent to all tasks, so limiting the lookup table's row count also bounds its size in bytes.
MAX_COMMON_TOKEN_BYTES = 64
# Weights are averaged in slices of this size, with one group per slice.
WEIGHTS_PER_SLICE = 512

_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_common long, common_log_counts double, unit_log_probability double, "
    "rare_tokens array<string>"
)


@dataclass(frozen=True)
class LanguageModelOptions:
    """Network size and training hyperparameters.

    Attributes:
        context: Number of preceding tokens in the context window.
        dimensions: Embedding size.
        input_units: Number of input units. Half go to the most frequent tokens; other tokens share the rest by suffix.
        output_units: Number of output units, assigned the same way but by prefix. Scoring time grows with this value.
        noise_samples: Number of noise units that each target is contrasted with.
        step_tokens: Minibatch size, in tokens.
        learning_rate: AdaGrad learning rate.
        phases: Number of parameter averaging rounds during the epoch.
        common_tokens: Number of most frequent tokens whose counts are sent to every task. The rest are joined in.
    """

    context: int = 3
    dimensions: int = 16
    input_units: int = 2048
    output_units: int = 512
    noise_samples: int = 32
    step_tokens: int = 1024
    learning_rate: float = 0.07
    phases: int = 3
    common_tokens: int = 1 << 18


@dataclass(frozen=True)
class TokenUnitMapper:
    """Maps tokens to network units. `frequent` holds the most frequent tokens, by descending count."""

    frequent: pa.Array
    options: LanguageModelOptions

    def inputs(self, tokens: pa.Array) -> np.ndarray:
        return self._units(
            tokens,
            self.options.input_units,
            pc.binary_reverse(tokens.cast(pa.binary())),
        )

    def outputs(self, tokens: pa.Array) -> np.ndarray:
        return self._units(tokens, self.options.output_units, tokens.cast(pa.binary()))

    def examples(self, tokens: arrays.TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and target units for every token. Contexts are left-padded with EOS tokens."""
        history = self.inputs(tokens.distinct)[tokens.codes]
        contexts = np.empty((len(history), self.options.context), np.int32)
        eos_unit = history[-1]
        for lag in range(self.options.context):
            history = np.roll(history, 1)
            history[tokens.offsets[:-1]] = eos_unit
            contexts[:, lag] = history
        return contexts, self.outputs(tokens.distinct)[tokens.codes]

    def _units(self, tokens: pa.Array, count: int, token_bytes: pa.Array) -> np.ndarray:
        n_dedicated = count // 2
        ranks = (
            pc.index_in(tokens, self.frequent[:n_dedicated]).fill_null(-1).to_numpy()
        )
        affixes = pc.binary_slice(token_bytes, 0, 3).dictionary_encode()
        hashed_units = n_dedicated + (
            arrays.hash_strings(affixes.dictionary) % np.uint64(count - n_dedicated)
        ).astype(np.int32)
        return np.where(ranks >= 0, ranks, hashed_units[affixes.indices.to_numpy()])


@dataclass(frozen=True)
class Network:
    """The part of the model sent to tasks. `masses` holds the sum of add-one smoothed token counts per output unit."""

    units: TokenUnitMapper
    masses: np.ndarray
    parameters: Parameters

    @property
    def noise(self) -> np.ndarray:
        """The unigram noise distribution over output units. Unused units get a tiny nonzero probability."""
        return np.maximum(self.masses / self.masses.sum(), 1e-20)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        counts: Materialized table with the `count` of each `token` in the training corpus.
        common: The rows of `counts` for the most frequent tokens.
        train_tokens: Total number of training tokens.
        distinct_tokens: Vocabulary size.
        network: Predicts units from contexts.
    """

    counts: DataFrame
    common: pa.Table
    train_tokens: int
    distinct_tokens: int
    network: Network


def fit_language_model(
    docs: DataFrame, options: LanguageModelOptions = LanguageModelOptions()
) -> LanguageModel:
    """Count tokens and train the network on all rows. With empty input, all tokens are unknown and equally likely.

    Token counts are exact. The network weights vary slightly with the input partitioning.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as persist:
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token string, count long"
        )
        counts = persist(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        n_dedicated = max(options.input_units, options.output_units) // 2
        top_tokens = _get_most_frequent_tokens(
            counts, max(options.common_tokens, n_dedicated)
        )
        mapper = TokenUnitMapper(
            pa.array(top_tokens["token"][:n_dedicated].to_pylist(), pa.string()),
            options,
        )
        totals, n_distinct = _count_tokens_per_unit(counts, mapper)
        unknown_mass = np.arange(options.output_units) >= options.output_units // 2
        network = _train_network(texts, mapper, totals + n_distinct + unknown_mass)
    return LanguageModel(
        counts,
        top_tokens[: options.common_tokens],
        int(totals.sum()),
        int(n_distinct.sum()),
        network,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document, returning `doc_id` and the columns below. A null or empty text has only the EOS token.

    * `n_tokens` and `n_known`: the text's total and in-vocabulary token counts; `train_tokens`: the training corpus size;
    * `base_score`: the text's log10 probability under a unigram model with add-one smoothing;
    * `score`: its log10 probability under the full model; `perplexity`: the corresponding per-token perplexity.

    Returns one row per input row, including null or duplicate ids. Other columns are ignored; empty input is allowed.
    """
    with workspace(docs.sparkSession) as persist:
        scored = select_texts(docs).mapInArrow(
            partial(_compute_partial_scores, model.network, model.common),
            _PARTIAL_SCORES_SCHEMA,
        )
        partial_scores = materialize(
            scored.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
        )
        # Frequent tokens were looked up map-side, except long ones (e.g. a footer address), which can still skew the join.
        rare_tokens = partial_scores.select(
            "row", F.explode("rare_tokens").alias("token")
        )
        counts = model.counts.withColumn("fanout", F.col("count"))
        rare_stats = (
            skew_aware_join(
                rare_tokens, counts, "token", "row", extra_bytes=F.octet_length("token")
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            )
        )
        doc_stats = partial_scores.join(rare_stats, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_common + coalesce(n_rare, 0) AS n_known",
            "common_log_counts + coalesce(rare_log_counts, 0) AS log_counts",
            "unit_log_probability",
        )
        doc_stats = persist(doc_stats, "scores")
    log_total = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    return doc_stats.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_counts") + F.col("unit_log_probability")).alias("score"),
    ).withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _get_most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top tokens by descending count. Prefiltering by count avoids merging `limit` rows from every task."""
    short_tokens = counts.where(F.octet_length("token") <= MAX_COMMON_TOKEN_BYTES)
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
    histogram = sorted(
        short_tokens.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(n_tokens for _, n_tokens in histogram)
    min_count = next(
        (
            count
            for (count, _), n_tokens in zip(histogram, running_totals)
            if n_tokens >= limit
        ),
        0,
    )
    return (
        short_tokens.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _count_tokens_per_unit(counts: DataFrame, mapper: TokenUnitMapper) -> np.ndarray:
    """Return a two-row array with the total and distinct training token counts per output unit."""

    def to_output_units(tokens: pa.Array) -> pa.Array:
        return pa.array(mapper.outputs(tokens), pa.int32())

    totals = np.zeros((2, mapper.options.output_units), np.int64)
    for unit, *sums in (
        counts.groupBy(F.arrow_udf(to_output_units, "int")("token"))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        totals[:, unit] = sums
    return totals


def _train_network(
    texts: DataFrame, mapper: TokenUnitMapper, masses: np.ndarray
) -> Network:
    options = mapper.options
    initial_params = log_bilinear.initialize_parameters(
        options.input_units, options.output_units, options.context, options.dimensions
    )
    weights = log_bilinear.flatten(initial_params)
    # State layout: the weights, followed by AdaGrad's sums of squared gradients.
    state = np.concatenate([weights, np.ones_like(weights)])
    for phase in range(options.phases):
        phase_texts = texts.where(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(options.phases)) == phase
        ).select("text")
        train_fn = partial(
            _train_partition,
            Network(mapper, masses, initial_params),
            state.copy(),
            phase,
        )
        partition_states = phase_texts.mapInArrow(
            train_fn, "slice int, tokens long, state array<float>"
        )
        means = partition_states.repartition("slice").mapInArrow(
            _average_state_slices, "slice int, state array<float>"
        )
        for slice_id, mean in means.collect():
            state[slice_id * WEIGHTS_PER_SLICE : (slice_id + 1) * WEIGHTS_PER_SLICE] = (
                mean
            )
    return Network(
        mapper,
        masses,
        log_bilinear.unflatten_parameters(initial_params, state[: len(weights)]),
    )


def _train_partition(
    network: Network, state: np.ndarray, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad over one partition and yield the updated state in slices."""
    options = network.units.options
    rng = np.random.default_rng(seed)
    n_tokens = 0
    # An unpickled array has its own copy of its dtype, which puts `np.add.at` on a much slower code path.
    state = state.astype(np.float32)
    weights, squared_grad_sums = np.split(state, 2)
    model = log_bilinear.unflatten_parameters(network.parameters, weights)
    for batch in arrays.split_batches_by_size(batches, "text"):
        contexts, targets = network.units.examples(_tokenize_with_eos(batch["text"]))
        minibatches = np.array_split(
            rng.permutation(len(targets)), -(-len(targets) // options.step_tokens)
        )
        noise_samples = rng.choice(
            options.output_units,
            (len(minibatches), options.noise_samples),
            p=network.noise,
        )
        for rows, noise_units in zip(minibatches, noise_samples):
            gradients = log_bilinear.contrastive_gradients(
                model, contexts.take(rows, axis=0), targets[rows], noise_units
            )
            flat_grad = log_bilinear.flatten(gradients)
            squared_grad_sums += flat_grad * flat_grad
            weights += options.learning_rate * flat_grad / np.sqrt(squared_grad_sums)
        n_tokens += len(targets)
    if n_tokens:
        sizes = np.bincount(np.arange(len(state)) // WEIGHTS_PER_SLICE)
        slice_ids = np.arange(len(sizes), dtype=np.int32)
        yield pa.record_batch(
            {
                "slice": slice_ids,
                "tokens": np.full(len(sizes), n_tokens),
                "state": arrays.to_list_array(state, sizes),
            }
        )


def _average_state_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average each state slice across tasks, weighted by token count. Only running sums are held in memory."""
    sums, token_counts = {}, {}
    for batch in batches:
        for slice_id, n_tokens, values in zip(
            batch["slice"].to_pylist(), batch["tokens"].to_pylist(), batch["state"]
        ):
            sums[slice_id] = sums.get(
                slice_id, 0
            ) + n_tokens * values.values.to_numpy().astype(np.float64)
            token_counts[slice_id] = token_counts.get(slice_id, 0) + n_tokens
    means = [
        (total / token_counts[slice_id]).astype(np.float32)
        for slice_id, total in sums.items()
    ]
    yield pa.record_batch(
        {
            "slice": pa.array(list(sums), pa.int32()),
            "state": pa.array(means, pa.list_(pa.float32())),
        }
    )


def _compute_partial_scores(
    network: Network, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute all terms of each text's score except the rare token counts, which require a join."""
    log_counts = np.append(np.log10(common["count"].to_numpy() + 1), 0)
    log_masses = np.log10(np.maximum(network.masses, 1))
    for batch in arrays.split_batches_by_size(batches, "text"):
        tokens = _tokenize_with_eos(batch["text"])
        contexts, targets = network.units.examples(tokens)
        unit_log_probs = log_bilinear.log_probabilities(
            network.parameters, network.noise, contexts, targets
        ) / np.log(10)
        ranks = (
            pc.index_in(tokens.distinct, common["token"])
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        n_rare = np.bincount(tokens.owners[ranks < 0], minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "n_common": tokens.counts - n_rare,
                "common_log_counts": arrays.segment_sums(
                    log_counts[ranks], tokens.counts
                ),
                "unit_log_probability": arrays.segment_sums(
                    unit_log_probs - log_masses[targets], tokens.counts
                ),
                "rare_tokens": arrays.to_list_array(
                    tokens.distinct.take(tokens.codes[ranks < 0]), n_rare
                ),
            }
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in arrays.group_batches_by_size(
        arrays.split_batches_by_size(batches, "text"), 4 * arrays.BATCH_BYTES
    ):
        tokens = arrays.concat_tokenized_batches(
            _tokenize_with_eos(batch["text"]) for batch in group
        )
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _tokenize_with_eos(texts: pa.Array) -> arrays.TokenizedBatch:
    words = arrays.split_words(pc.ascii_lower(texts))
    return arrays.TokenizedBatch(
        pa.concat_arrays([words.distinct, pa.array([EOS_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        arrays.segment_offsets(words.counts + 1),
    )
