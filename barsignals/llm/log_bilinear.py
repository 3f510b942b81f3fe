"""NumPy implementation of a log-bilinear language model (Mnih and Hinton, 2007) over arrays of unit ids.

The predicted embedding is the sum of the context embeddings, each multiplied by its position matrix. An output unit's
logit is the dot product of that prediction with its embedding, plus its bias. Training uses noise-contrastive estimation
(NCE; Mnih and Teh, 2012) to avoid summing over all outputs; scoring uses the full softmax, so probabilities sum to 1.
"""

from typing import NamedTuple

import numpy as np

# Contexts per batch, chosen so that their logits fit in the CPU cache.
SCORING_BATCH_SIZE = 256


class Parameters(NamedTuple):
    """Model weights, or arrays of the same shapes such as their gradients.

    Attributes:
        inputs: Embedding of each input unit.
        positions: One matrix per context position, stacked vertically.
        outputs: Embedding of each output unit.
        biases: Bias of each output unit, relative to its log-probability under the noise distribution.
    """

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray


def initialize_parameters(
    input_units: int, output_units: int, context_size: int, dimensions: int
) -> Parameters:
    """Return initial parameters that predict exactly the noise distribution for any context."""
    return Parameters(
        np.random.default_rng(0)
        .normal(0, 0.1, (input_units, dimensions))
        .astype(np.float32),
        np.tile(np.eye(dimensions, dtype=np.float32), (context_size, 1))
        / np.float32(context_size),
        np.zeros((output_units, dimensions), np.float32),
        np.zeros(output_units, np.float32),
    )


def flatten(parameters: Parameters) -> np.ndarray:
    return np.concatenate([param.ravel() for param in parameters])


def unflatten_parameters(parameters: Parameters, flat: np.ndarray) -> Parameters:
    """Split `flat` into views shaped like `parameters`. The views reflect in-place updates to `flat`."""
    chunks = np.split(flat, np.cumsum([param.size for param in parameters[:-1]]))
    return Parameters(
        *(chunk.reshape(param.shape) for chunk, param in zip(chunks, parameters))
    )


def log_probabilities(
    model: Parameters,
    noise_probs: np.ndarray,
    contexts: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the natural log of each target's softmax probability given its row of `contexts`."""
    dimensions = model.outputs.shape[1]
    weights = np.vstack(
        [model.outputs.T, model.biases + np.log(noise_probs), np.ones(len(noise_probs))]
    ).astype(np.float32)
    unit_weights, ones = weights.T.copy(), weights[-1]
    log_probs = np.empty(len(targets))
    for start in range(0, len(targets), SCORING_BATCH_SIZE):
        rows = slice(start, start + SCORING_BATCH_SIZE)
        # Two extra columns let the same matrix multiplication add the biases and subtract the target's logit.
        augmented = np.zeros((len(targets[rows]), dimensions + 2), np.float32)
        augmented[:, :dimensions], augmented[:, dimensions] = (
            _concat_context_embeddings(model, contexts[rows]) @ model.positions,
            1,
        )
        augmented[:, -1] = -np.einsum(
            "ij,ij->i", augmented, unit_weights.take(targets[rows], axis=0)
        )
        logits = augmented @ weights
        with np.errstate(over="ignore"):
            log_probs[rows] = -np.log(np.exp(logits, out=logits) @ ones)
        if not np.isfinite(log_probs[rows]).all():
            log_probs[rows] = -np.logaddexp.reduce(augmented @ weights, axis=1)
    return log_probs


def contrastive_gradients(
    model: Parameters,
    contexts: np.ndarray,
    targets: np.ndarray,
    noise_units: np.ndarray,
) -> Parameters:
    """Return the gradients of the NCE log-likelihood. All rows share the sampled `noise_units`."""
    context_embeddings = _concat_context_embeddings(model, contexts)
    predicted = context_embeddings @ model.positions
    target_embeddings = model.outputs.take(targets, axis=0)
    noise_embeddings = model.outputs[noise_units]
    shifted_biases = model.biases - np.float32(np.log(len(noise_units)))
    target_error = 1 - _sigmoid(
        np.einsum("ij,ij->i", predicted, target_embeddings) + shifted_biases[targets]
    )
    noise_error = _sigmoid(predicted @ noise_embeddings.T + shifted_biases[noise_units])

    grad_predicted = (
        target_error[:, None] * target_embeddings - noise_error @ noise_embeddings
    )
    units = np.concatenate([targets, noise_units])
    return Parameters(
        _scatter_add(
            contexts.ravel(), grad_predicted @ model.positions.T, model.inputs
        ),
        context_embeddings.T @ grad_predicted,
        _scatter_add(
            units,
            np.vstack([target_error[:, None] * predicted, -noise_error.T @ predicted]),
            model.outputs,
        ),
        np.bincount(
            units,
            np.concatenate([target_error, -noise_error.sum(axis=0)]),
            len(model.biases),
        ).astype(model.biases.dtype),
    )


def _concat_context_embeddings(model: Parameters, contexts: np.ndarray) -> np.ndarray:
    return model.inputs.take(contexts, axis=0).reshape(len(contexts), -1)


def _scatter_add(
    units: np.ndarray, vectors: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Sum `vectors` by unit into a new array shaped like `table`."""
    flat_indices = np.arange(table.size).reshape(table.shape).take(units, axis=0)
    sums = np.zeros(table.size, table.dtype)
    np.add.at(sums, flat_indices.ravel(), vectors.ravel())
    return sums.reshape(table.shape)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
