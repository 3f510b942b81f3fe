"""Compute shingle sets and one-permutation MinHash signatures for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsignals.llm import arrays

# Number of shingles per chunk when building the incidence matrix for a group of sets.
MATRIX_COLUMNS = 4096


def compute_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `length`-word shingles, and the shingle count per text.

    Texts are ASCII-lowercased. A text with fewer than `length` words is a single shingle; one without words has none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    counts = np.minimum(words.counts, np.maximum(words.counts - length + 1, 1))
    starts = np.repeat(words.offsets[:-1], counts) + arrays.segment_positions(counts)
    shingles = arrays.hash_ngrams(words.hashes(), words.counts, length)[starts]
    offsets = arrays.segment_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = arrays.run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(arrays.segment_offsets(is_first)[offsets])


def compute_signatures(
    shingles: np.ndarray, counts: np.ndarray, bins: int
) -> np.ndarray:
    """Return one signature per set. Two signatures match in a bin with probability equal to the sets' Jaccard similarity.

    The hash range is split into bins, and each bin keeps its minimum (Li, Owen and Zhang, 2012). Empty bins use optimal
    densification (Shrivastava, 2017): each probes the other bins in its own random order and copies the first
    non-empty one.
    """
    flat_indices = (
        (shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    ).view(np.int64)
    flat_indices += np.repeat(np.arange(len(counts)) * bins, counts)
    is_min = arrays.run_start_mask(flat_indices)
    min_hashes = np.zeros((len(counts), bins), np.uint64)
    is_filled = np.zeros((len(counts), bins), bool)
    (
        min_hashes.ravel()[flat_indices[is_min]],
        is_filled.ravel()[flat_indices[is_min]],
    ) = (shingles[is_min], True)

    sort_keys = arrays.mix64(np.arange(bins * bins)).reshape(bins, bins)
    np.fill_diagonal(sort_keys, 0)
    probe_order = np.argsort(sort_keys, axis=1)
    probe_ranks_by_source = np.argsort(probe_order, axis=1).T.astype(
        np.min_scalar_type(bins), order="C"
    )
    first_hits = np.array(
        [
            probe_ranks_by_source[mask].min(axis=0, initial=bins - 1)
            for mask in is_filled
        ]
    )
    return np.take_along_axis(
        min_hashes, probe_order[np.arange(bins), first_hits], axis=1
    )


def compute_band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding with the band index so that bands hash differently."""
    hashes = np.arange(bands, dtype=np.uint64)
    for columns in np.split(signatures, signatures.shape[1] // bands, axis=1):
        hashes = arrays.mix64(hashes ^ columns)
    return hashes.view(np.int64)


def compute_intersection_sizes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for a group of sets. Only off-diagonal entries are valid."""
    _, columns, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[columns] > 1
    rows = arrays.segment_ids(counts)[is_shared]
    columns = arrays.segment_offsets(doc_freqs > 1)[columns[is_shared]]
    n_columns = int((doc_freqs > 1).sum())
    sizes = np.zeros((len(counts), len(counts)), np.int64)
    for start in range(0, n_columns, MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(counts), min(MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
