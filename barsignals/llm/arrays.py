"""Executor-side array utilities for resizing text batches, splitting text into words, and hashing words and n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's intermediate arrays use 20 to 40 times the memory of the text batch being processed.
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded words for a batch of texts. String operations run once per unique word, on `distinct`.

    Attributes:
        distinct: The dictionary of unique words.
        codes: All words in order, as indices into `distinct`.
        offsets: The start offset of each text in `codes`, followed by the end offset of the last text.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into words on ASCII whitespace (space and 0x09 to 0x0D)."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        segment_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def concat_tokenized_batches(batches: Iterable[TokenizedBatch]) -> TokenizedBatch:
    """Concatenate tokenized batches, merging their dictionaries."""
    dictionaries, codes, counts = zip(
        *((batch.distinct, batch.codes, batch.counts) for batch in batches)
    )
    encoded = pa.concat_arrays(dictionaries).dictionary_encode()
    code_maps = np.split(
        encoded.indices.to_numpy(), np.cumsum(list(map(len, dictionaries)))
    )
    merged_codes = np.concatenate(
        [code_map[batch_codes] for code_map, batch_codes in zip(code_maps, codes)]
    )
    return TokenizedBatch(
        encoded.dictionary, merged_codes, segment_offsets(np.concatenate(counts))
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about `limit` bytes of a text column, or elements of a list column."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, end in chunk_ranges(
            length_fn(values).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
        release_memory()


def split_arrays_by_size(
    arrays: Iterable[pa.Array], limit: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Apply `split_batches_by_size` to the arrays of a single column."""
    batches = (pa.record_batch({"values": values}) for values in arrays)
    return (
        batch["values"] for batch in split_batches_by_size(batches, "values", limit)
    )


def group_batches_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive batches into about `limit` bytes. Each group must be consumed before advancing to the next."""
    byte_offsets = [0]

    def assign_group_id(batch: pa.RecordBatch) -> int:
        byte_offsets.append(byte_offsets[-1] + batch.nbytes)
        return byte_offsets.pop(0) // limit

    return (group for _, group in groupby(batches, assign_group_id))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size, excluding each range's last element, is below `limit`."""
    starts = np.flatnonzero(run_start_mask(segment_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def segment_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of consecutive segments."""
    offsets = segment_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(counts)), values.dtype)
    non_empty = counts > 0
    sums[..., non_empty] = np.add.reduceat(
        values, segment_offsets(counts)[:-1][non_empty], axis=-1
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(counts), pa.int32()), values
    )


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets. The input must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of `strings_to_bytes`."""
    buffers = map(pa.py_buffer, (offsets.astype(np.int64), data))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(hashes: np.ndarray, counts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each element. N-grams are truncated at segment boundaries."""
    ngram_hashes = mix64(hashes)
    shifted_hashes = hashes
    last_indices = segment_offsets(counts)[1:][counts > 0] - 1
    for _ in range(ngram_size - 1):
        shifted_hashes = np.roll(shifted_hashes, -1)
        shifted_hashes[last_indices] = 0
        ngram_hashes = mix64(ngram_hashes ^ shifted_hashes)
    return ngram_hashes
