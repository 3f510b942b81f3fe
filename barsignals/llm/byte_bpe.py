"""Batched byte-level BPE encoding that passes each distinct word to the `tokenizers` library only once.

In the byte-level pre-tokenizer regex, a space followed by a non-whitespace character always starts a new token. Texts
can therefore be split there and the parts encoded in any order, giving the same token IDs as encoding the whole text.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsignals.llm import arrays
from barsignals.llm.vocabularies import Vocabulary

# Each task caches token IDs by word until the cache reaches this many bytes.
MEMORY_BYTES = 24 << 20
WORDS_PER_CALL = 32


class ByteEncoder:
    """Byte-level BPE encoder. Created on the driver and copied to each task, where the tokenizer is loaded lazily."""

    def __init__(self, vocabulary: Vocabulary):
        settings = vocabulary.settings()
        pre_tokenizer = settings["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if settings["normalizer"] or not is_supported:
            raise ValueError(
                "this needs a byte-level tokenizer without a normalizer or prefix space"
            )
        # Each character of a vocabulary piece represents one byte.
        byte_lengths = {
            token_id: len(piece)
            for piece, token_id in settings["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in settings["added_tokens"]
        }
        self.id_count = max(byte_lengths) + 1
        self._piece_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int32)
        # Don't split if the next byte could start whitespace or a special token (the library splits on those tokens).
        unsafe_strings = [
            chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
        ] + vocabulary.special_tokens()
        self._starts_word = ~np.isin(
            np.arange(256), [text.encode()[0] for text in unsafe_strings]
        )
        self._vocabulary = vocabulary
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        data, offsets = arrays.strings_to_bytes(texts)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions[self._starts_word[data[space_positions + 1]]]] = (
            True
        )
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.bytes_to_strings(data, boundaries).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        token_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(uncached_words)]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < MEMORY_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode multiple words per tokenizer call, then split the token IDs by word using their byte lengths."""
        encode_batch = self._vocabulary.tokenizer.encode_batch_fast
        data, offsets = arrays.strings_to_bytes(words)
        starts = offsets[:-1]
        continues_chunk = (np.diff(offsets) > 1) & (data[starts] == ord(" "))
        continues_chunk &= self._starts_word[data.take(starts + 1, mode="clip")]
        continues_chunk[::WORDS_PER_CALL] = False
        chunks = arrays.bytes_to_strings(
            data, np.append(starts[~continues_chunk], len(data))
        ).to_pylist()
        encoded_chunks = (
            encode_batch([chunk], add_special_tokens=False)[0].ids for chunk in chunks
        )
        token_ids = np.fromiter(chain.from_iterable(encoded_chunks), np.uint32)
        return arrays.to_list_array(
            token_ids,
            np.diff(
                np.searchsorted(
                    arrays.segment_offsets(self._piece_bytes[token_ids]), offsets
                )
            ),
        )
