"""Serialize multiple uint32 arrays into a single compressed binary value for shuffling.

Values are varint-encoded: each byte holds seven data bits, and the top bit is a continuation flag. Each byte plane
of an array (all first bytes, all second bytes, and so on) is compressed separately, as their distributions differ.
"""

from collections.abc import Iterator

import numpy as np
import zstandard

_LENGTH_PREFIX_BYTES = 4
_CONTINUATION_BIT = 128


def pack(*arrays: np.ndarray) -> bytes:
    compressor = zstandard.ZstdCompressor(level=1)
    frames = (
        compressor.compress(plane)
        for array in arrays
        for plane in _encode_byte_planes(array.astype(np.uint32))
    )
    return b"".join(
        len(frame).to_bytes(_LENGTH_PREFIX_BYTES) + frame for frame in frames
    )


def unpack(packet: bytes) -> list[np.ndarray]:
    planes = _decompress_frames(packet)
    return [_decode_byte_planes(first_plane, planes) for first_plane in planes]


def _encode_byte_planes(values: np.ndarray) -> Iterator[bytes]:
    has_more = values >= _CONTINUATION_BIT
    yield (values.astype(np.uint8) | has_more * np.uint8(_CONTINUATION_BIT)).tobytes()
    if has_more.any():
        yield from _encode_byte_planes(values.compress(has_more) >> 7)


def _decode_byte_planes(
    plane: np.ndarray, remaining_planes: Iterator[np.ndarray]
) -> np.ndarray:
    values = (plane & _CONTINUATION_BIT - 1).astype(np.uint32)
    multibyte_idx = np.flatnonzero(plane >= _CONTINUATION_BIT)
    if len(multibyte_idx):
        values[multibyte_idx] |= (
            _decode_byte_planes(next(remaining_planes), remaining_planes) << 7
        )
    return values


def _decompress_frames(packet: bytes) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    end = 0
    while end < len(packet):
        start = end + _LENGTH_PREFIX_BYTES
        end = start + int.from_bytes(packet[end:start])
        yield np.frombuffer(decompressor.decompress(packet[start:end]), np.uint8)
