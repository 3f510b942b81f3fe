"""A minimal perfect hash function that maps n distinct 64-bit keys to slots 0 to n - 1 without collisions.

Uses the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are hashed into small
buckets, and each bucket stores a pilot: a seed under which all its keys hash to free slots. Singleton buckets are
assigned last and encode a remaining slot directly as a negative pilot. A lookup reads only one pilot.
"""

from itertools import count

import numpy as np

from barsignals.llm.arrays import mix64, run_start_mask

KEYS_PER_BUCKET = 2
PILOT_DTYPE = np.dtype("<i4")


def pilot_count(key_count: int) -> int:
    return key_count // KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(pilot_count(key_count))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Keys outside the original set map to arbitrary slots."""
    hashed_slots = mix64(keys ^ mix64(pilots)) % np.uint64(key_count)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find each bucket's pilot, independent of key order. The search is vectorized over buckets of equal size."""
    keys = np.sort(keys)
    if not run_start_mask(keys).all():
        raise ValueError("a perfect hash needs different keys")
    buckets = compute_buckets(keys, len(keys))
    order = np.argsort(buckets, kind="stable")
    keys, buckets = keys[order], buckets[order]
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(pilot_count(len(keys)), PILOT_DTYPE)
    is_free = np.ones(len(keys), bool)
    for size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending_buckets = buckets[bucket_sizes == size][::size]
        pending_keys = keys[bucket_sizes == size].reshape(-1, size)
        for pilot in count():
            slots = compute_slots(pending_keys, np.array([pilot]), len(keys))
            is_placed = _find_collision_free_rows(slots, is_free)
            pilots[pending_buckets[is_placed]], is_free[slots[is_placed]] = pilot, False
            pending_buckets = pending_buckets[~is_placed]
            pending_keys = pending_keys[~is_placed]
            if not len(pending_buckets):
                break
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)
    return pilots


def _find_collision_free_rows(slots: np.ndarray, is_free: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose slots are all free, distinct, and not claimed by an earlier candidate row."""
    is_placeable = is_free[slots].all(axis=1)
    candidate_slots = slots[is_placeable]
    is_first = np.zeros(candidate_slots.shape, bool)
    is_first.flat[np.unique(candidate_slots, return_index=True)[1]] = True
    is_placeable[np.flatnonzero(is_placeable)] = is_first.all(axis=1)
    return is_placeable
