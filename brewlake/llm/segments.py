"""Cut texts into segments so that equal passages meet in one group.

Every window of ``size`` bytes has an anchor: the run of ``GRAM`` bytes in it
with the smallest hash, the leftmost of equals. Consecutive windows with the
same anchor form a segment. Equal windows have equal anchors at equal places, so
two copies of a passage always lie in segments with the same anchor hash, and
no two windows of one segment are equal.
"""

from __future__ import annotations

import numpy as np

GRAM = 16


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes at every position."""
    n = len(data) - GRAM + 1
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    h = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h += words[8 : 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def cut_segments(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor hash, first window, number of windows, anchor's place)`` of
    every segment."""
    if len(data) < size:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none
    hashes = gram_hashes(data)
    low = np.uint64(0xFFFFFFFF)
    # The upper half of the hash decides, then the place.
    order = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    place = (window_minima(order, size - GRAM + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return hashes[place[first]], first, np.diff(np.r_[first, len(place)]), place[first]
