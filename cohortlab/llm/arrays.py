"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Hashing uses 24 bytes of memory per value, so longer arrays are processed in chunks.
_HASHED_AT_ONCE = 1 << 21


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: ArrayLike) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each span of unsigned ``values``."""
    if len(values) > _HASHED_AT_ONCE and len(starts) > 1:
        halves = zip(np.array_split(starts, 2), np.array_split(ends, 2), strict=True)
        return np.concatenate([_hash_spans_in_slice(values, *half) for half in halves])
    if len(values) > _HASHED_AT_ONCE:
        spans = zip(starts, ends, strict=True)
        return mix64(
            np.array(
                [_polynomial_hash(values[start:end]) for start, end in spans], np.uint64
            )
        )
    size = len(values)
    powers = np.cumprod(np.full(size + 1, _GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    shifts = powers[size - starts] * np.uint64(pow(_GOLDEN_GAMMA, -size, 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * shifts
        + (ends - starts).astype(np.uint64)
    )


def _polynomial_hash(values: np.ndarray) -> int:
    """Hash a single span of any length, matching ``span_hashes`` before its ``mix64`` step."""
    powers = np.cumprod(
        np.full(min(len(values), _HASHED_AT_ONCE), _GOLDEN_GAMMA, np.uint64)
    )
    total = len(values)
    for start in range(0, len(values), _HASHED_AT_ONCE):
        chunk = values[start : start + _HASHED_AT_ONCE]
        total += int((chunk * powers[: len(chunk)]).sum()) * pow(
            _GOLDEN_GAMMA, start + 1, 1 << 64
        )
    return total % (1 << 64)


def _hash_spans_in_slice(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    offset = starts.min()
    return span_hashes(values[offset : ends.max()], starts - offset, ends - offset)
