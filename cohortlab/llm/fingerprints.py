"""Document fingerprints based on locally consistent parsing.

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are parsed
recursively until one remains (Sahinalp and Vishkin, "Symmetry Breaking for Suffix Tree
Construction", STOC 1994). Boundaries are chosen by deterministic coin tossing (Cole and Vishkin,
1986), which depends only on a few neighbours. A passage therefore produces the same phrases and
hashes at any offset, except for a few at its edges on each level.

A fingerprint is a fixed-size sketch of a text's phrase hashes: the minimum in each of 64 buckets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    lit,
    sequence,
    substring,
    transform,
    try_divide,
    when,
)

from cohortlab.functions.columns import ColumnOrName
from cohortlab.llm.arrays import lengths_to_offsets, run_start_mask, span_hashes
from cohortlab.llm.texts import (
    exceeds_block_size,
    list_array,
    split_into_byte_slices,
    struct_array,
    map_text_blocks,
)

_NUM_BUCKETS = 64
_EMPTY_BUCKET = bytes(2)

# Four rounds reduce any 64-bit hashes to six colours.
_COIN_TOSS_ROUNDS = 4

# A boundary depends on at most this many neighbours, so a long text can be parsed in slices.
_CONTEXT_LENGTH = _COIN_TOSS_ROUNDS + 2

_PHRASE_FIELDS = ("level", "start", "end", "name")


def phrase_signatures(text: ColumnOrName = "text", *, min_bytes: int = 8) -> Column:
    """Return phrase structs: ``level`` (1-based), ``start`` and ``end`` byte, and ``name`` (hash).

    Phrases shorter than ``min_bytes`` are dropped unless they span the whole text. Null and empty
    texts have no phrases.
    """
    fields = ", ".join(f"{field}: long" for field in _PHRASE_FIELDS)
    return map_text_blocks(
        partial(_compute_signatures, min_bytes=min_bytes),
        f"array<struct<{fields}>>",
        text,
    )


def fingerprint(text: ColumnOrName = "text", *, min_bytes: int = 8) -> Column:
    """Return a 128-byte sketch of the ``phrase_signatures`` of the full text.

    The sketch depends only on the text, so equal texts get equal sketches. Null and empty texts get
    all zeros. No other column or row is read, so duplicates and empty input need no extra handling.
    """
    return map_text_blocks(
        partial(_compute_sketches, min_bytes=min_bytes), "binary", text
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The result is 1 for equal texts, including two empty ones, and close to 0 for unrelated texts.
    """
    width = len(_EMPTY_BUCKET)

    def compare_bucket(position: Column) -> Column:
        left_hash, right_hash = (
            substring(sketch, position, width) for sketch in (left, right)
        )
        return when(left_hash != right_hash, False).when(
            left_hash != lit(_EMPTY_BUCKET), True
        )

    bucket_matches = transform(
        sequence(lit(1), lit(_NUM_BUCKETS * width), lit(width)), compare_bucket
    )
    return aggregate(
        array_compact(bucket_matches),
        array(lit(0), lit(0)),
        lambda acc, is_match: array(acc[0] + is_match.cast("int"), acc[1] + 1),
        lambda acc: coalesce(try_divide(acc[0], acc[1]), lit(1.0)),
    )


def _find_phrase_boundaries(
    symbols: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of phrase starts for a sequence in which adjacent symbols differ.

    Each round replaces a label with the index and value of the lowest bit that differs from the
    previous label. Neighbours stay distinct, so with six colours a local maximum is always nearby.
    """
    colours = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = (colours ^ np.roll(colours, 1)) | is_text_start
        lowest_bit = diff_bits & (~diff_bits + 1)
        colours = 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)
    is_local_max = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    is_local_max[-1:] = False
    return is_text_start | (
        is_local_max & ~np.roll(is_text_start, 1) & ~np.roll(is_text_start, -1)
    )


def _parse_phrases(
    texts: list[bytes], min_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index and ``_PHRASE_FIELDS`` of all phrases, in single-level batches."""
    is_long = exceeds_block_size(texts)
    short_texts = [
        b"" if oversized else text
        for text, oversized in zip(texts, is_long, strict=True)
    ]
    yield from _parse_batch(short_texts, min_bytes)
    for row in np.flatnonzero(is_long):
        for level, starts, ends, hashes in _parse_in_slices(texts[row]):
            selected = np.flatnonzero(ends - starts >= min(min_bytes, len(texts[row])))
            labels = np.full_like(selected, row), np.full_like(selected, level)
            yield *labels, starts[selected], ends[selected], hashes[selected]


class _LevelParser:
    """Streaming parser for one level of a long text. Buffers the pending phrase and its context."""

    def __init__(self) -> None:
        self._names = np.zeros(0, np.uint8)
        self._bounds = np.zeros(1, np.int32)
        self._open = 0

    def feed(
        self, symbols: np.ndarray, ends: np.ndarray, is_last: bool
    ) -> tuple[np.ndarray, ...]:
        """Consume symbols and return the hashes and byte bounds of the phrases they complete."""
        symbols = np.append(self._names, symbols)
        bounds = np.append(self._bounds, ends)
        run_starts = np.flatnonzero(run_start_mask(symbols))
        boundary_runs = np.flatnonzero(
            _find_phrase_boundaries(symbols[run_starts], run_starts == 0)
            & (run_starts >= self._open)
        )
        splits = (
            np.append(run_starts[boundary_runs], len(symbols))
            if is_last
            else run_starts[boundary_runs]
        )
        buffer_start = run_starts[max(boundary_runs[-1] - _CONTEXT_LENGTH, 0)]
        self._names, self._bounds, self._open = (
            symbols[buffer_start:],
            bounds[buffer_start:],
            splits[-1] - buffer_start,
        )
        return (
            span_hashes(symbols[: splits[-1]], splits[:-1], splits[1:]),
            bounds[splits],
        )


def _parse_in_slices(text: bytes) -> Iterator[tuple]:
    """Yield a text's ``_PHRASE_FIELDS``, propagating each slice up while it completes phrases."""
    parsers, bytes_read = defaultdict(_LevelParser), 0
    for symbols in split_into_byte_slices(text):
        bounds = np.arange(bytes_read, bytes_read + len(symbols) + 1, dtype=np.int32)
        bytes_read += len(symbols)
        for level in count(1):
            symbols, bounds = parsers[level].feed(
                symbols, bounds[1:], bytes_read == len(text)
            )
            yield level, bounds[:-1], bounds[1:], symbols
            if not len(symbols) or bounds[1] - bounds[0] == len(text):
                break


def _parse_batch(
    texts: list[bytes], min_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index and ``_PHRASE_FIELDS`` of the phrases at each level."""
    sizes = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(sizes)
    non_empty = np.flatnonzero(sizes)
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.arange(len(symbols), dtype=np.int32)
    is_text_start = np.zeros(len(symbols), bool)
    is_text_start[offsets[non_empty]] = True
    finished = np.zeros(len(texts), bool)

    for level in count(1):
        # A run of identical symbols is treated as one symbol, so it is never split.
        is_phrase_start = run_start_mask(symbols) | is_text_start
        is_phrase_start[is_phrase_start] = _find_phrase_boundaries(
            symbols[is_phrase_start], is_text_start[is_phrase_start]
        )
        splits = np.flatnonzero(is_phrase_start)
        symbols = span_hashes(symbols, splits, np.append(splits, len(symbols))[1:])
        starts = starts[splits]
        is_text_start = is_text_start[splits]

        lengths = np.diff(starts, append=offsets[-1])
        is_whole_text = is_text_start & np.roll(is_text_start, -1)
        selected = np.flatnonzero(is_whole_text | (lengths >= min_bytes))
        text_ids = np.searchsorted(offsets, starts[selected], side="right") - 1
        selected = selected[~finished[text_ids]]
        text_ids = text_ids[~finished[text_ids]]
        local_starts = starts[selected] - offsets[text_ids]
        yield text_ids, np.full(
            len(selected), level
        ), local_starts, local_starts + lengths[selected], symbols[selected]
        finished[text_ids[is_whole_text[selected]]] = True
        if is_whole_text.all():
            return


def _compute_signatures(texts: list[bytes], min_bytes: int) -> pa.Array:
    text_ids, *columns = map(
        np.concatenate, zip(*_parse_phrases(texts, min_bytes), strict=True)
    )
    order = np.lexsort((columns[0], text_ids))
    fields = zip(_PHRASE_FIELDS, columns, strict=True)
    phrases = struct_array(
        **{field: values[order].view(np.int64) for field, values in fields}
    )
    return list_array(phrases, text_ids, len(texts))


def _compute_sketches(texts: list[bytes], min_bytes: int) -> pa.Array:
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * _NUM_BUCKETS, sentinel, np.uint64)
    for text_ids, *_, hashes in _parse_phrases(texts, min_bytes):
        np.minimum.at(
            min_hashes,
            text_ids * _NUM_BUCKETS + (hashes % _NUM_BUCKETS).view(np.int64),
            hashes,
        )
    sketches = np.where(min_hashes == sentinel, 0, min_hashes % 0xFFFF + 1).astype(
        ">u2"
    )
    return pa.array(
        [row.tobytes() for row in sketches.reshape(-1, _NUM_BUCKETS)], pa.binary()
    )
