"""Utilities for passing text columns to NumPy as cache-sized blocks of UTF-8 bytes.

Null texts are treated as empty, and invalid UTF-8 is passed through unchanged. Texts are never
truncated. Operations with a high memory cost per input byte process long texts in chunks. Task
memory scales with the longest text, not with the partition size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from cohortlab.functions.columns import ColumnOrName
from cohortlab.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
    span_hashes,
)

# Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")

# Default block size, and a larger one for operations that share work across a block's texts.
BLOCK_BYTES = 1 << 18
LARGE_BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size. Limits the row count in blocks of very short texts.
_ROW_BYTES = 1 << 8

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def split_into_chunks(
    text: bytes, overlap: int = 0, gaps: re.Pattern = _WHITESPACE
) -> Iterator[bytes]:
    """Yield roughly block-sized chunks of a text, splitting before whitespace to keep words intact.

    Each chunk is prefixed with the previous ``overlap`` words, so every sequence of ``overlap + 1``
    words falls in exactly one chunk. ``gaps`` restricts which whitespace is a valid split point.
    """
    start, prefix = 0, b""
    while separator := gaps.search(text, start + BLOCK_BYTES):
        yield (chunk := prefix + text[start : separator.start()])
        start = separator.start()
        prefix = b" ".join(chunk.rsplit(None, overlap)[-overlap:]) if overlap else b""
    yield prefix + text[start:]


def split_into_byte_slices(text: bytes) -> list[np.ndarray]:
    """Return block-sized byte views, ignoring word boundaries. An empty text gives one view."""
    data = np.frombuffer(text, np.uint8)
    return [
        data[start : start + BLOCK_BYTES]
        for start in range(0, len(data) or 1, BLOCK_BYTES)
    ]


def exceeds_block_size(texts: list[bytes]) -> np.ndarray:
    """Return a mask of the texts longer than ``BLOCK_BYTES``."""
    return np.array([len(text) > BLOCK_BYTES for text in texts], bool)


def iter_text_chunks(
    texts: list[bytes], overlap: int = 0, gaps: re.Pattern = _WHITESPACE
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield the short texts as one batch, then each chunk of the long texts, with row indices."""
    is_short = ~exceeds_block_size(texts)
    if is_short.any():
        yield list(compress(texts, is_short)), np.flatnonzero(is_short)
    for row in np.flatnonzero(~is_short):
        yield from (
            ([chunk], np.array([row]))
            for chunk in split_into_chunks(texts[row], overlap, gaps)
        )


def word_counts(text: ColumnOrName = "text") -> Column:
    """Return a struct of total (``words``) and ``distinct`` word counts; both are 0 for null."""

    def count_words(text: bytes) -> tuple[int, int]:
        n_words, seen = 0, set()
        for chunk_words in map(bytes.split, split_into_chunks(text)):
            n_words += len(chunk_words)
            seen.update(chunk_words)
        return n_words, len(seen)

    def count_block_words(texts: list[bytes]) -> pa.Array:
        n_words, n_distinct = zip(*map(count_words, texts), strict=True)
        return struct_array(words=n_words, distinct=n_distinct)

    return map_text_blocks(
        count_block_words, "struct<words: long, distinct: long>", text
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size.

    Spark's default is 16 times larger, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")


def _iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        :-1
    ]
    block_starts = np.flatnonzero(run_start_mask(byte_offsets // block_bytes)).tolist()
    return (slice(*bounds) for bounds in pairwise([*block_starts, len(texts)]))


def map_text_blocks(
    func: Callable[..., pa.Array],
    data_type: str,
    text: ColumnOrName,
    *extra_cols: ColumnOrName,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to each block of texts, producing one value per row.

    ``func`` receives the block's texts, followed by the matching slice of each extra column.
    """

    def process_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            func(texts[rows].to_pylist(), *(column[rows] for column in columns))
            for rows in _iter_block_slices(texts, block_bytes)
        )

    _configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batch, data_type)(text_bytes(text), *extra_cols)


def flat_map_text_blocks(
    func: Callable[..., Mapping[str, ArrayLike]],
    schema: str,
    docs: DataFrame,
    *extra_cols: str,
    block_bytes: int = BLOCK_BYTES,
    overlap: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each block of texts, producing any number of rows.

    ``func`` is called as in ``map_text_blocks`` and returns a mapping of columns. If ``overlap`` is
    set, ``iter_text_chunks`` splits long texts, and each chunk gets its row's extra columns.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _iter_block_slices(batch["text"], block_bytes):
                texts, *columns = batch[rows].columns
                if overlap is None:
                    yield pa.record_batch(func(texts.to_pylist(), *columns))
                    continue
                for chunks, row_indices in iter_text_chunks(texts.to_pylist(), overlap):
                    yield pa.record_batch(
                        func(chunks, *(column.take(row_indices) for column in columns))
                    )

    _configure_arrow_batch_size(docs.sparkSession)
    return docs.select(text_bytes("text").alias("text"), *extra_cols).mapInArrow(
        process_batches, schema
    )


def struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def list_array(values: pa.Array, row_indices: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists. The values must be sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Words:
    """The words in a block of texts, indexed consecutively across the block."""

    def __init__(self, texts: list[bytes]) -> None:
        self.raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        self._inside = (self.raw != 0x20) & ((self.raw < 0x09) | (self.raw > 0x0D))
        boundaries = np.flatnonzero(run_start_mask(self._inside))[1:]
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.raw, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word shingle in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_parent_indices(
            counts
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words separated and enclosed by single spaces, and the space offsets.

        Space n immediately precedes word n.
        """
        keep_mask = self._inside | np.roll(self._inside, 1)
        keep_mask[0] = True
        normalized = np.where(self._inside, self.raw, np.uint8(0x20))[keep_mask]
        return normalized.tobytes(), lengths_to_offsets(self.ends - self.starts + 1)
