"""Byte-level BPE, implemented as a tree reduction over partial encodings.

BPE repeatedly merges the lowest-ranked adjacent pair until no merges remain. A token pair is
*stable* if its bytes encode back to the same two tokens. A token sequence is the encoding of its
bytes if and only if every adjacent pair is stable: the first merge across a boundary would also
occur when encoding that pair alone (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023).

Two encodings can therefore be joined by re-encoding a window around their boundary, doubling it on
each side until both ends form stable pairs with the tokens outside. This join is associative, so
a byte string is encoded by recursively encoding its halves and joining them. Tokens never span two
matches of the split pattern, so joining across matches is plain concatenation, as is decoding.
"""

from __future__ import annotations

import base64
import heapq
import re
import sys
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, lru_cache, partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cohortlab.functions.columns import ColumnOrName
from cohortlab.llm.arrays import lengths_to_offsets
from cohortlab.llm.texts import BLOCK_BYTES, struct_array, map_text_blocks

# Standard byte-level pre-tokenization pattern: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHAR_CLASS_PATTERN = r"\\p\{\w+\}|\\[dDsSwW]"
_SURROGATES = range(0xD800, 0xE000)
_NON_BMP_LEAD_BYTE = re.compile(rb"[\xF0-\xF4]")

# Per-worker LRU cache limits for short matches, halves and windows (about 160 MB in total).
_MATCH_CACHE_SIZE = 1 << 19
_PART_CACHE_SIZE = 1 << 17
_SHORT_LENGTH_THRESHOLD = 32

# Base case for recursive decoding: up to this many ids are decoded directly.
_LEAF_IDS = 512

Tokens = tuple[int, ...]


class ByteBpe:
    """Column functions that encode and decode ``tiktoken``-compatible ids using a ranks file.

    The file is read locally on the driver and is not needed on executors. There are no special
    tokens. Rows are processed independently and no other column is read, so duplicate rows, null
    ids and empty tables need no special handling. Null text is treated as empty and yields no ids.
    Text is never truncated, and invalid UTF-8 bytes survive a round trip. When ranks tie, the
    leftmost pair is merged first.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        definition = read_ranks(ranks_file), _splitters(pattern)
        self._codec = partial(
            _get_cached_codec, spark.sparkContext.broadcast({"definition": definition})
        )

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text as an array of integer token ids."""
        get_codec = self._codec
        return map_text_blocks(
            lambda texts: get_codec().encode_all(texts), "array<int>", text
        )

    def decode(self, ids: ColumnOrName = "ids") -> Column:
        """Decode an array of token ids to bytes. Unknown or null ids decode to U+FFFD."""
        get_codec = self._codec

        @arrow_udf("binary")
        def decode(batch: pa.Array) -> pa.Array:
            return get_codec().decode_all(batch)

        return decode(ids)

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        get_codec = self._codec

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = get_codec().encode_all(texts)
            return struct_array(ids=ids, decoded=get_codec().decode_all(ids))

        return map_text_blocks(
            encode_and_decode, "struct<ids: array<int>, decoded: binary>", text
        )


def _get_cached_codec(shared: Broadcast) -> Codec:
    """Return this worker's codec, creating it on first use.

    Workers retain broadcast values between tasks, so storing the codec there preserves its caches.
    """
    if "codec" not in shared.value:
        shared.value["codec"] = Codec(*shared.value["definition"])
    return shared.value["codec"]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is no byte-level vocabulary: some byte has no rank")
    return ranks


@cache
def _expand_char_classes(pattern: str, last_point: int) -> str:
    """Expand character classes into explicit code point ranges for ``re``, up to ``last_point``.

    The ranges come from ``tiktoken`` because libraries use different Unicode versions and disagree
    on recently added characters.
    """
    code_points = np.setdiff1d(
        np.arange(last_point + 1, dtype="<u4"), _SURROGATES, assume_unique=True
    )
    alphabet = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([n]): n for n in range(256)}

    @cache
    def get_ranges(char_class: str) -> str:
        encoding = tiktoken.Encoding(
            "", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(encoding.encode_ordinary(alphabet)).decode().encode("utf-32-le")
        in_class = np.isin(code_points, np.frombuffer(matched, "<u4"))
        spans = np.flatnonzero(np.diff(in_class, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            rf"\U{code_points[start]:08x}-\U{code_points[end - 1]:08x}"
            for start, end in spans
        )

    def expand_class(match: re.Match) -> str:
        bracketed = match[0] if match[0].startswith("[") else f"[{match[0]}]"
        return re.sub(_CHAR_CLASS_PATTERN, lambda m: get_ranges(m[0]), bracketed)

    return re.sub(rf"\[.*?\]|{_CHAR_CLASS_PATTERN}", expand_class, pattern)


def _splitters(pattern: str) -> tuple[str, str]:
    """Return a BMP-only pattern, which is much faster in ``re``, and a full Unicode pattern."""
    return _expand_char_classes(pattern, 0xFFFF), _expand_char_classes(
        pattern, sys.maxunicode
    )


class Codec:
    """Per-worker BPE encoder and decoder. Without ``splitters``, each text is a single match."""

    def __init__(
        self, ranks: Mapping[bytes, int], splitters: Sequence[str] = ("(?s).+",)
    ) -> None:
        self._ranks = ranks
        self._splitters = list(map(re.compile, splitters))
        self._spellings = np.array(
            ["\ufffd".encode()] * (max(ranks.values()) + 2), object
        )
        for token, rank in ranks.items():
            self._spellings[rank] = token
        self._short_match = lru_cache(_MATCH_CACHE_SIZE)(self._encode_match)
        self._short_half = lru_cache(_PART_CACHE_SIZE)(self.reduce)
        self._short_window = lru_cache(_PART_CACHE_SIZE)(self._merge)

    def encode_all(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed = [
            b"".join(map(self._encode_run, self._runs_of_matches(text)))
            for text in texts
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = lengths_to_offsets([len(buffer) // ids.itemsize for buffer in packed])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode_all(self, batch: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = (
            batch.flatten().fill_null(-1).to_numpy().clip(-1, len(self._spellings) - 1)
        )
        offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [self._decode(ids[slice(*span)]) for span in pairwise(offsets)], pa.binary()
        )

    def reduce(self, data: bytes) -> Tokens:
        """Encode non-empty bytes by recursively encoding each half and joining the results."""
        if len(data) == 1:
            return (self._ranks[data],)
        middle = len(data) // 2
        encode_half = (
            self._short_half if middle < _SHORT_LENGTH_THRESHOLD else self.reduce
        )
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        lookback = lookahead = 1
        while True:
            window = left[-lookback:] + right[:lookahead]
            merged = (
                self._short_window(window)
                if len(window) < _SHORT_LENGTH_THRESHOLD
                else self._merge(window)
            )
            if lookback < len(left) and not self._stable(
                (left[-lookback - 1], merged[0])
            ):
                lookback *= 2
            elif lookahead < len(right) and not self._stable(
                (merged[-1], right[lookahead])
            ):
                lookahead *= 2
            else:
                return left[:-lookback] + merged + right[lookahead:]

    def _stable(self, pair: Tokens) -> bool:
        return self._short_window(pair) == pair

    def _merge(self, window: Tokens) -> Tokens:
        """Re-encode a window's bytes from scratch, indexing tokens by their start offset."""
        data = b"".join([self._spellings[token] for token in window])
        size, get_rank = len(data), self._ranks.get
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heapq.heappop(heap)
            right_start = ends[start]
            if not 0 < right_start < end or ends[right_start] != end:
                continue
            ends[start], ends[right_start], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(data[starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )

    def _runs_of_matches(self, data: bytes) -> Iterator[list[str]]:
        """Pre-tokenize a text, yielding the split pattern's matches in batches of bounded size."""
        text = data.decode(errors="surrogateescape")
        pattern = self._splitters[
            0 if data.isascii() or not _NON_BMP_LEAD_BYTE.search(data) else -1
        ]
        if len(text) <= BLOCK_BYTES and not pattern.groups:
            yield pattern.findall(text)
            return
        matches = pattern.finditer(text)
        while batch := [match[0] for match in islice(matches, BLOCK_BYTES)]:
            yield batch

    def _encode_run(self, matches: list[str]) -> bytes:
        encode_cached = self._short_match
        encode = self._encode_match
        return b"".join(
            [
                (
                    encode_cached(match)
                    if len(match) < _SHORT_LENGTH_THRESHOLD
                    else encode(match)
                )
                for match in matches
            ]
        )

    def _encode_match(self, match: str) -> bytes:
        """Encode one match as packed token ids.

        A match found in the vocabulary maps directly to that token, even if no merges produce it.
        """
        data = match.encode(errors="surrogateescape")
        if data in self._ranks:
            return array("i", [self._ranks[data]]).tobytes()
        return array("i", self.reduce(data) if data else ()).tobytes()

    def _decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return b"".join(self._spellings[ids].tolist())
        return self._decode(ids[: len(ids) // 2]) + self._decode(ids[len(ids) // 2 :])
