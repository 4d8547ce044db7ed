"""Exact substring deduplication using Aho-Corasick automata of duplicate phrases.

A *window* is a sequence of consecutive words in one document. A word is removed if it falls in a
window that also occurs in a document with a smaller id. Shuffling every window would move several
times the corpus size, so candidates are pruned in stages, none of which can miss a duplicate:

1. The *anchor* of a window is the minimum hash of its half-length phrases, as in Schleimer et
   al., "Winnowing" (SIGMOD 2003). Equal windows have equal anchors, and adjacent windows usually
   share one, so only one row per *span* of windows with the same anchor is aggregated.
2. Windows whose anchor occurs in multiple documents are grouped by their own hash to find the
   first document containing each one: its *source*.
3. Enough duplicate windows to cover each repeated passage are verified against their sources,
   which provide the actual text.
4. These phrases are joined to their candidate documents. Each block of documents compiles its own
   shard of phrases into Aho-Corasick automata and scans its documents with them. Documents with
   no candidate phrases are never shuffled. Each chunk of a long document gets its own shard.

Automaton size is independent of corpus size, and no document is scanned against all shards. Words
are removed only on an exact match with the source, so at worst a hash collision keeps a duplicate.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from cohortlab.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    span_hashes,
)
from cohortlab.llm.frames import unique_column_name
from cohortlab.llm.texts import (
    Words,
    exceeds_block_size,
    list_array,
    split_into_chunks,
    struct_array,
    map_text_blocks,
    flat_map_text_blocks,
)
from cohortlab.operators.joins import prefilter, sparse_join, split_join
from cohortlab.sources.workspace import ScratchScope, materialize

# Target phrase bytes per automaton. Each byte needs a trie node of about 80 bytes.
_AUTOMATON_BYTES = 1 << 19

# Batch size for hashing the phrases of a long text.
_HASHED_PHRASES = 1 << 10


def remove_repeated_passages(
    docs: DataFrame, *, width: int = 50, name: str = "dedup"
) -> DataFrame:
    """Add a struct column holding each text with its duplicate ``width``-word windows removed.

    The struct has ``n_words``, ``n_removed``, the ``removed`` spans (zero-based word offsets, end
    exclusive) and the remaining ``text``, with whitespace preserved. Null texts and texts without
    duplicates are returned unchanged. Duplicates within a document or between rows with the same
    id are ignored. Rows with a null id are excluded from matching. Other columns pass through,
    except an existing ``name`` column, which is replaced. Texts are searched in full regardless
    of length, and empty input produces empty output.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    with ScratchScope() as scratch:
        covering_windows = _select_covering_windows(
            texts, _find_candidate_docs(texts, width), width
        )
        phrases = scratch.keep(_fetch_source_phrases(texts, covering_windows, width))

    phrases_col = unique_column_name(docs, f"{name}_phrases")
    dedup_result = map_text_blocks(
        partial(_remove_occurrences, width=width),
        "struct<n_words: long, n_removed: long, "
        "removed: array<struct<start: long, end: long>>, text: binary>",
        "text",
        "doc_id",
        phrases_col,
    )
    remaining_text = coalesce(
        col(name)["text"].cast("string"), col("text").cast("string")
    )
    return (
        sparse_join(docs, phrases.withColumnRenamed("phrases", phrases_col), ["doc_id"])
        .withColumn(name, dedup_result)
        .withColumn(name, col(name).withField("text", remaining_text))
        .drop(phrases_col)
    )


def _find_candidate_docs(texts: DataFrame, width: int) -> DataFrame:
    """Return the documents that share anchors with other documents, along with those anchors.

    An anchor is ``uniform`` if all its spans contain the same words, as inside copied text, and
    ``ragged`` if they differ, as at passage boundaries.
    """
    schema = "doc_id long, anchor long, wording int"
    with ScratchScope() as scratch:
        extract_spans = partial(_extract_anchor_spans, width=width)
        spans = materialize(
            flat_map_text_blocks(
                extract_spans, schema, texts, "doc_id", overlap=width - 1
            )
        )
        shared_anchors = materialize(
            spans.groupBy("anchor")
            .agg(
                count("*").alias("holders"),
                (F.min("doc_id") < F.max("doc_id")).alias("shared"),
                (F.min("wording") == F.max("wording")).alias("uniform"),
            )
            .filter("shared")
        )
        shared_spans = split_join(
            prefilter(spans, shared_anchors, ["anchor"]),
            shared_anchors,
            ["anchor"],
            "holders",
        )
        return scratch.keep(
            shared_spans.groupBy("doc_id").agg(
                collect_list(when(col("uniform"), col("anchor"))).alias("uniform"),
                collect_list(when(~col("uniform"), col("anchor"))).alias("ragged"),
            )
        )


def _select_covering_windows(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Select a small set of windows from earlier sources covering each document's duplicate words.

    Among duplicate windows that start in the same bucket of ``width`` words, the first and last
    cover the rest. This bounds a document's phrases to about twice its own length.
    """
    schema = "doc_id long, place long, window long"
    with ScratchScope() as scratch:
        extract_windows = partial(_extract_candidate_windows, width=width)
        joined = _join_texts(candidates, texts)
        extra_cols = ("doc_id", "uniform", "ragged")
        windows = materialize(
            flat_map_text_blocks(
                extract_windows, schema, joined, *extra_cols, overlap=width - 1
            )
        )
        sources = materialize(
            windows.groupBy("window")
            .agg(
                count("*").alias("holders"),
                F.min("doc_id").alias("source"),
                (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            )
            .filter("shared")
        )
        duplicates = split_join(windows, sources, ["window"], "holders").filter(
            "source < doc_id"
        )
        endpoints = (
            struct(
                *(
                    agg_func(column, "place").alias(column)
                    for column in ("source", "window")
                )
            )
            for agg_func in (min_by, max_by)
        )
        buckets = duplicates.groupBy("doc_id", expr(f"place div {width}"))
        covering_windows = buckets.agg(array_distinct(array(*endpoints)).alias("ends"))
        return scratch.keep(covering_windows.select("doc_id", inline("ends")))


def _fetch_source_phrases(
    texts: DataFrame, covering_windows: DataFrame, width: int
) -> DataFrame:
    """Return the ``phrases`` to search for in each document, extracted from their sources."""
    requests = materialize(
        covering_windows.groupBy("source", "window")
        .agg(count("*").alias("seekers"))
        .groupBy(col("source").alias("doc_id"))
        .agg(collect_list(struct("window", "seekers")).alias("orders"))
    )
    schema = "source long, window long, seekers long, words binary"
    extract_texts = partial(_extract_window_texts, width=width)
    sources = _join_texts(requests, texts)
    phrases = materialize(
        flat_map_text_blocks(
            extract_texts, schema, sources, "doc_id", "orders", overlap=width - 1
        )
    )
    doc_phrases = split_join(covering_windows, phrases, ["source", "window"], "seekers")
    return doc_phrases.groupBy("doc_id").agg(
        collect_list(struct("source", "words")).alias("phrases")
    )


def _join_texts(selected_docs: DataFrame, texts: DataFrame) -> DataFrame:
    return prefilter(texts, selected_docs, ["doc_id"]).join(selected_docs, "doc_id")


class _Windows:
    """Word windows of a block of texts, grouped into spans that share an anchor."""

    def __init__(self, texts: list[bytes], width: int) -> None:
        self.words = Words(texts)
        self.word_hashes = self.words.hashes()
        self.starts, self.owners = self.words.shingles(width)

        half_width = (width + 1) // 2
        positions = np.arange(len(self.word_hashes) - half_width + 1)
        half_hashes = span_hashes(self.word_hashes, positions, positions + half_width)
        anchors = _sliding_minima(half_hashes, width - half_width + 1)[
            self.starts
        ].view(np.int64)
        self.firsts = np.flatnonzero(
            run_start_mask(anchors) | run_start_mask(self.owners)
        )
        self.lengths = np.diff(self.firsts, append=len(anchors))
        self.anchors = anchors[self.firsts]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_anchor_spans(texts: list[bytes], ids: pa.Array, width: int) -> dict:
    windows = _Windows(texts, width)
    starts = windows.starts[windows.firsts]
    content_hashes = span_hashes(
        windows.word_hashes, starts, starts + windows.lengths - 1 + width
    )
    return {
        "doc_id": ids.take(windows.owners[windows.firsts]),
        "anchor": windows.anchors,
        "wording": content_hashes.astype(np.int32),
    }


def _extract_candidate_windows(
    texts: list[bytes], ids: pa.Array, uniform: pa.Array, ragged: pa.Array, width: int
) -> dict:
    """Return all windows of ragged spans, and just enough windows to cover uniform spans."""
    windows = _Windows(texts, width)
    span_indices = lengths_to_parent_indices(windows.lengths)
    offset_in_span = np.arange(len(span_indices)) - windows.firsts[span_indices]
    is_covering = (offset_in_span % width == 0) | (
        offset_in_span == windows.lengths[span_indices] - 1
    )
    is_uniform, is_ragged = (
        np.isin(windows.anchors, anchors.flatten().to_numpy())[span_indices]
        for anchors in (uniform, ragged)
    )
    is_selected = is_ragged | (is_uniform & is_covering)
    starts = windows.starts[is_selected]
    row_indices = windows.owners[is_selected]
    # Give each text its own base offset for positions, in case two texts share an id.
    base_offsets = (
        np.array([zlib.crc32(text) << 30 for text in texts]) - windows.words.bounds[:-1]
    )
    return {
        "doc_id": ids.take(row_indices),
        "place": starts + base_offsets[row_indices],
        "window": span_hashes(windows.word_hashes, starts, starts + width).view(
            np.int64
        ),
    }


def _extract_window_texts(
    texts: list[bytes], ids: pa.Array, orders: pa.Array, width: int
) -> dict:
    """Extract the windows requested in ``orders`` from each text, delimited by single spaces."""
    words = Words(texts)
    starts, row_indices = words.shingles(width)
    requests = orders.flatten()
    request_rows = lengths_to_parent_indices(orders.value_lengths().to_numpy())
    window_keys = span_hashes(words.hashes(), starts, starts + width) ^ mix64(
        row_indices.view(np.uint64)
    )
    request_keys = requests.field("window").to_numpy().view(np.uint64) ^ mix64(
        request_rows.view(np.uint64)
    )
    _, window_indices, request_indices = np.intersect1d(
        window_keys, request_keys, return_indices=True
    )
    normalized, space_offsets = words.spaced()
    phrases = [
        normalized[space_offsets[start] : space_offsets[start + width] + 1]
        for start in starts[window_indices].tolist()
    ]
    return {
        "source": ids.take(request_rows[request_indices]),
        "window": requests.field("window").take(request_indices),
        "seekers": requests.field("seekers").take(request_indices),
        "words": pa.array(phrases, pa.binary()),
    }


def _automata(phrases: list[bytes]) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that report each match by its index in ``phrases``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    size = 0
    for index, phrase in enumerate(phrases):
        size += len(phrase) * automaton.add_word(phrase.decode("latin-1"), index)
        if size >= _AUTOMATON_BYTES or index == len(phrases) - 1:
            automaton.make_automaton()
            yield automaton
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            size = 0


def _covered_word_mask(
    words: Words, ids: pa.Array, phrases: pa.StructArray, width: int
) -> np.ndarray:
    """Return a mask of the words covered by a matching phrase from a document with a smaller id."""
    normalized, space_offsets = words.spaced()
    haystack = normalized.decode("latin-1")
    source_ids = phrases.field("source").to_numpy()
    doc_ids = ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
    row_indices = lengths_to_parent_indices(words.counts)
    end_by_start = np.zeros(len(row_indices), np.int64)
    for automaton in _automata(phrases.field("words").to_pylist()):
        matches = np.fromiter(chain.from_iterable(automaton.iter(haystack)), np.int64)
        ends = np.searchsorted(space_offsets, matches[::2])
        match_rows = row_indices[ends - 1]
        ends = ends[
            (row_indices[ends - width] == match_rows)
            & (source_ids[matches[1::2]] < doc_ids[match_rows])
        ]
        end_by_start[ends - width] = ends
    return np.maximum.accumulate(end_by_start) > np.arange(len(end_by_start))


def _remove_occurrences(
    texts: list[bytes], ids: pa.Array, phrases: pa.Array, width: int
) -> pa.Array:
    """Remove phrase matches, batching consecutive short texts and chunking each long text."""
    is_long = exceeds_block_size(texts)
    batch_starts = np.flatnonzero(run_start_mask(is_long) | is_long).tolist()
    results = []
    for start, end in pairwise([*batch_starts, len(texts)]):
        match_args = ids[start:end], phrases[start:end].flatten(), width
        if is_long[start]:
            results.append(_remove_occurrences_chunked(texts[start], *match_args))
        else:
            results.append(_remove_occurrences_batched(texts[start:end], *match_args))
    return pa.concat_arrays(results)


def _remove_occurrences_batched(
    texts: list[bytes], ids: pa.Array, phrases: pa.Array, width: int
) -> pa.Array:
    words = Words(texts)
    row_indices = lengths_to_parent_indices(words.counts)
    covered = _covered_word_mask(words, ids, phrases, width)
    run_starts = np.flatnonzero(run_start_mask(covered) | run_start_mask(row_indices))
    starts = run_starts[covered[run_starts]]
    ends = np.append(run_starts, len(covered))[1:][covered[run_starts]]
    span_rows = row_indices[starts]

    # Remove each span together with its trailing whitespace.
    keep_mask = np.ones(len(words.raw), bool)
    byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[ends], words.text_starts[span_rows + 1]
    )
    for byte_start, byte_end in zip(words.starts[starts], byte_ends, strict=True):
        keep_mask[byte_start:byte_end] = False
    remaining_texts: list[bytes | None] = [None] * len(texts)
    for row in np.unique(span_rows):
        text_slice = slice(words.text_starts[row], words.text_starts[row + 1] - 1)
        remaining_texts[row] = words.raw[text_slice][keep_mask[text_slice]].tobytes()

    spans = struct_array(
        start=starts - words.bounds[span_rows], end=ends - words.bounds[span_rows]
    )
    return struct_array(
        n_words=words.counts,
        n_removed=np.bincount(row_indices[covered], minlength=len(texts)),
        removed=list_array(spans, span_rows, len(texts)),
        text=pa.array(remaining_texts, pa.binary()),
    )


def _covered_word_mask_chunked(
    text: bytes, ids: pa.Array, phrases: pa.Array, width: int
) -> np.ndarray:
    """Compute ``_covered_word_mask`` for a long text, one chunk at a time.

    Each chunk is searched only for phrases whose hash matches one of its windows. Scanning the
    whole text with all of its automata would be quadratic in its length.
    """
    phrase_hashes = np.zeros(len(phrases), np.uint64)
    for start in range(0, len(phrases), _HASHED_PHRASES):
        batch = slice(start, start + _HASHED_PHRASES)
        phrase_words = Words(phrases.field("words")[batch].to_pylist())
        phrase_hashes[batch] = span_hashes(
            phrase_words.hashes(), phrase_words.bounds[:-1], phrase_words.bounds[1:]
        )
    order = np.argsort(phrase_hashes)
    phrase_hashes = phrase_hashes[order]

    chunk_masks, overlap_mask = [], np.zeros(0, bool)
    for chunk in split_into_chunks(text, width - 1):
        words = Words([chunk])
        starts, _ = words.shingles(width)
        window_hashes = np.unique(span_hashes(words.hashes(), starts, starts + width))
        lows, highs = (
            np.searchsorted(phrase_hashes, window_hashes, side)
            for side in ("left", "right")
        )
        covered = _covered_word_mask(
            words, ids, phrases.take(order[concat_ranges(lows, highs - lows)]), width
        )
        covered[: len(overlap_mask)] |= overlap_mask
        chunk_masks.append(covered[: len(starts)])
        overlap_mask = covered[len(starts) :]
    return np.concatenate([*chunk_masks, overlap_mask])


def _remove_occurrences_chunked(
    text: bytes, ids: pa.Array, phrases: pa.Array, width: int
) -> pa.Array:
    covered = _covered_word_mask_chunked(text, ids, phrases, width)
    boundaries = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    spans = struct_array(start=boundaries[::2], end=boundaries[1::2])
    remaining_text = (
        b"".join(_drop_covered_words(text, covered)) if len(spans) else None
    )
    return struct_array(
        n_words=[len(covered)],
        n_removed=[np.count_nonzero(covered)],
        removed=pa.ListArray.from_arrays([0, len(spans)], spans),
        text=pa.array([remaining_text], pa.binary()),
    )


def _drop_covered_words(text: bytes, covered: np.ndarray) -> Iterator[bytes]:
    """Yield chunks of a text with the ``covered`` words and their trailing whitespace removed."""
    keep_mask = np.append(True, ~covered)
    for chunk in split_into_chunks(text):
        words = Words([chunk])
        segment_lengths = np.diff(words.starts, prepend=0, append=len(words.raw))
        yield words.raw[1:-1][
            np.repeat(keep_mask[: len(segment_lengths)], segment_lengths)[1:-1]
        ].tobytes()
        keep_mask = keep_mask[len(words.starts) :]
