"""A quality classifier that uses gradient-boosted trees over document-level text statistics.

The statistics are language-independent ratios and counts. They are computed in one pass without a
shuffle, and are small enough to store for retraining.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg

from cohortlab.functions.columns import ColumnOrName
from cohortlab.llm.arrays import run_start_mask, span_hashes
from cohortlab.llm.boosting import BoostedTrees, fit_boosted_trees
from cohortlab.llm.frames import bounded_sample
from cohortlab.llm.texts import (
    Words,
    iter_text_chunks,
    split_into_chunks,
    split_into_byte_slices,
    map_text_blocks,
)

_PROSE_PUNCTUATION = ".,;:'\"()-"

_LINE_END = re.compile(rb"\n")

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "white_space": string.whitespace.encode(),
    "line_feeds": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}

STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_bytes",
    "log_words",
    "log_longest_word",
    "mean_word_bytes",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_word_triples",
    "repeated_lines",
)


def document_statistics(text: ColumnOrName = "text") -> Column:
    """Compute ``STATISTICS`` over the untruncated text. Null or empty text yields all zeros."""
    return map_text_blocks(_compute_statistics, "array<float>", text)


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = 50_000,
) -> BoostedTrees:
    """Train a classifier for a 0/1 ``label`` on the ``statistics`` of the labelled documents.

    The tables are joined on ``doc_id``; their other columns are ignored. Training uses at most
    ``max_rows`` labelled documents, sampled by a hash of the id. Rows with a null id or label are
    dropped, and a duplicated document counts once, with its mean label. If no training rows
    remain, as with an empty table, the model scores every text 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg(label).alias("label")).dropna()
    examples = (
        features.select("doc_id", "statistics").join(mean_labels, "doc_id").distinct()
    )
    sample = bounded_sample(examples, "doc_id", max_rows).toArrow()
    feature_matrix = _to_matrix(sample["statistics"].combine_chunks())
    return fit_boosted_trees(feature_matrix, sample["label"].to_numpy())


def quality_score(
    model: BoostedTrees, statistics: ColumnOrName = "statistics"
) -> Column:
    """Predict the probability that a document with these statistics is labelled 1.

    Rows are scored independently, so duplicate rows and identical texts get the same score.
    """

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_matrix(batch)))

    return score(statistics)


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_statistics(texts: list[bytes]) -> pa.Array:
    values = _byte_statistics(texts) | _word_statistics(texts)
    values["repeated_lines"] = list(map(_duplicate_line_ratio, texts))
    matrix = np.column_stack([values[name] for name in STATISTICS]).astype(np.float32)
    return pa.array(list(matrix), pa.list_(pa.float32()))


def _duplicate_line_ratio(text: bytes) -> float:
    n_lines, seen = 0, set()
    for chunk in split_into_chunks(text, gaps=_LINE_END):
        lines = list(filter(None, chunk.split(b"\n")))
        n_lines += len(lines)
        seen.update(lines)
    return 1 - len(seen) / n_lines if n_lines else 0


def _byte_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [
            sum(
                np.bincount(part, minlength=256)
                for part in split_into_byte_slices(text)
            )
            for text in texts
        ]
    )
    sizes = counts.sum(axis=1)
    ratios = counts / np.maximum(sizes, 1)[:, None]
    return {
        **{
            name: ratios[:, list(members)].sum(axis=1)
            for name, members in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(ratios * np.log2(np.where(counts, ratios, 1))).sum(axis=1),
        "log_bytes": np.log1p(sizes),
    }


def _word_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute word statistics in chunks, retaining only one key per word and per trigram."""
    n_rows = len(texts)
    word_keys = []
    trigram_keys = []
    counts, word_bytes, short_counts, max_lengths = np.zeros((4, n_rows))
    hashes = np.zeros(0, np.uint64)
    row_ids = np.zeros(0, np.int64)
    for chunks, chunk_rows in iter_text_chunks(texts):
        words = Words(chunks)
        lengths = words.ends - words.starts
        new_hashes = words.hashes()
        new_row_ids = np.repeat(chunk_rows, words.counts)
        counts[chunk_rows] += words.counts
        word_bytes += np.bincount(new_row_ids, lengths, n_rows)
        short_counts += np.bincount(new_row_ids, lengths <= 3, n_rows)
        max_lengths = np.maximum(
            max_lengths, _max_per_row(lengths, new_row_ids, n_rows)
        )
        word_keys.append(_keys(new_hashes, new_row_ids))

        # A trigram may start in the last two words of the previous chunk.
        hashes = np.append(hashes[-2:], new_hashes)
        row_ids = np.append(row_ids[-2:], new_row_ids)
        starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
        trigram_keys.append(
            _keys(span_hashes(hashes, starts, starts + 3), row_ids[starts])
        )

    per_word = 1 / np.maximum(counts, 1)
    duplicate_trigrams, _ = _count_duplicate_keys(trigram_keys, n_rows)
    duplicate_words, max_word_duplicates = _count_duplicate_keys(word_keys, n_rows)
    return {
        "log_words": np.log1p(counts),
        "log_longest_word": np.log1p(max_lengths),
        "mean_word_bytes": word_bytes * per_word,
        "short_words": short_counts * per_word,
        "repeated_words": duplicate_words * per_word,
        "commonest_word": max_word_duplicates * per_word,
        "repeated_word_triples": duplicate_trigrams * per_word,
    }


def _keys(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    return (row_ids << 48) | (hashes >> 16).astype(np.int64)


def _count_duplicate_keys(
    key_chunks: list[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-key duplicate counts. Empties ``key_chunks``."""
    keys = np.concatenate([key_chunks.pop() for _ in range(len(key_chunks))])
    keys.sort()
    keys = keys[~run_start_mask(keys)]
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    row_ids = keys[run_starts] >> 48
    return np.bincount(row_ids, counts, n_rows), _max_per_row(counts, row_ids, n_rows)


def _max_per_row(values: np.ndarray, row_ids: np.ndarray, n_rows: int) -> np.ndarray:
    max_values = np.zeros(n_rows, values.dtype)
    np.maximum.at(max_values, row_ids, values)
    return max_values
