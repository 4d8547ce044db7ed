"""Language identification using rank-order profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams of one to three characters, extracted from lowercased runs of letters padded with
a space at both ends. A document is assigned the language with the smallest out-of-place distance.
Ties in n-gram frequency are broken by length (shortest first), then by code point.

Each n-gram is packed into one integer: three 21-bit code points, right-padded with zeros.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
    when,
)

from cohortlab.llm.arrays import lengths_to_offsets, run_start_mask
from cohortlab.llm.texts import (
    LARGE_BLOCK_BYTES,
    iter_text_chunks,
    struct_array,
    map_text_blocks,
    flat_map_text_blocks,
)
from cohortlab.sources.workspace import ScratchScope, materialize

UNDETERMINED = "und"

# Limits the number of profiles sent to a task. More languages require more passes over the texts.
LANGUAGES_PER_BATCH = 1_000

_CODE_POINT_BITS = 21
_ABSENT, _BLANK = 0, 1


@dataclass(frozen=True)
class LanguageModel:
    """Language ``profiles``: the ``size`` most frequent n-grams per language, in rank order."""

    profiles: DataFrame
    size: int

    def identify(
        self, docs: DataFrame, *, name: str = "found", top: int = 300
    ) -> DataFrame:
        """Add a struct of predicted ``language`` and ``score``, using each text's ``top`` n-grams.

        The score ranges from 1 (all ranks match) to 0 (no n-gram is in the profile). Ties go to
        the first language in code point order. The result is ``und`` with score 0 if the text is
        null or has no letters, or if the model is empty. Each row is classified independently,
        without truncation. Other columns pass through, but column ``name`` is overwritten.
        """
        predictions = self._verdicts(top)
        result_df = docs.withColumn(name, next(predictions))
        checkpoints = []
        with ScratchScope() as scratch:
            for candidate in predictions:
                current_df = materialize(result_df)
                scratch.release(*checkpoints)
                best = when(
                    candidate["score"] > current_df[name]["score"], candidate
                ).otherwise(current_df[name])
                result_df, checkpoints = current_df.withColumn(name, best), [current_df]
            for checkpoint in checkpoints:
                scratch.keep(checkpoint)
        return result_df

    def unknown(self, languages: Collection[str]) -> list[str]:
        """Return the given ``languages`` that have no profile."""
        known_df = self.profiles.filter(col("language").isin(*languages)).select(
            "language"
        )
        return sorted({*languages} - {language for (language,) in known_df.collect()})

    def _verdicts(self, top: int) -> Iterator[Column]:
        """Yield one prediction column per bounded batch of profiles, in code point order."""
        return_type = "struct<language: string, score: double>"
        page = self.profiles.orderBy("language").take(LANGUAGES_PER_BATCH + 1)
        while True:
            profiles = {
                language: np.array(ngrams)
                for language, ngrams in page[:LANGUAGES_PER_BATCH]
            }
            yield map_text_blocks(
                partial(_predict_languages, profiles, self.size, top),
                return_type,
                "text",
            )
            if len(page) <= LANGUAGES_PER_BATCH:
                return
            remaining_df = self.profiles.filter(col("language") >= page[-1]["language"])
            page = remaining_df.orderBy("language").take(LANGUAGES_PER_BATCH + 1)


def fit_language_model(
    docs: DataFrame, *, label: str = "lang", size: int = 1_000
) -> LanguageModel:
    """Build a profile of ``size`` n-grams for each ``label`` from all texts with that label.

    Any number of labels is supported. Rows with a null label or no letters are skipped, duplicates
    are counted each time, and other columns are ignored. Empty input produces an empty model.
    """
    labelled_df = docs.select(
        "text", col(label).cast("string").alias("language")
    ).dropna()
    schema = "language string, gram long, count long"
    counts = flat_map_text_blocks(
        _count_ngrams_by_language,
        schema,
        labelled_df,
        "language",
        block_bytes=LARGE_BLOCK_BYTES,
    )
    length_keys = [
        col("gram") % (1 << bits) != 0
        for bits in (_CODE_POINT_BITS, 2 * _CODE_POINT_BITS)
    ]
    rank_window = Window.partitionBy("language").orderBy(
        desc("count"), *length_keys, "gram"
    )
    profiles = (
        counts.groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= size)
        .groupBy("language")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"].alias("grams"))
    )
    return LanguageModel(materialize(profiles), size)


def _predict_languages(
    profiles: dict[str, np.ndarray], size: int, top: int, texts: list[bytes]
) -> pa.Array:
    text_ids, ngrams, ranks = _rank_ngrams(texts, min(top, size))
    encoded = pa.array(ngrams).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    ngram_ids = encoded.indices.to_numpy()
    max_distances = np.bincount(text_ids, minlength=len(texts)) * size

    predictions = np.full(len(texts), UNDETERMINED, object)
    min_distances = np.where(max_distances, np.inf, 0)
    for language, profile in profiles.items():
        _, matched_ids, profile_ranks = np.intersect1d(
            vocabulary, profile, True, return_indices=True
        )
        expected_ranks = np.full(len(vocabulary), 2 * size)
        expected_ranks[matched_ids] = profile_ranks
        penalties = np.minimum(np.abs(expected_ranks[ngram_ids] - ranks), size)
        distances = np.bincount(text_ids, penalties, len(texts))
        predictions[distances < min_distances] = language
        min_distances = np.minimum(min_distances, distances)
    scores = np.maximum(max_distances - min_distances, 0) / np.maximum(max_distances, 1)
    return struct_array(language=pa.array(predictions, pa.string()), score=scores)


def _count_ngrams_by_language(texts: list[bytes], languages: pa.Array) -> dict:
    labels = languages.dictionary_encode()
    groups, ngrams, counts = _count_ngrams(texts, labels.indices.to_numpy())
    return {"language": labels.dictionary.take(groups), "gram": ngrams, "count": counts}


def _rank_ngrams(
    texts: list[bytes], top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram and rank for each text's ``top`` n-grams."""
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((text_ids << 32) - counts, kind="stable")
    text_ids = text_ids[order]
    ranks = np.arange(len(order)) - lengths_to_offsets(np.bincount(text_ids))[text_ids]
    is_top = ranks < top
    return text_ids[is_top], ngrams[order[is_top]], ranks[is_top]


def _count_ngrams(texts: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group of texts, returning (groups, n-grams, counts), shortest first."""
    return reduce(
        _merge_ngram_counts,
        (
            _count_block_ngrams(chunks, groups[rows])
            for chunks, rows in iter_text_chunks(texts)
        ),
    )


def _merge_ngram_counts(*tallies: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    groups, ngrams, counts = map(np.concatenate, zip(*tallies, strict=True))
    length_keys = [
        ngrams % (1 << bits) != 0 for bits in (2 * _CODE_POINT_BITS, _CODE_POINT_BITS)
    ]
    order = np.lexsort([ngrams, groups, *length_keys])
    run_starts = np.flatnonzero(
        run_start_mask(groups[order]) | run_start_mask(ngrams[order])
    )
    return (
        groups[order[run_starts]],
        ngrams[order[run_starts]],
        np.add.reduceat(counts[order], run_starts),
    )


def _count_block_ngrams(
    texts: list[bytes], groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count a block's n-grams, sorting only trigrams and deriving shorter ones from prefixes."""
    symbols, alphabet, lengths = _encode_letters(texts)
    bits = len(alphabet).bit_length()
    key_type = np.min_scalar_type((int(groups.max()) + 1 << 3 * bits) - 1 | 1 << 16)
    first, second, third = (
        np.roll(symbols, -offset).astype(key_type) for offset in range(3)
    )
    keys = np.repeat(groups.astype(key_type), lengths)
    for symbol in (first, second, third * (second != _BLANK)):
        keys = keys << bits | symbol
    keys, counts = np.unique(keys, return_counts=True)

    results = []
    for width in (3, 2, 1):
        unpacked = [
            (keys >> bits * pos) & (1 << bits) - 1 for pos in reversed(range(width))
        ]
        is_valid = (unpacked[-1] != _ABSENT) & (np.maximum.reduce(unpacked) > _BLANK)
        code_points = (alphabet[symbol[is_valid]] for symbol in unpacked)
        ngrams = sum(
            code << _CODE_POINT_BITS * (2 - pos) for pos, code in enumerate(code_points)
        )
        results.append(
            (
                (keys[is_valid] >> bits * width).astype(np.int64),
                ngrams,
                counts[is_valid],
            )
        )
        prefix_starts = np.flatnonzero(run_start_mask(keys >> bits))
        keys, counts = keys[prefix_starts] >> bits, np.add.reduceat(
            counts, prefix_starts
        )
    return tuple(map(np.concatenate, zip(*reversed(results), strict=True)))


def _encode_letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Dictionary-encode the texts' letters, returning the indices, alphabet and padded lengths."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    letters = [code for code in np.flatnonzero(counts).tolist() if chr(code).isalpha()]
    symbol_lookup = np.full(len(counts), _BLANK, np.uint32)
    symbol_lookup[letters] = _BLANK + 1 + np.arange(len(letters))
    return (
        symbol_lookup[code_points],
        np.array([0, ord(" "), *letters]),
        list(map(len, padded)),
    )
