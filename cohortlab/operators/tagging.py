"""Tag text columns with labels by substring matching against a vocabulary."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    sequence,
    sort_array,
    substr,
    when,
)

from cohortlab.operators.joins import salted_join

MAX_INLINE_TERMS = 2_000


def tag_by_terms(
    df: DataFrame,
    key: str,
    text_col: str,
    terms: DataFrame,
    max_inline: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Return each row's unique ``key`` and the ``labels`` of the terms found in ``text_col``.

    ``terms`` has the columns ``label`` and ``term``; null and empty terms are ignored. Up to
    ``max_inline`` terms are inlined as one regex per label, which avoids a shuffle. A larger
    vocabulary is joined to the text's substrings instead, with the same result.
    """
    valid_terms = (
        terms.select("label", "term")
        .filter("label IS NOT NULL AND term <> ''")
        .distinct()
    )
    vocabulary = valid_terms.take(max_inline + 1)
    if len(vocabulary) <= max_inline:
        return _tag_by_pattern(df, key, text_col, vocabulary)
    return _tag_by_join(df, key, text_col, valid_terms)


def _tag_by_pattern(
    df: DataFrame, key: str, text_col: str, vocabulary: Sequence[Row]
) -> DataFrame:
    terms_by_label = defaultdict(list)
    for label, term in sorted(vocabulary):
        terms_by_label[label].append(re.escape(term))
    label_exprs = (
        when(col(text_col).rlike("|".join(terms)), label)
        for label, terms in terms_by_label.items()
    )
    return df.select(
        key, array_compact(array(*label_exprs).cast("array<string>")).alias("labels")
    )


def _tag_by_join(df: DataFrame, key: str, text_col: str, terms: DataFrame) -> DataFrame:
    term_lengths = terms.agg(collect_set(length("term"))).scalar()
    max_start = length(text_col) - col("_length") + 1
    substrings = (
        df.select(key, text_col, term_lengths.alias("_lengths"))
        .select(key, text_col, explode("_lengths").alias("_length"))
        .filter(max_start >= 1)
        .withColumn("_start", explode(sequence(lit(1), max_start)))
        .select(key, substr(text_col, "_start", "_length").alias("term"))
    )
    matches = salted_join(substrings, terms, ["term"], spread_by=key)
    labels_by_key = matches.groupBy(key).agg(
        sort_array(collect_set("label")).alias("labels")
    )
    tagged = df.select(key).join(labels_by_key, key, "left")
    return tagged.withColumn("labels", coalesce("labels", array()))
