"""Licence scanning with a positional index of rare words, using only built-in Spark functions.

The first pass over the corpus computes the inverse document frequency (IDF) of each template word.
Each template is then indexed by its rarest words and their positions. In the second pass, each
indexed word in a document votes for its template's start offset. When two votes agree, the
template's key phrases are verified and its remaining words are scored. No text is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from cohortlab.functions.columns import nested_lit
from cohortlab.llm.licence_templates import TEMPLATES, LicenceTemplate

# Matches a run of letters, digits and non-ASCII characters in lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TEMPLATES_SCHEMA = (
    "array<struct<template: int, label: string, "
    "words: array<struct<place: int, word: string, weight: double, mandatory: boolean>>>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    *,
    rare_words: int = 3,
    min_score: float = 0.6,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and licence ``matches``, ordered by text position.

    A match contains the ``template`` index, its ``label``, the ``start`` word offset (0-based;
    negative if the text begins mid-template) and a ``score``: the IDF-weighted fraction of template
    words found at their expected positions. A match requires all key phrases, two of the template's
    ``rare_words`` and at least ``min_score``, so every exact occurrence is found. Matching ignores
    punctuation and ASCII case.

    Null and empty texts have no words or matches. Every row is scanned without truncation, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    Matches with the same start are ordered by template index.
    """
    template_tokens = [_tokenize(template.text) for template in templates]
    if rare_words < 2 or not template_tokens or min(map(len, template_tokens)) < 2:
        raise ValueError(
            "a scan needs templates, each indexed under at least two words"
        )
    text = _lower_ascii(coalesce("text", lit("")), templates)
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    tokenized_df = docs.select("doc_id", words.alias("words"))
    idf = _compute_idf(
        tokenized_df, sorted({word for tokens in template_tokens for word in tokens})
    )

    records = [
        _build_template_record(template_id, template, idf)
        for template_id, template in enumerate(templates)
    ]
    votes = _collect_votes(
        _build_inverted_index(template_tokens, idf, rare_words), len(templates)
    )
    matches = _verify(
        _intersect_postings(col("votes")),
        nested_lit(records, _TEMPLATES_SCHEMA),
        len(templates),
    )
    return tokenized_df.withColumn("votes", votes).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        F.filter(matches, lambda match: match["score"] >= min_score).alias("matches"),
    )


def _lower_ascii(text: Column, templates: Sequence[LicenceTemplate]) -> Column:
    """Normalize the text so that template matching behaves as if only A to Z were lowercased.

    ``lower`` is much faster than ``translate`` but also folds non-ASCII letters. Only two of those
    map to ASCII.
    """
    if not all(template.text.isascii() for template in templates):
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)
    for letter in "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}":
        text = replace(text, lit(letter), lit("\N{REPLACEMENT CHARACTER}"))
    return lower(text)


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(tokenized_df: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each word over all documents."""
    matched_words = array_intersect("words", nested_lit(vocabulary, "array<string>"))
    # The empty string is never a token, so it serves as a sentinel for the document count.
    exploded_df = tokenized_df.select(
        explode(array_append(matched_words, "")).alias("word")
    )
    counts = defaultdict(int, exploded_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((counts[""] + 1) / (counts[word] + 1)) for word in vocabulary
    }


def _build_inverted_index(
    template_tokens: list[list[str]], idf: Mapping[str, float], rare_words: int
) -> dict[str, list[int]]:
    """Map each indexed word to the votes it produces at position 0 of a document.

    A vote is encoded as one integer: ``start * num_templates + template_id``.
    """
    postings = defaultdict(list)
    for template_id, tokens in enumerate(template_tokens):
        ranked_tokens = sorted(enumerate(tokens), key=lambda entry: -idf[entry[1]])
        for position, word in ranked_tokens[:rare_words]:
            postings[word].append(template_id - position * len(template_tokens))
    return postings


def _build_template_record(
    template_id: int, template: LicenceTemplate, idf: Mapping[str, float]
) -> dict:
    tokens = _tokenize(template.text)
    mandatory = set()
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        starts = [
            i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(f"a key phrase of {template.label} is not in its text")
        mandatory.update(range(starts[0], starts[0] + len(phrase)))
    words = [
        {
            "place": position,
            "word": word,
            "weight": idf[word],
            "mandatory": position in mandatory,
        }
        for position, word in enumerate(tokens)
    ]
    return {"template": template_id, "label": template.label, "words": words}


def _collect_votes(postings: Mapping[str, list[int]], num_templates: int) -> Column:
    index = nested_lit(postings, "map<string, array<long>>")

    def get_votes(word: Column, position: Column) -> Column:
        shifted = transform(
            index[word], lambda vote: vote + position.cast("long") * num_templates
        )
        return when(word.isin(*postings), shifted).otherwise(array())

    return sort_array(flatten(transform("words", get_votes)))


def _intersect_postings(votes: Column) -> Column:
    """Intersect the postings by keeping the sorted votes that occur more than once."""
    return array_distinct(F.filter(votes, lambda vote, i: vote == get(votes, i + 1)))


def _verify(votes: Column, template_records: Column, num_templates: int) -> Column:
    def decode_vote(vote: Column) -> Column:
        entry = template_records[pmod(vote, lit(num_templates)).cast("int")]
        return struct(
            entry.alias("entry"), floor(vote / num_templates).cast("int").alias("start")
        )

    def word_matches(candidate: Column, word: Column) -> Column:
        return get("words", candidate["start"] + word["place"]).eqNullSafe(word["word"])

    def has_key_phrases(candidate: Column) -> Column:
        words = candidate["entry"]["words"]
        return forall(
            words, lambda word: ~word["mandatory"] | word_matches(candidate, word)
        )

    def score_candidate(candidate: Column) -> Column:
        entry = candidate["entry"]
        matched_words = F.filter(
            entry["words"], lambda word: word_matches(candidate, word)
        )
        return struct(
            entry["template"].alias("template"),
            entry["label"].alias("label"),
            candidate["start"].cast("long").alias("start"),
            (_total_weight(matched_words) / _total_weight(entry["words"])).alias(
                "score"
            ),
        )

    return transform(
        F.filter(transform(votes, decode_vote), has_key_phrases), score_candidate
    )


def _total_weight(words: Column) -> Column:
    return aggregate(words, lit(0.0), lambda acc, word: acc + word["weight"])
