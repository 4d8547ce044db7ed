"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from cohortlab.llm import queries, substrings
from cohortlab.llm.substrings import remove_repeated_passages
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for _, window in iter_windows(split_words(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, window in iter_windows(words)
            if first_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        results.append(
            (doc_id, len(words), len(removed), sorted(removed), remaining_words)
        )
    return sorted(results)


def run_substring_dedup(spark, rows: list[tuple], width: int) -> list[tuple]:
    docs = make_documents(spark, rows)
    result = remove_repeated_passages(docs, width=width).select("doc_id", "dedup.*")
    return sorted(
        (
            doc_id,
            n_words,
            n_removed,
            [n for span in spans for n in range(*span)],
            split_words(text),
        )
        for doc_id, n_words, n_removed, spans, text in result.collect()
    )


@pytest.mark.parametrize(
    ("width", "alphabet"), [(1, "abcdefghijklmnopqrstuvwxyzß"), (9, "ab")]
)
def test_matches_brute_force_on_repetitive_random_texts(spark, width, alphabet):
    rng = random.Random(width)

    def make_random_text() -> str:
        words = rng.choices(alphabet, k=rng.randint(0, 4 * width))
        return "".join(word + rng.choice([" ", "\n", " \t "]) for word in words)

    rows = [(rng.randint(-30, 30), make_random_text()) for _ in range(50)]
    assert run_substring_dedup(spark, rows, width) == brute_force(rows, width)


def test_matches_brute_force_on_injected_passages_duplicates_and_edge_cases(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(substrings, "_AUTOMATON_BYTES", 50_000)
    passage = generate_text(120, "passage").split()
    long_text = generate_text(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "loop " * 49,
        "loop " * 300,
        "loop " * 50,
        "a b c " * 40,
    ]
    for n in range(60):
        texts.append(
            f"{generate_text(n, n)} {' '.join(passage[n : 2 * n + 45])} {generate_text(5, -n)}"
        )
        texts.append(" ".join([*passage[:n], "edit", *passage[n + 1 :]]))
    texts += [f"new {long_text} end", "b c a " * 17, "x" + " ".join(passage[:50])]
    rows = [*enumerate(texts), (len(texts) - 2, texts[-2])]
    assert run_substring_dedup(spark, rows, 50) == brute_force(rows, 50)


def test_chunked_search_of_long_texts_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("cohortlab.llm.texts.BLOCK_BYTES", 100)
    words = generate_text(400).split()
    partial_copies = (
        " ".join(
            [generate_text(n, n), *words[7 * n : 9 * n + 5], generate_text(30, -n)]
        )
        for n in range(30)
    )
    rows = list(enumerate([" ".join(words), *partial_copies, "\n".join(words * 2)]))
    assert run_substring_dedup(spark, rows, 20) == brute_force(rows, 20)


def test_phrases_do_not_match_across_document_boundaries(spark):
    rows = list(enumerate(["a b c", *["a b c", "c x a b", "b c y a"] * 5]))
    assert run_substring_dedup(spark, rows, 3) == brute_force(rows, 3)


def test_preserves_other_columns_and_whitespace(spark):
    rows = [(1, " a  b\nc "), (2, "x\ta b c\n\ny  z "), (3, None), (None, "a b c")]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "dedup_phrases phrases anchor source window"
    )
    result = remove_repeated_passages(with_conflicting_columns(docs, "dedup"), width=3)
    assert collect_sorted(result.drop("dedup")) == collect_sorted(docs)
    assert collect_sorted(result, "doc_id", "dedup.text") == [
        rows[3],
        rows[0],
        (2, "x\ty  z "),
        rows[2],
    ]


def test_substring_dedup_job_matches_reference_sql(spark, corpus_dir):
    result = queries.substring_dedup(spark, corpus_dir)
    assert_agrees_with_sql(result, "substring_dedup", corpus_dir)
