"""Tests for locally consistent parsing and the document fingerprints derived from it."""

from itertools import pairwise

import pytest

from cohortlab.llm import queries
from cohortlab.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    phrase_signatures,
)
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def compute_signatures(
    spark, texts: list[str | None], min_bytes: int = 1
) -> list[list]:
    signatures = phrase_signatures(min_bytes=min_bytes)
    return [
        row[1]
        for row in collect_sorted(
            make_documents(spark, enumerate(texts)).select("doc_id", signatures)
        )
    ]


def test_each_level_partitions_text_and_merges_previous_level(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(400), "z" * 999, "ab" * 500]
    for text, phrases in zip(texts, compute_signatures(spark, texts)):
        num_bytes = len((text or "").encode())
        boundaries = set(range(num_bytes + 1))
        for level in sorted({phrase.level for phrase in phrases}):
            starts, ends = zip(*((p.start, p.end) for p in phrases if p.level == level))
            assert (*starts, num_bytes) == (0, *ends) and set(ends) <= boundaries
            assert len(ends) <= len(boundaries) // 2
            boundaries = {0, *ends}
        assert boundaries == {0, num_bytes}


def test_interior_phrase_hashes_are_shift_invariant(spark):
    passage = generate_text(600, "passage")
    prefixes = ["", "x", generate_text(7, 1), generate_text(333, 2)]
    interior_signatures = []
    for prefix, phrases in zip(
        prefixes, compute_signatures(spark, [p + passage + p for p in prefixes])
    ):
        offset = len(prefix.encode())
        shifted = [(p.level, p.start - offset, p.name) for p in phrases if p.level < 5]
        interior_signatures.append(
            {phrase for phrase in shifted if 1_000 < phrase[1] < 3_000}
        )
    assert all(
        signatures == interior_signatures[0] for signatures in interior_signatures
    )
    assert {level for level, _, _ in interior_signatures[0]} == {1, 2, 3, 4}


def test_fingerprint_depends_only_on_document_text(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "xx", generate_text(9), generate_text(90_000)]
    rows = [(None, text) for text in [*texts, *texts[::-1], None, *texts[::2]]]
    actual = collect_sorted(
        make_documents(spark, rows).select("text", fingerprint()).distinct()
    )
    assert len(actual) == len(texts) + 1 and len({value for _, value in actual}) == len(
        texts
    )
    assert actual[:2] == [(None, bytes(128)), ("", bytes(128))]


def test_similarity_approximates_phrase_jaccard_index(spark):
    words = generate_text(2_000).split()
    texts = [
        " ".join([*generate_text(n, n).split(), *words[n:]])
        for n in (0, 200, 1_000, 2_000)
    ]
    hash_sets = [
        {phrase.name for phrase in phrases}
        for phrases in compute_signatures(spark, texts, 8)
    ]
    pairs = [(n, text, texts[0]) for n, text in enumerate(texts)] + [
        (8, None, ""),
        (9, "", "a"),
    ]
    docs = make_documents(spark, pairs, ", other string")
    fingerprints = docs.select(
        "doc_id", fingerprint().alias("a"), fingerprint("other").alias("b")
    )
    actual = [
        row[1]
        for row in collect_sorted(
            fingerprints.select("doc_id", fingerprint_similarity("a", "b"))
        )
    ]
    expected = [
        len(hashes & hash_sets[0]) / len(hashes | hash_sets[0]) for hashes in hash_sets
    ]
    assert actual[:4] == pytest.approx(expected, abs=0.15)
    assert (actual[0], *actual[4:]) == (1, 1, 0)


def test_job_assigns_distinct_fingerprints_to_distinct_texts(spark, corpus_dir):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_table_rows(corpus_dir)}
    fingerprints = dict(
        collect_sorted(queries.document_fingerprints(spark, corpus_dir))
    )
    pairs = {(text, fingerprints[doc_id]) for doc_id, text in texts.items()}
    assert len(pairs) == len(set(texts.values())) == len(set(fingerprints.values()))


def test_job_handles_duplicate_and_null_ids(spark, tmp_path):
    rows = [(None, "aaaa"), (5, "aaaa"), (5, "aaaa"), (6, None)]
    docs = with_conflicting_columns(make_documents(spark, rows), "fingerprint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ids, fingerprints = zip(
        *collect_sorted(queries.document_fingerprints(spark, str(tmp_path)))
    )
    assert ids == (None, 5, 5, 6) and fingerprints == (
        *[fingerprints[0]] * 3,
        bytes(128),
    )


def reference_hash(symbols: list[int]) -> int:
    """Compute a polynomial hash and mix it with the SplitMix64 finaliser."""
    terms = (
        symbol * pow(0x9E3779B97F4A7C15, power, 2**64)
        for power, symbol in enumerate(symbols, 2)
    )
    hash_value = (sum(terms) + len(symbols)) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        hash_value = (hash_value ^ hash_value >> shift) * factor % 2**64
    return hash_value


def reference_parse(text: bytes) -> list[tuple]:
    def reduce_colour(previous: int, current: int) -> int:
        bit = next(bit for bit in range(64) if (previous ^ current) >> bit & 1)
        return 2 * bit + (current >> bit & 1)

    symbols, bounds, phrases = list(text), list(range(len(text) + 1)), []
    for level in range(1, len(text) + 1):
        run_starts = [
            i for i in range(len(symbols)) if i == 0 or symbols[i] != symbols[i - 1]
        ]
        colours = [symbols[i] for i in run_starts]
        for _ in range(4):
            colours = [
                colours[0] & 1,
                *(reduce_colour(*pair) for pair in pairwise(colours)),
            ]
        triples = zip(run_starts[1:], colours, colours[1:], colours[2:])
        splits = [
            0,
            *(i for i, a, b, c in triples if a < b > c and i != run_starts[1]),
            len(symbols),
        ]
        symbols = [
            reference_hash(symbols[start:end]) for start, end in pairwise(splits)
        ]
        bounds = [bounds[split] for split in splits]
        phrases += [
            (level, *span, symbol) for span, symbol in zip(pairwise(bounds), symbols)
        ]
        if len(symbols) == 1:
            break
    return phrases


def test_parsing_matches_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300),
        "z" * 99,
        "ab" * 50,
        "aab" * 30 + "!",
    ]
    for text, phrases in zip(texts, compute_signatures(spark, texts), strict=True):
        actual = [(*phrase[:3], phrase.name % 2**64) for phrase in phrases]
        assert actual == reference_parse((text or "").encode())
