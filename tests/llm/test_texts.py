"""Test that chunking long texts preserves results and reduces memory use."""

import random
import tracemalloc
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from cohortlab.llm import (
    arrays,
    fingerprints,
    language,
    quality,
    simhash,
    substrings,
    texts,
    tokens,
)
from cohortlab.llm.queries import TOKENIZER_FILE, tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

# Synthetic fragments that chunking could split or merge incorrectly, including invalid UTF-8.
EDGE_CASE_FRAGMENTS = [
    *map(str.encode, ["a", "bc", "é", "漢", "7", "'s", ".", "x" * 20, "<|endoftext|>"]),
    *map(
        str.encode, [" ", " ", " ", "\n", "\r\n", " " * 15, "\xa0", "\u2003", "\u3000"]
    ),
    b"\xe4\xb8",
]


@cache
def encoder() -> tokens.CachingEncoder:
    return tokens.CachingEncoder(
        Path(tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )


def cut_some_triples(block: list[bytes]) -> list[dict]:
    """Sample word trigrams from the start of each text and remove all their occurrences."""

    def sample_phrases(text: bytes) -> list[dict]:
        words = text[:2_000].split()
        trigrams = (words[start : start + 3] for start in range(0, len(words) - 2, 7))
        return [
            {"source": 0, "words": b" ".join([b"", *trigram, b""])}
            for trigram in trigrams
        ]

    phrases_type = pa.list_(pa.struct({"source": pa.int64(), "words": pa.binary()}))
    phrases = pa.array(
        [[phrase for text in block for phrase in sample_phrases(text)]] * len(block),
        phrases_type,
    )
    return substrings._remove_occurrences(
        block, pa.array([1] * len(block)), phrases, 3
    ).to_pylist()


KERNELS = {
    "simhash": lambda block: simhash._compute_simhashes(block, 3).to_pylist(),
    "language": lambda block: np.array(language._rank_ngrams(block, 300)).tolist(),
    "quality": lambda block: quality._compute_statistics(block).to_pylist(),
    "fingerprints": lambda block: fingerprints._compute_sketches(block, 8).to_pylist(),
    "substrings": cut_some_triples,
    "tokens": lambda block: list(map(pa.array, encoder().encode(block))),
}


def measure_peak_memory(name: str, text: bytes) -> int:
    KERNELS[name]([text[:99]])
    tracemalloc.start()
    try:
        KERNELS[name]([text])
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("overlap", [0, 1, 7])
def test_each_word_ngram_appears_in_exactly_one_chunk(monkeypatch, overlap):
    def get_ngrams(text: bytes) -> list[tuple]:
        return list(zip(*(text.split()[offset:] for offset in range(overlap + 1))))

    monkeypatch.setattr(texts, "BLOCK_BYTES", 9)
    rng = random.Random(overlap)
    for size in range(60):
        text = b"".join(
            rng.choices([b"a", b"bc", b"x" * 20, b" ", b"\n", b" " * 15], k=size)
        )
        assert [
            ngram
            for chunk in texts.split_into_chunks(text, overlap)
            for ngram in get_ngrams(chunk)
        ] == get_ngrams(text)


@pytest.mark.parametrize("name", KERNELS)
def test_results_are_independent_of_chunk_size(monkeypatch, name):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        generate_text(900),
        "ΟΔΟΣ ΟΔΟΣ " * 9,
        f"{' ' * 99}two{' ' * 99}words",
        " " * 99,
    ]
    block = [(text or "").encode() for text in edge_cases]
    expected = KERNELS[name](block)
    monkeypatch.setattr(texts, "BLOCK_BYTES", 16)
    assert KERNELS[name](block) == expected


@pytest.mark.parametrize("name", ["quality", "fingerprints", "substrings", "tokens"])
@pytest.mark.parametrize("block_bytes", [1, 7, 150])
def test_edge_case_results_are_independent_of_chunk_boundaries(
    monkeypatch, name, block_bytes
):
    rng = random.Random(block_bytes)
    block = [
        b"".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(80)))
        for _ in range(30)
    ]
    expected = KERNELS[name](block)
    monkeypatch.setattr(texts, "BLOCK_BYTES", block_bytes)
    assert KERNELS[name](block) == expected


@pytest.mark.parametrize("block_bytes", [1, 5, 64])
def test_chunked_parsing_preserves_signatures_at_every_level(monkeypatch, block_bytes):
    block = [
        generate_text(200).encode(),
        b"",
        b"ab",
        b"a" * 99,
        b"ab" * 99,
        b"abc" + b" " * 99 + b"de",
    ]
    expected = [
        fingerprints._compute_signatures(block, min_bytes) for min_bytes in (1, 8, 500)
    ]
    monkeypatch.setattr(texts, "BLOCK_BYTES", block_bytes)
    assert [
        fingerprints._compute_signatures(block, min_bytes) for min_bytes in (1, 8, 500)
    ] == expected


@pytest.mark.parametrize(
    "added",
    [AddedToken("bc a"), AddedToken("bc", rstrip=True), AddedToken("bc", lstrip=True)],
)
def test_added_tokens_with_whitespace_are_not_split(monkeypatch, added):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    tokenizer.add_tokens([added])
    text = "a bc a  bc  a\nbc " * 9
    monkeypatch.setattr(texts, "BLOCK_BYTES", 1)
    ids, _ = tokens.CachingEncoder(tokenizer.to_str()).encode([text.encode()])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["simhash", "language"])
def test_peak_memory_stays_below_text_size(name):
    text = generate_text(10_000).encode() * 200
    assert measure_peak_memory(name, text) < len(text)


# Memory growth comes from the output, or from storing two keys per word.
@pytest.mark.parametrize(
    ("name", "per_byte"),
    [("fingerprints", 0.1), ("quality", 5), ("substrings", 3), ("tokens", 5)],
)
def test_memory_growth_per_input_byte_is_bounded(monkeypatch, name, per_byte):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 1 << 15)
    text = generate_text(10_000).encode() * 20
    assert measure_peak_memory(name, 2 * text) - measure_peak_memory(
        name, text
    ) < per_byte * len(text)


def test_each_chunk_of_a_long_duplicate_compiles_only_its_own_phrases(monkeypatch):
    words = [b"w%d" % number for number in range(3_000)]
    windows = (words[start : start + 5] for start in range(0, len(words), 5))
    phrases = [
        {"source": 0, "words": b" ".join([b"", *window, b""])} for window in windows
    ]
    compiled = []
    build_automata = substrings._automata
    monkeypatch.setattr(texts, "BLOCK_BYTES", 500)
    monkeypatch.setattr(substrings, "_HASHED_PHRASES", 64)
    monkeypatch.setattr(
        substrings,
        "_automata",
        lambda patterns: compiled.append(patterns) or build_automata(patterns),
    )
    result = substrings._remove_occurrences(
        [b" ".join(words)], pa.array([1]), pa.array([phrases]), 5
    )
    assert result.field("n_removed").to_pylist() == [len(words)]
    assert sum(map(len, compiled)) == len(phrases)
    assert max(map(len, compiled)) < 30


def test_span_hashes_are_independent_of_batch_size(monkeypatch):
    rng = np.random.default_rng(0)
    starts = np.sort(rng.integers(0, 900, 200))
    values = rng.integers(0, 256, 1_000, np.uint8)
    ends = starts + rng.integers(0, 99, 200)
    compute_hashes = partial(arrays.span_hashes, values, starts, ends)
    expected = compute_hashes()
    monkeypatch.setattr(arrays, "_HASHED_AT_ONCE", 50)
    assert compute_hashes().tolist() == expected.tolist()
