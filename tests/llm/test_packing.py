"""Test tokenisation, genetic bin packing and sequence assembly."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlab.llm import queries
from cohortlab.llm.evolution import BinPackingProblem, cost
from cohortlab.llm.packing import assemble_sequences, run_island_model, pack_pieces
from cohortlab.llm.tokens import ID_TYPE, CachingEncoder, tokenize_documents
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: list[str | None], name: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_triplet_problem(num_bins: int) -> BinPackingProblem:
    """Build a problem where three pieces fill each bin exactly, a known hard case for best fit."""
    rng, pieces = Random(1), Counter()
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1_000 - first) // 2)
        pieces.update([first, second, 1_000 - first - second])
    return BinPackingProblem(dict(pieces), 1_000)


def assert_valid_packing(packing: dict, problem: BinPackingProblem) -> None:
    assert max(map(sum, packing)) <= problem.capacity
    assert (
        Counter(n for lengths in Counter(packing).elements() for n in lengths)
        == problem.pieces
    )


def assert_gapless(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    rng = Random(0)
    fragments = [*"aZ   s'.,7é漢😀\n\n\t\r\0\x0b\x1c\x85\xa0\u2003\u3000", "'ll", "the"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5_000)
    ]
    texts += ["a  <|endoftext|> b", generate_text(500)]
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert [part.tolist() for part in encoder.encode([b""])] == [[], [0, 0]]
    encoder.encode([text.encode() for text in texts[::2]])
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


def test_count_based_best_fit_matches_naive_best_fit():
    lengths = Random(2).choices(range(1, 41), k=600)
    residuals = []
    for length in sorted(lengths, reverse=True):
        residual = min(
            (residual for residual in residuals if residual >= length), default=None
        )
        residuals.append(
            (residuals.pop(residuals.index(residual)) if residual else 50) - length
        )
    problem = BinPackingProblem(dict(Counter(lengths)), 50)
    packing = problem.best_fit({}, Counter(lengths))
    assert_valid_packing(packing, problem)
    assert sorted(
        50 - sum(bin_items) for bin_items in Counter(packing).elements()
    ) == sorted(residuals)
    assert problem.lower_bound() <= len(residuals)
    assert BinPackingProblem({60: 5, 45: 2}, 100).lower_bound() == 6


def test_crossover_produces_valid_packings():
    problem, rng = make_triplet_problem(60), Random(3)
    packings = problem.founders(3, rng)
    for _ in range(30):
        packings.append(problem.cross(*rng.sample(packings, 2), rng))
        assert_valid_packing(packings[-1], problem)


def test_island_model_beats_best_fit_and_is_deterministic(spark):
    problem = make_triplet_problem(200)
    best, rerun_best = (
        run_island_model(spark, problem, 3, 2, 4, 10, seed=5) for _ in range(2)
    )
    assert_valid_packing(best, problem)
    assert best == rerun_best
    assert cost(best)[0] <= 204 < cost(problem.best_fit({}, Counter(problem.pieces)))[0]


def test_packed_sequences_preserve_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3_000),
        " a" * 31,
        " a" * 32,
        *(generate_text(n, n) for n in range(20)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(make_documents(spark, rows), "piece length ids")
    pieces = tokenize_documents(docs, get_tokenizer_path(), end_id=2, max_tokens=32)
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset rank draw lot running"), capacity=32
    )
    packed_rows = packed.collect()
    sequence_rows = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in sequence_rows
    }
    assert assert_gapless(packed_rows, 32) == len(sequences)
    assert all(piece.length == 32 for piece in packed_rows if piece.piece)

    actual = Counter(
        (piece.doc_id, piece.start + i, sequences[piece.sequence_id][piece.offset + i])
        for piece in packed_rows
        for i in range(piece.length)
    )
    encoded = zip(rows, reference_token_ids([text for _, text in rows]))
    assert actual == Counter(
        (row[0], *indexed_token)
        for row, ids in encoded
        for indexed_token in enumerate([*ids, 2])
    )


def test_rejects_invalid_piece_lengths(spark):
    pieces = spark.createDataFrame([(None,), (0,), (5,), (6,)], "length long")
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, capacity=5)


def test_packed_sequences_job_packs_corpus_with_minimal_padding(spark, corpus_dir):
    docs = read_table_rows(corpus_dir)
    expected = []
    for doc, ids in zip(docs, reference_token_ids([doc["text"] for doc in docs])):
        ids = np.array([*ids, 2], ID_TYPE)
        for piece, end in enumerate(range(len(ids), 0, -1_024)[::-1]):
            start = max(end - 1_024, 0)
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = queries.packed_sequences(spark, corpus_dir)
    assert collect_sorted(packed.drop("sequence_id", "offset")) == sorted(expected)
    assert (
        assert_gapless(packed.collect(), 1_024)
        <= 1.01 * sum(row[3] for row in expected) / 1_024
    )


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of bins by trying every bin for every piece."""
    if not lengths:
        return len(loads)
    first, *remaining = lengths
    candidates = {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(remaining, capacity, new_loads)
        for new_loads in candidates
        if new_loads[-1] <= capacity
    )


def test_genetic_search_matches_brute_force_on_small_problems():
    num_improved = 0
    for seed in range(60):
        rng = Random(seed)
        lengths = sorted((rng.randint(6, 15) for _ in range(9)), reverse=True)
        problem = BinPackingProblem(dict(Counter(lengths)), 32)
        min_bins = brute_force_min_bins(lengths, 32)
        initial_population = problem.founders(6, rng)
        assert cost(problem.evolve(initial_population, 6, 60, rng)[0])[0] == min_bins
        num_improved += cost(initial_population[0])[0] > min_bins
    assert num_improved
