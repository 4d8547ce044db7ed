"""Tests for byte-level BPE: round trips and parity with a reference encoder and tiktoken."""

import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import lit, unhex

from cohortlab.llm import queries
from cohortlab.llm.bpe import SPLIT_PATTERN, ByteBpe, Codec, read_ranks
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library_ids(ranks_file):
    ranks = read_ranks(ranks_file)
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    tokens = [bytes([byte]) for byte in data]
    while True:
        pairs = [a + b for a, b in pairwise(tokens)]
        if not (mergeable := ranks.keys() & pairs):
            return tuple(ranks[token] for token in tokens)
        index = pairs.index(min(mergeable, key=ranks.get))
        tokens[index : index + 2] = [pairs[index]]


@pytest.mark.parametrize("seed", range(20))
def test_reduce_and_join_match_reference_for_random_ranks_and_splits(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    codec = Codec(ranks)
    for _ in range(30):
        data = bytes(rng.choices(b"aab", k=rng.randint(1, 9))) * rng.randint(1, 12)
        splits = [0, *sorted(rng.choices(range(len(data) + 1), k=2)), len(data)]
        a, b, c = (
            reference_bpe_encode(data[start:end], ranks)
            for start, end in pairwise(splits)
        )
        expected = reference_bpe_encode(data, ranks)
        assert codec.reduce(data) == expected
        assert (
            codec.join(codec.join(a, b), c)
            == codec.join(a, codec.join(b, c))
            == expected
        )


def test_join_expands_window_for_cascading_boundary_merges():
    codec = Codec(BYTE_RANKS | {b"aa": 256})
    a = ord("a")
    b = ord("b")
    aa = 256
    assert codec.join((b, a), (aa,) * 500 + (b,)) == (b, *[aa] * 500, a, b)


def test_pretoken_in_vocabulary_is_encoded_without_merges():
    codec = Codec(BYTE_RANKS | {b"abc": 256}, [r"(\w*)|\W"])
    assert codec.encode_all([b"abc abcd"]).to_pylist() == [[256, *b" abcd"]]


def test_edge_case_long_and_duplicate_texts_match_tiktoken(
    spark, ranks_file, library_ids
):
    rng = random.Random(0)
    chars = [chr(code) for code in range(0, 0x34000, 7) if not 0xD800 <= code < 0xE000]
    separators = ["'s", " ", "  ", "\n", "a", "7", "\x1c", "\x85", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> we'll  DON'T \r\n\r\n 1234567 ",
        generate_text(70_000),
    ]
    texts += [
        " " + "a" * 20_001,
        "─" * 3_000,
        " " * 999,
        generate_text(3_000).replace(" ", ""),
    ]
    texts += ["".join(rng.choice(chars) + rng.choice(separators) for _ in range(5_000))]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    bpe = ByteBpe(spark, ranks_file)
    encoded = with_conflicting_columns(
        make_documents(spark, rows), "ids decoded"
    ).withColumn("ids", bpe.encode())
    actual = encoded.withColumn("decoded", bpe.decode()).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.ids, row.decoded) == (
            library_ids(row.text),
            (row.text or "").encode(),
        )


def test_invalid_utf8_round_trips_and_unknown_ids_decode_to_replacement_char(
    spark, ranks_file
):
    bpe = ByteBpe(spark, ranks_file)
    # Synthetic, deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FFC32062ED")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(bpe.round_trip()["decoded"]).first()[0] == b"a\xff\xc3 b\xed"
    )
    rows = [(None,), ([],), ([64, None, -7, 50_256, 10**6],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    assert collect_sorted(ids_df.select(bpe.decode().cast("string"))) == [
        ("",),
        ("",),
        ("a" + "\ufffd" * 4,),
    ]


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(tmp_path / "ranks"))


def test_job_round_trips_entire_corpus(spark, corpus_dir, library_ids):
    def build_expected_row(doc: dict) -> tuple:
        ids = library_ids(doc["text"])
        hash_inputs = (",".join(map(str, ids)), doc["text"] or "")
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    actual = collect_sorted(queries.bpe_round_trip(spark, corpus_dir))
    assert actual == sorted(map(build_expected_row, read_table_rows(corpus_dir)))
