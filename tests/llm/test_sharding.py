"""Test that shard assignment balances sizes and minimises cross-shard links."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from cohortlab.llm import queries
from cohortlab.llm.sharding import assign_shards, find_cross_shard_links, links_by_value
from tests.llm.corpora import read_table_rows, with_conflicting_columns


def get_shard_sizes(rows: list, num_shards: int) -> list[int]:
    """Return the size of each shard after asserting that its slots are contiguous."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    return [sum(row.size or 0 for row in shard_rows) for shard_rows in rows_by_shard]


def make_links(spark, links):
    return spark.createDataFrame(links, "doc_id long, other_id long").coalesce(2)


def test_label_propagation_colocates_communities_in_balanced_shards(spark):
    rng = random.Random(0)
    links = [(n, n - n % 10 + rng.randrange(10)) for n in range(400) for _ in range(4)]
    docs = spark.range(400).selectExpr("id AS doc_id", "5 + id % 7 AS size")
    rows = assign_shards(
        docs, make_links(spark, links), shards=4, slack=0.05, passes=6
    ).collect()
    shard_sizes = get_shard_sizes(rows, 4)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert max(shard_sizes) <= 1.05 * sum(shard_sizes) / 4
    # With random assignment, 75% of the links would cross shards.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.15 * len(links)


def test_oversized_group_fills_one_shard_and_overflows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(1_200).selectExpr(
        "id AS doc_id", "10 AS size", "id * int(id > 399) AS text"
    )
    rows = assign_shards(docs, links_by_value(docs, "text")).collect()
    assert get_shard_sizes(rows, 8) == [1_500] * 8
    assert max(Counter(row.shard for row in rows if row.text == 0).values()) >= 148


@pytest.mark.parametrize(
    ("texts", "size", "most_split"), [(600, "100 + text", 0), (601, "9", 1)]
)
def test_rebalances_groups_when_every_document_is_linked(
    spark, texts, size, most_split
):
    columns = ("id AS doc_id", f"id % {texts} AS text", f"{size} AS size")
    docs = spark.range(5 * texts).selectExpr(*columns)
    rows = assign_shards(docs, links_by_value(docs, "text")).collect()
    shard_sizes = get_shard_sizes(rows, 8)
    assert max(shard_sizes) <= 1.005 * sum(shard_sizes) / 8
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert sum(count > 1 for count in shard_counts.values()) <= most_split


def test_finds_minimum_balanced_cut_on_small_graph(spark):
    def get_cut_links(assignment) -> set[tuple]:
        return {(a, b) for a, b in links if assignment[a] != assignment[b]}

    links = [(a, b) for a in range(12) for b in range(a) if a // 6 == b // 6] + [(6, 5)]
    docs = spark.range(12).selectExpr("id AS doc_id", "1 AS size")
    sharded = assign_shards(docs, make_links(spark, links), shards=2, slack=0.35)
    cut_links = get_cut_links({row.doc_id: row.shard for row in sharded.collect()})
    balanced = (
        assignment
        for assignment in product([0, 1], repeat=12)
        if 4 <= sum(assignment) <= 8
    )
    assert len(cut_links) == min(
        len(get_cut_links(assignment)) for assignment in balanced
    )
    assert (
        set(
            find_cross_shard_links(
                sharded, make_links(spark, [*links, (5, 6)])
            ).collect()
        )
        == cut_links
    )


def test_balances_1000_shards_without_splitting_groups(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "1 AS size", "id % 36000 AS text"
    )
    links = links_by_value(docs, "text")
    sharded = assign_shards(docs, links, shards=1_000, slack=0.1)
    shard_sizes = dict(sharded.groupBy("shard").count().collect())
    assert sorted(shard_sizes) == list(range(1_000)) and max(shard_sizes.values()) <= 44
    assert find_cross_shard_links(sharded, links).isEmpty()


def test_handles_edge_case_rows_and_links(spark):
    rows = [(1, 5), (1, 5), (2, None), (None, 3), (None, 3), (3, 10**12), (4, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, size long")
    links = make_links(spark, [(1, 2), (2, 1), (1, 1), (None, 4), (4, 99)])
    sharded = assign_shards(
        with_conflicting_columns(docs, "shard slot row chunk degree"), links, shards=2
    )
    assert sharded.columns == [
        "doc_id",
        "size",
        "row",
        "chunk",
        "degree",
        "shard",
        "slot",
    ]
    actual = sharded.collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*row, "extra") for row in rows
    )
    assert sum(get_shard_sizes(actual, 2)) == 10**12 + 16
    assert len({row.shard for row in actual if row.doc_id in (1, 2)}) == 1


def test_balanced_shards_job_colocates_duplicate_texts(spark, corpus_dir):
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_table_rows(corpus_dir)
    }
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text), "bytes", None) for n, text in texts.items()
    )
    shard_sizes = get_shard_sizes(rows, 8)
    shards_by_text = defaultdict(set)
    assert max(shard_sizes) < 1.002 * min(shard_sizes)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
