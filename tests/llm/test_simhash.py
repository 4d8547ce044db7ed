"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortlab.llm import queries, simhash
from cohortlab.llm.bktree import NODE_DTYPE, BKForest, build_bk_tree
from cohortlab.llm.frames import broadcasting
from cohortlab.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows: list[tuple], radius: int) -> list[tuple]:
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ids = labels = np.array([doc_id for doc_id, _ in rows])
    while (
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ).sum() < labels.sum():
        labels = new_labels
    return sorted(
        zip(ids.tolist(), fingerprints.view(np.int64).tolist(), labels.tolist())
    )


@pytest.mark.parametrize("radius", [0, 3])
def test_bk_forest_search_matches_brute_force_within_each_tree(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 1 << 12, 700, np.uint64) * np.uint64(1 << 52)
    values[:3] = [0, 2**64 - 1, 2**64 - 2]
    tree_ids = rng.integers(0, 3, 700)
    tree_ids[:3] = 0
    indices_by_tree = (
        np.flatnonzero(tree_ids[:400] == tree_id) for tree_id in range(3)
    )
    forest = BKForest(
        [build_bk_tree(indices, values[indices]) for indices in indices_by_tree]
    )
    actual = sorted(
        pair
        for batch in forest.search(tree_ids, values, radius)
        for pair in zip(*batch)
    )
    within_radius = np.bitwise_count(values[:, None] ^ values[:400]) <= radius
    assert actual == list(
        zip(*np.nonzero(within_radius & (tree_ids[:, None] == tree_ids[:400])))
    )


def test_bk_forest_search_prunes_most_nodes():
    values = np.random.default_rng(0).integers(0, 1 << 64, 2_048, np.uint64)
    forest = BKForest([build_bk_tree(np.arange(len(values)), values)])
    batches = forest.search(np.zeros(len(values), int), values ^ np.uint64(0b10101), 3)
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    assert actual == [(n, n) for n in range(len(values))]
    assert forest.comparisons < len(values) ** 2 / 8


@pytest.mark.parametrize(("points", "count"), [(0, 4), (10**8, 10), (10**11, 20)])
def test_fingerprints_at_hamming_distance_three_share_a_bucket(points, count):
    masks = bucket_masks(3, points)
    assert len(masks) == count
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.fixture
def waves(monkeypatch) -> list[list[int]]:
    """Record the size in bytes of each tree in each broadcast."""
    broadcast_sizes = []

    def broadcast_spy(trees, spark):
        broadcast_sizes.append(list(map(len, trees["nodes"].to_pylist())))
        return broadcasting(trees, spark)

    monkeypatch.setattr(simhash, "broadcasting", broadcast_spy)
    return broadcast_sizes


@pytest.mark.parametrize(
    ("radius", "shard_size", "limit"), [(3, 4, 0), (5, 2048, 0), (3, 4, 3000)]
)
def test_groups_match_brute_force_on_edit_chains_duplicates_and_edge_cases(
    spark, settings, waves, radius, shard_size, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    words = generate_text(200).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords",
        generate_text(60_000),
        *[generate_text(30, 1)] * 40,
    ]
    for n in range(120):
        words[rng.randrange(200)] = f"edit{n}"
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[-2:]
    options = {"radius": radius, "shard_size": shard_size, "wave_bytes": limit}
    groups = find_near_duplicate_groups(make_documents(spark, rows), **options)
    assert collect_sorted(groups) == brute_force(rows, radius)
    assert all(sum(tree_sizes) <= limit for tree_sizes in waves) and (
        len(waves) > 1
    ) == (limit > 0)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (2, "a b c d"),
        (2, "a b c d"),
        (3, "A b c D"),
        (4, None),
        (5, ""),
        (None, "a b c d"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint component_id child place"
    )
    deduped = drop_near_duplicates(docs)
    assert collect_sorted(deduped) == collect_sorted(
        docs.filter("doc_id IS NULL OR doc_id IN (2, 4)").distinct()
    )


def test_simhash_groups_job_matches_brute_force(spark, corpus_dir, waves):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table_rows(corpus_dir)]
    expected = [
        (n, f"{value % 2**64:016x}", component_id)
        for n, value, component_id in brute_force(rows, 3)
    ]
    assert collect_sorted(queries.simhash_groups(spark, corpus_dir)) == expected
    assert waves == [[len({row[1] for row in expected}) * NODE_DTYPE.itemsize] * 4]
