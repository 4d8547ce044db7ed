"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so exact duplicates become a single point. Points are then
partitioned by masked bits into shards of a few thousand, such that any two within the Hamming
radius share a shard (Manku et al., "Detecting Near-Duplicates for Web Crawling", WWW 2007). Skewed
shards are split into parts. Each part is indexed by one BK-tree, built once and stored as an array.

The trees are broadcast in size-limited batches (waves), so each point probes the trees of its
shards without a shuffle and the driver holds one batch at a time. If too many batches would be
needed, the trees and probes are cogrouped in a shuffle instead. Each task emits only enough links
to connect its matches, never all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cohortlab.functions.columns import ColumnOrName
from cohortlab.llm.bktree import NODE_DTYPE, BKForest, build_bk_tree
from cohortlab.llm.frames import broadcasting, deduplicate_by_doc_id
from cohortlab.llm.texts import Words, iter_text_chunks, map_text_blocks
from cohortlab.operators.components import connected_components
from cohortlab.operators.joins import split_join
from cohortlab.operators.reshape import union_all
from cohortlab.sources.workspace import ScratchScope, materialize

_SEED = 42

# Masks are sized so that at most about this many unrelated fingerprints share a bucket.
_TARGET_BUCKET_SIZE = 1_024

# A task compacts its matches into star edges whenever it has buffered this many.
_MATCHES_PER_BATCH = 1 << 18

_TREE_SCHEMA = "tree long, part long, parts long, nodes binary"
_LINK_SCHEMA = "child long, parent long"


def simhash(text: ColumnOrName = "text", *, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased, words are joined by one space, and every occurrence of a shingle
    counts. Text shorter than ``shingle_words`` is one shingle; null or blank text hashes to 0.
    """
    return map_text_blocks(
        partial(_compute_simhashes, width=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    shard_size: int = 2_048,
    wave_bytes: int = 8 << 20,
    max_waves: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and groups are
    the connected components. No link is missed, regardless of the target tree size ``shard_size``
    or whether the trees fit in ``max_waves`` broadcasts of ``wave_bytes``.

    Blank texts are linked like any others. Duplicate rows are preserved. A row with a null id is
    never linked and has a null component. Texts are hashed without truncation, other columns are
    ignored, and empty input gives empty output.
    """
    if not 0 <= radius < 32 or min(shingle_words, shard_size) < 1:
        raise ValueError(
            "radius must be from 0 to 31, shingle_words and shard_size at least 1"
        )
    fingerprint = simhash(shingle_words=shingle_words).alias("fingerprint")
    with ScratchScope() as scratch:
        fingerprints = materialize(docs.select(col("doc_id").cast("long"), fingerprint))
        points = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("child"), count("*").alias("copies")
            )
        )
        trees, probes = _build_trees_and_probes(
            points.filter(isnotnull("child")), radius, shard_size
        )
        if batch_filters := _plan_broadcast_batches(trees, wave_bytes, max_waves):
            links = union_all(
                _search_broadcast(trees[cond], probes[cond], radius)
                for cond in batch_filters
            )
        else:
            links = _search_shuffled(trees, probes, radius)
        with_components = points.join(connected_components(links), "child", "left")
        groups = split_join(
            fingerprints, materialize(with_components), ["fingerprint"], "copies"
        )
        component = when(isnotnull("doc_id"), coalesce("parent", "child"))
        return scratch.keep(
            groups.select("doc_id", "fingerprint", component.alias("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one full row, with the minimum id, per group from ``find_near_duplicate_groups``.

    Rows with a null id are kept. The ids to drop are materialized so that Spark knows their size,
    and the texts are shuffled only if those ids are too many to broadcast.
    """
    with ScratchScope() as scratch:
        groups = find_near_duplicate_groups(docs, **options)
        duplicate_ids = scratch.keep(
            groups.filter("doc_id > component_id").select("doc_id")
        )
    deduplicated = deduplicate_by_doc_id(docs).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return docs.filter(isnull("doc_id")).unionByName(deduplicated)


def bucket_masks(radius: int, points: int) -> list[int]:
    """Return bit masks such that two fingerprints within ``radius`` match under at least one.

    The bits are split round-robin into blocks, of which at most ``radius`` can differ. Each mask
    combines all but ``radius`` blocks. More blocks give longer keys for more points, at the cost
    of more masks.
    """
    required_bits = (points // _TARGET_BUCKET_SIZE).bit_length()
    blocks_per_mask = next(
        (n for n in (1, 2) if 64 * n // (radius + n) >= required_bits), 3
    )
    n_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_trees_and_probes(
    points: DataFrame, radius: int, shard_size: int
) -> tuple[DataFrame, ...]:
    """Build the BK-tree table and the probes, one per point and ``tree`` it must search."""
    n_points = points.count()
    masks = bucket_masks(radius, n_points)
    shards_per_mask = n_points // shard_size + 1
    keys = (xxhash64(col("fingerprint").bitwiseAND(mask)) for mask in masks)
    shards = (
        i * shards_per_mask + pmod(key, lit(shards_per_mask))
        for i, key in enumerate(keys)
    )
    entries = points.select(
        "child", "fingerprint", explode(array(*shards)).alias("shard")
    )
    skewed_shards = materialize(
        entries.groupBy("shard").count().filter(col("count") > 2 * shard_size)
    )
    members = (
        split_join(entries, skewed_shards, ["shard"], "count", "left")
        .withColumn("parts", coalesce(ceil(col("count") / shard_size), lit(1)))
        .withColumn("part", pmod(F.hash("fingerprint"), col("parts")))
    )

    def get_tree_id(part_col: str) -> Column:
        return col(part_col) * (len(masks) * shards_per_mask) + col("shard")

    by_tree = members.withColumn("tree", get_tree_id("part")).groupBy("tree")
    trees = materialize(by_tree.applyInArrow(_build_tree_table, _TREE_SCHEMA))
    # A point probes its shard's parts only up to its own, so each pair of parts is compared once.
    probes = members.withColumn("searched", explode(sequence(lit(0), "part")))
    return trees, probes.select(
        "child", "fingerprint", "part", get_tree_id("searched").alias("tree")
    )


def _build_tree_table(members: pa.Table) -> pa.Table:
    nodes = build_bk_tree(
        members["child"].to_numpy(), members["fingerprint"].to_numpy().view("u8")
    )
    tree = members.select(["tree", "part", "parts"]).slice(0, 1)
    return tree.append_column("nodes", pa.array([nodes.tobytes()]))


def _plan_broadcast_batches(
    trees: DataFrame, wave_bytes: int, max_waves: int
) -> list[Column]:
    """Return a tree id range filter per broadcast, or none if the trees exceed the size limits."""
    sizes = trees.select("tree", octet_length("nodes").alias("bytes"))
    total_bytes, max_tree_bytes = sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    if (
        not total_bytes
        or max_tree_bytes > wave_bytes
        or total_bytes > max_waves * wave_bytes
    ):
        return []
    id_ranges, remaining_bytes = [], 0
    for tree_id, size in sorted(sizes.collect()):
        if size > remaining_bytes:
            id_ranges.append([tree_id, tree_id])
            remaining_bytes = wave_bytes
        id_ranges[-1][1], remaining_bytes = tree_id, remaining_bytes - size
    return [col("tree").between(*id_range) for id_range in id_ranges]


def _search_shuffled(trees: DataFrame, probes: DataFrame, radius: int) -> DataFrame:
    """Cogroup each tree with one part's probes at a time, to bound group size in skewed shards."""
    replicated = trees.withColumn("part", explode(sequence("part", col("parts") - 1)))
    cogrouped = replicated.groupBy("tree", "part").cogroup(
        probes.groupBy("tree", "part")
    )
    return cogrouped.applyInArrow(
        lambda tree, batch: _TreeBatch(tree).links(batch, radius), _LINK_SCHEMA
    )


def _search_broadcast(trees: DataFrame, probes: DataFrame, radius: int) -> DataFrame:
    with broadcasting(
        trees.select("tree", "nodes").toArrow(), trees.sparkSession
    ) as broadcast_trees:

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree_batch = _TreeBatch(broadcast_trees.value)
            for batch in batches:
                yield from tree_batch.links(pa.table(batch), radius).to_batches()

        return materialize(probes.mapInArrow(search, _LINK_SCHEMA))


class _TreeBatch:
    """A batch of deserialized BK-trees, searchable by tree id."""

    def __init__(self, trees: pa.Table) -> None:
        trees = trees.sort_by("tree")
        arrays = [
            np.frombuffer(nodes, NODE_DTYPE) for nodes in trees["nodes"].to_pylist()
        ]
        self._numbers = trees["tree"].to_numpy()
        self._forest = BKForest(arrays)

    def links(self, probes: pa.Table, radius: int) -> pa.Table:
        """Return edges connecting probes to nodes within ``radius``. Skips parts with no tree."""
        probes = probes.filter(
            np.isin(probes["tree"].to_numpy(), self._numbers)
        ).sort_by("tree")
        tree_indices = np.searchsorted(self._numbers, probes["tree"].to_numpy())
        ids = probes["child"].to_numpy()
        fingerprints = probes["fingerprint"].to_numpy().view("u8")
        matches = [np.empty((2, 0), np.int64)]
        n_buffered = 0
        for probe_indices, match_ids in self._forest.search(
            tree_indices, fingerprints, radius
        ):
            matches.append(np.stack([ids[probe_indices], match_ids]))
            if (n_buffered := n_buffered + len(probe_indices)) > _MATCHES_PER_BATCH:
                matches = [_to_star_edges(np.hstack(matches))]
                n_buffered = 0
        return pa.table(list(_to_star_edges(np.hstack(matches))), ["child", "parent"])


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to edges from each id to the minimum id in its connected component."""
    ids, endpoints = np.unique(pairs, return_inverse=True)
    (left, right), roots = endpoints.reshape(pairs.shape), np.arange(len(ids))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]


def _compute_simhashes(texts: list[bytes], width: int) -> pa.Array:
    # Building a histogram of each hash byte is far cheaper than summing individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = np.zeros((len(texts), 64))
    shingle_counts = np.zeros(len(texts), np.int64)
    for chunks, rows in iter_text_chunks(texts, width - 1):
        hashes, chunk_ids = _hash_shingles(chunks, width)
        histograms = (
            np.bincount(
                chunk_ids * 256 + byte_values, minlength=len(rows) * 256
            ).reshape(-1, 256)
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        )
        bit_counts[rows] += np.hstack(
            [histogram @ byte_to_bits for histogram in histograms]
        )
        shingle_counts[rows] += np.bincount(chunk_ids, minlength=len(rows))
    fingerprints = (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1)
        .view("<u8")
        .ravel()
    )
    for row in np.flatnonzero(shingle_counts == 0):
        if words := texts[row].lower().split():
            fingerprints[row] = xxh64_intdigest(b" ".join(words), _SEED)
    return pa.array(fingerprints.view("<i8"))


def _hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every shingle of ``width`` words."""
    words = Words([text.lower() for text in texts])
    (starts, text_indices), (joined, spaces) = words.shingles(width), words.spaced()
    spans = zip(
        (spaces[starts] + 1).tolist(), spaces[starts + width].tolist(), strict=True
    )
    hashes = [xxh64_intdigest(joined[start:end], _SEED) for start, end in spans]
    return np.array(hashes, "<u8"), text_indices
