"""Build a Merkle manifest of a corpus, with an inclusion proof per row, by time-forward processing.

Nodes are keyed by (level, position), so children sort before their parent. The forward pass visits
nodes in key order: each pops its children's digests from a priority queue and pushes its own for
its parent (Chiang et al., "External-Memory Graph Algorithms", SODA 1995). In the backward pass,
each node receives a proof suffix (the path from that node to the root) and passes it to each child
with that child's sibling prepended.

The queue is kept in external memory. Trees are split into *strata* of a few levels, and each
stratum into *blocks*, which are subtrees. A stratum's pending messages are materialized to shared
storage and shuffled by block. A task's heap holds the messages of only one block, so blocks run in
parallel. Groups can be any size: by default, each 4,096-fold increase adds one stratum.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from cohortlab.functions.columns import ColumnOrName, as_column, nested_lit
from cohortlab.operators.ordering import running_total
from cohortlab.sources.workspace import ScratchScope, materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One entry per level with the left or right sibling; both are empty if the node has no sibling.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"

NodePosition = tuple[int, int]


def leaf_digest(fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of ``fields``, each encoded as ``<byte count>:<text>`` (``-`` if null)."""
    texts = (as_column(field).cast("string") for field in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


def build_merkle_manifest(
    leaves: DataFrame,
    *,
    group: str = "lang",
    order: str = "doc_id",
    block_levels: int = 12,
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns to rows that have a ``leaf`` digest.

    One tree is built per ``group``, with leaves sorted ascending by ``order``. Each parent is the
    SHA-256 of its children's concatenated hex digests; an unpaired last node is hashed on its own.
    This repeats until one node, the subroot, remains. The subroots, sorted by group, are combined
    into the root in the same way.

    Nulls sort first in both orderings. Ties are broken by digest, and each duplicate row gets its
    own leaf. A null digest is treated as an empty string. Other columns pass through and are
    shuffled, so drop text columns first. Existing columns with the three output names are replaced.
    Empty input gives an empty manifest. ``block_levels`` sets the number of levels per stratum and
    does not affect the result.
    """
    if block_levels < 1:
        raise ValueError("block_levels must be at least 1")
    rows = leaves.drop("subroot", "root", "proof").select(
        col(group).alias("tree"),
        col(order).alias("turn"),
        coalesce("leaf", lit("")).alias("digest"),
        struct("*").alias("row"),
    )
    with ScratchScope() as scratch:
        group_trees = _MerkleForest(rows, block_levels)
        subroots = group_trees.tops.selectExpr(
            "0 AS tree", "tree AS turn", "digest", "tree AS row"
        )
        root_tree = _MerkleForest(subroots, block_levels)
        root_proof = root_tree.tops.select(
            "tree",
            nested_lit([], PROOF_SCHEMA).alias("proof"),
            array("digest").alias("tops"),
        )
        subroot_proofs = root_tree.prove(root_proof).selectExpr(
            "row AS tree", "proof", "array_prepend(tops, digest) AS tops"
        )
        leaf_proofs = group_trees.prove(subroot_proofs)
        columns = ("row.*", "tops[0] AS subroot", "tops[1] AS root", "proof")
        return scratch.keep(leaf_proofs.selectExpr(*columns))


def verify_leaves(manifest: DataFrame, claimed: ColumnOrName = "leaf") -> DataFrame:
    """Add ``folded_root``, the root recomputed from each row's ``claimed`` leaf digest and proof.

    ``verified`` is true if it matches ``root``. A null digest gives a null ``folded_root`` and
    fails verification.
    """

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(concat(step["left"], digest, step["right"]), 256)

    recomputed = manifest.withColumn(
        "folded_root", aggregate("proof", as_column(claimed), hash_parent)
    )
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated from leaf to root."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


class _MerkleForest:
    """One Merkle tree per ``tree`` value, with leaves ordered by ``turn``.

    The constructor runs the forward pass. Each message holds a node's ``tree``, the node count of
    its level (``width``), its position in that level (``place``) and its ``digest``.
    """

    def __init__(self, leaves: DataFrame, levels: int) -> None:
        self._levels = levels
        # Duplicate rows are interchangeable. A unique id lets them be spread across tasks.
        with_ids = leaves.withColumn("serial", monotonically_increasing_id())
        numbered = running_total(
            with_ids, ["tree"], ["turn", "digest", "serial"], None, lit(1)
        )
        node_columns = (
            "tree",
            "group_total AS width",
            "running - 1 AS place",
            "digest",
        )
        nodes = materialize(numbered.selectExpr(*node_columns, "row"))
        max_width = nodes.agg(F.max("width")).first()[0] or 1
        schema = nodes.drop("row").schema
        self._strata = []
        for _ in range(0, _tree_height(max_width) or 1, levels):
            self._strata.append(nodes.withColumn("block", shiftright("place", levels)))
            blocks = self._strata[-1].groupBy("tree", "block")
            nodes = materialize(
                blocks.applyInArrow(
                    lambda block: _compute_block_root(block, levels), schema
                )
            )
        self.tops = nodes

    def prove(self, root_proofs: DataFrame) -> DataFrame:
        """Run the backward pass, extending each tree's root proof into a ``proof`` for every leaf.

        The ``tops`` column of ``root_proofs`` is propagated to the leaves unchanged.
        """
        levels = self._levels
        messages = root_proofs.withColumn("place", lit(0).cast("long"))
        for stratum in reversed(self._strata):
            suffixes = materialize(
                messages.selectExpr("tree", "place AS block", "proof", "tops")
            )
            schema = StructType(
                [*stratum.schema, *suffixes.select("proof", "tops").schema]
            )
            blocks = stratum.groupBy("tree", "block").cogroup(
                suffixes.groupBy("tree", "block")
            )
            messages = blocks.applyInArrow(
                lambda block, root: _compute_block_proofs(block, root, levels), schema
            )
        return messages


def _tree_height(width: int) -> int:
    return (width - 1).bit_length()


def _compute_node_digests(block: pa.Table, levels: int) -> dict[NodePosition, str]:
    """Compute the digest of every node in a block. Level 0 is the block's lowest level."""
    height = min(levels, _tree_height(block["width"][0].as_py()))
    leaves = zip(block["place"].to_pylist(), block["digest"].to_pylist(), strict=True)
    queue = sorted(((0, position), position, digest) for position, digest in leaves)
    digests = {}
    while queue:
        node, _, payload = heapq.heappop(queue)
        while queue and queue[0][0] == node:
            payload += heapq.heappop(queue)[2]
        level, position = node
        digests[node] = sha256(payload.encode()).hexdigest() if level else payload
        if level < height:
            heapq.heappush(queue, ((level + 1, position // 2), position, digests[node]))
    return digests


def _compute_block_root(block: pa.Table, levels: int) -> pa.Table:
    """Return the block's root digest as a single-row message for the next stratum."""
    (height, position), digest = max(_compute_node_digests(block, levels).items())
    width = (block["width"][0].as_py() - 1 >> height) + 1
    message = {"width": [width], "place": [position], "digest": [digest]}
    return pa.table({"tree": block["tree"][:1], **message})


def _compute_block_proofs(block: pa.Table, root: pa.Table, levels: int) -> pa.Table:
    """Add proofs to a block's leaves. Internal digests are cheaper to recompute than to store."""
    digests = _compute_node_digests(block, levels)
    level, position = max(digests)
    suffix = tuple((step["left"], step["right"]) for step in root["proof"][0].as_py())
    queue, proofs = [(-level, -position, suffix)], {}
    while queue:
        level, position, suffix = heapq.heappop(queue)
        if not level:
            proofs[-position] = suffix
            continue
        child_level, left_pos = -level - 1, -2 * position
        left = digests[child_level, left_pos]
        right = digests.get((child_level, left_pos + 1), "")
        heapq.heappush(queue, (-child_level, -left_pos, (("", right), *suffix)))
        if (child_level, left_pos + 1) in digests:
            heapq.heappush(queue, (-child_level, -left_pos - 1, ((left, ""), *suffix)))
    ordered = pa.array(
        [proofs[position] for position in block["place"].to_pylist()],
        root["proof"].type,
    )
    root_digests = root["tops"].take([0] * len(block))
    return block.append_column("proof", ordered).append_column("tops", root_digests)
