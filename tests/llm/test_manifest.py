"""Tests for Merkle manifests against an in-memory reference implementation."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from cohortlab.llm import manifest, queries
from cohortlab.operators import ordering
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

EXTRA_COLUMNS = ", lang string, source string, n_chars long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc: dict) -> str:
    values = (doc[field] for field in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof as (left, right) sibling hashes, bottom-up."""
    proofs, height = [[] for _ in nodes], 0
    while len(nodes) > 1:
        pairs = [nodes[start : start + 2] for start in range(0, len(nodes), 2)]
        for leaf_index, proof in enumerate(proofs):
            parent, offset = divmod(leaf_index >> height, 2)
            proof.append(
                ("".join(pairs[parent][:offset]), "".join(pairs[parent][offset + 1 :]))
            )
        nodes, height = [digest(*pair) for pair in pairs], height + 1
    return nodes[0], proofs


def reference_manifest(docs: list[dict]) -> list[tuple]:
    """Return each document's ID, leaf hash, subroot, root and inclusion proof."""

    def nulls_first(value) -> tuple:
        return value is not None, value.encode() if isinstance(value, str) else value

    entries = sorted(
        (nulls_first(doc["lang"]), nulls_first(doc["doc_id"]), reference_leaf_hash(doc))
        for doc in docs
    )
    groups = {
        lang: [e for e in entries if e[0] == lang] for lang, *_ in entries
    }.values()
    trees = [reference_merkle_tree([leaf for *_, leaf in group]) for group in groups]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs, strict=True
        )
        for (_, (_, doc_id), leaf), proof in zip(group, proofs, strict=True)
    ]


def assert_manifest_matches(result, docs: list[dict]) -> None:
    rows = result.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    entries = [(*row[:-1], list(map(tuple, row.proof))) for row in rows]
    assert sorted(entries, key=repr) == sorted(reference_manifest(docs), key=repr)


@pytest.mark.parametrize("block_levels", [2, 12])
def test_handles_edge_case_rows_and_varied_group_sizes(
    spark, monkeypatch, block_levels
):
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", 0)
    sizes = {None: 3, "": 1, "en": 33, "Z": 2, "\uffff": 16, "😀": 5}
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000)]
    rows = [
        (
            7 - n,
            texts[n] if n < len(texts) else "same",
            lang,
            None if n % 3 else "é",
            n or None,
        )
        for lang, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        *[rows[5]] * 9,
        (6, "another text", "en", "", -1),
        (None, None, "en", None, None),
    ]
    docs = make_documents(spark, rows, EXTRA_COLUMNS)
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest().alias("leaf"))
    leaves = with_conflicting_columns(
        leaves, "tree turn digest row place width block tops root proof"
    )
    result = manifest.build_merkle_manifest(leaves, block_levels=block_levels)
    assert result.columns == [*leaves.columns[:-2], "subroot", "root", "proof"]
    assert result.filter("place = 'extra' AND tree = 'extra'").count() == len(rows)
    assert_manifest_matches(result, [row.asDict() for row in docs.collect()])


def test_single_leaf_is_its_own_root(spark):
    leaves = spark.sql("SELECT 1 AS doc_id, 'en' AS lang, 'abc' AS leaf")
    entry = manifest.verify_leaves(manifest.build_merkle_manifest(leaves))
    actual = entry.select(
        "subroot", "root", "proof", "verified", manifest.proof_digest()
    ).collect()
    assert actual == [("abc", "abc", [], True, digest())]


def test_job_proofs_verify_only_unmodified_documents(spark, corpus_dir):
    entries = queries.corpus_manifest(spark, corpus_dir)
    assert_manifest_matches(entries, read_table_rows(corpus_dir))

    tampered_text = when(col("doc_id") % 5 == 0, concat_ws("", "text", lit(" ")))
    tampered_df = queries.read_table(spark, corpus_dir).withColumn(
        "text", coalesce(tampered_text, "text")
    )
    hashes_df = tampered_df.filter("doc_id % 5 != 1").select(
        "doc_id", manifest.leaf_digest().alias("found")
    )
    result = manifest.verify_leaves(entries.join(hashes_df, "doc_id", "left"), "found")
    assert all(row.verified == (row.doc_id % 5 > 1) for row in result.collect())


def test_manifest_is_independent_of_leaf_chunking(spark, corpus_dir, monkeypatch):
    expected = collect_sorted(queries.corpus_manifest(spark, corpus_dir))
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", 0)
    assert collect_sorted(queries.corpus_manifest(spark, corpus_dir)) == expected
