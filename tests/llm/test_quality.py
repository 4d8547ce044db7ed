"""Test the quality classifier and its gradient-boosted trees."""

import math
import zlib

import numpy as np
import pytest

from cohortlab.llm import boosting, queries
from cohortlab.llm.boosting import fit_boosted_trees
from cohortlab.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    quality_score,
)
from tests.checks import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    copy_corpus_with_transform,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def test_trees_learn_xor_and_vectorised_predict_matches_naive_traversal():
    rows = np.random.default_rng(0).random((3_000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    model = fit_boosted_trees(rows[:2_000], labels[:2_000])
    assert np.mean((model.predict(rows[2_000:]) > 0.5) == labels[2_000:]) > 0.96

    def predict_row(row):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    assert model.predict(rows[:20]) == pytest.approx(
        [predict_row(row) for row in rows[:20]]
    )


def test_statistics_for_short_null_and_empty_texts(spark):
    docs = make_documents(spark, enumerate(["Ab 1!\nAb 1!", None, ""]))
    short_stats, *empty_stats = (
        row[1] for row in collect_sorted(docs.select("doc_id", document_statistics()))
    )
    expected = {
        "upper_case": 2 / 11,
        "symbols": 2 / 11,
        "white_space": 3 / 11,
        "mean_word_bytes": 2,
        "repeated_words": 0.5,
        "repeated_word_triples": 0,
        "repeated_lines": 0.5,
    }
    assert {
        name: short_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert empty_stats == [[0] * len(STATISTICS)] * 2


def test_scores_edge_case_rows_and_uses_full_text_of_long_documents(spark):
    spam = "BUY!! NOW!! "
    train_rows = [
        (n, generate_text(60, n) if n % 2 else spam * (20 + n)) for n in range(40)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "no id"),
        (7, generate_text(60, 7)),
    ]
    long_texts = [
        (200, generate_text(100_000)),
        (201, generate_text(2_000) + spam * 100_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, train_rows + edge_cases + long_texts),
        "label quality score",
    )
    labels = [(n, n % 2) for n in range(40)] + [
        (7, 1),
        (100, None),
        (None, 1),
        (999, 0),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, quality int"), "statistics"
    )

    docs_with_stats = docs.withColumn("statistics", document_statistics())
    model = fit_quality_model(docs_with_stats, labels)
    scores = collect_sorted(docs_with_stats.select("doc_id", quality_score(model)))
    assert len(scores) == docs.count() and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[200] > 0.8 and dict(scores)[201] < 0.2


def test_score_defaults_to_one_half_without_labels(spark):
    docs_with_stats = make_documents(spark, [(1, "a")]).withColumn(
        "statistics", document_statistics()
    )
    model = fit_quality_model(
        docs_with_stats, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert collect_sorted(docs_with_stats.select(quality_score(model))) == [(0.5,)]


def test_per_class_recall_on_held_out_documents(spark, corpus_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, corpus_dir).collect()
    }
    assert len(scored) == len(read_table_rows(corpus_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    for quality in (0, 1):
        labels = read_table_rows(corpus_dir, "labels")
        ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        assert (
            np.mean([scored[n].predicted == quality for n in ids if scored[n].held_out])
            > 0.85
        )


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 12, (500, 3)).astype(float)
    labels = (rows[:, 0] * rows[:, 1] + rng.normal(0, 15, 500) > 30).astype(float)
    margins = np.full(500, math.log((labels.sum() + 1) / (501 - labels.sum())))

    def leaf_weight(mask: np.ndarray) -> float:
        return residuals[mask].sum() / (hessians[mask].sum() + boosting._L2_PENALTY)

    def grow_leaves(mask: np.ndarray, depth: int) -> list[np.ndarray]:
        conditions = (
            rows[:, feature] <= value for feature in range(3) for value in range(11)
        )
        splits = [
            [mask],
            *(
                [mask & condition, mask & ~condition]
                for condition in conditions
                if depth
            ),
        ]
        valid_splits = (
            split
            for split in splits
            if min(np.dot(split, hessians)) >= boosting._MIN_HESSIAN
        )
        best = max(
            valid_splits,
            key=lambda split: sum(
                leaf_weight(child) * residuals[child].sum() for child in split
            ),
        )
        return (
            [leaf for child in best for leaf in grow_leaves(child, depth - 1)]
            if depth
            else best
        )

    for _ in range(3):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        for leaf in grow_leaves(np.ones(500, bool), 2):
            margins[leaf] += 0.25 * leaf_weight(leaf)
    model = fit_boosted_trees(rows, labels, trees=3, depth=2)
    assert model.predict(rows) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir, tmp_path):
    def flip_held_out_label(row: dict) -> dict:
        held_out = zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
        return row | {"quality": int(not row["quality"])} if held_out else row

    data_dirs = (
        corpus_dir,
        copy_corpus_with_transform(corpus_dir, tmp_path, "labels", flip_held_out_label),
    )
    before, after = (
        collect_sorted(queries.quality_scores(spark, data_dir))
        for data_dir in data_dirs
    )
    assert before == after
