"""Tests for resampling sources to a target data mixture."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from cohortlab.llm import queries
from cohortlab.llm.mixing import mix_sources, round_robin_weights
from tests.checks import collect_sorted
from tests.llm.corpora import (
    assert_agrees_with_sql,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
)


def make_corpus(spark, sizes: dict):
    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return make_documents(
        spark, [(n, *row) for n, row in enumerate(rows)], ", source string"
    )


def collect_mixing_decisions(docs, weights: list[float], **options) -> list:
    return (
        mix_sources(docs, round_robin_weights(weights), **options).decisions().collect()
    )


def test_redistributed_targets_are_met_by_exponentially_tilted_rates(spark):
    sizes = {"B": [4, 6], "a": [*range(1, 40), 0], "é": [10] * 20, None: [3, 7]}
    mix = collect_mixing_decisions(make_corpus(spark, sizes), [3, 1, 0.25], budget=1.0)
    targets = {"B": 20, "a": 768, "é": 192, None: 20}
    for source, target in targets.items():
        rows = [row for row in mix if row.source == source and row.size]
        assert {(row.source_size, row.target) for row in rows} == {
            (sum(sizes[source]), target)
        }
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, abs=0.5
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(sizes[source]) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
    tilts = [
        math.log(row.rate) / row.size for row in mix if row.source == "a" and row.size
    ]
    assert tilts == pytest.approx([tilts[0]] * 39) and tilts[0] < 0


@pytest.mark.parametrize("budget", [0.001, 2.9999])
def test_meets_extreme_targets_with_document_length_outlier(spark, budget):
    docs = make_corpus(spark, {"a": [1, 2, 3, 5, 8, 40, 200_000]})
    mix = collect_mixing_decisions(docs, [1], budget=budget, max_copies=3)
    assert sum(row.rate * row.size for row in mix) == pytest.approx(
        budget * 200_059, abs=1
    )


def test_copy_counts_for_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "x"),
        (3, "", "y"),
        (4, "a b c d e", "off"),
    ]
    docs = make_documents(spark, [*rows, (None, "a", "x")], ", source string")
    docs = with_conflicting_columns(
        docs, "size key copies target place weight row draw cut rate col"
    )

    def assign_weights(sources):
        return sources.withColumn("weight", when(col("source") != "off", 1))

    mix = mix_sources(docs, assign_weights, budget=5)
    copies = collect_sorted(mix.decisions(), "doc_id", "copies")
    assert copies == [(None, 2), (1, 2), (1, 2), (2, 0), (3, 0), (4, 0)]
    selected_df = docs.filter("doc_id = 1 OR doc_id IS NULL")
    assert collect_sorted(mix.take(docs)) == collect_sorted(
        selected_df.union(selected_df)
    )


def test_copy_counts_match_rates_and_sampling_avoids_shuffle(spark, settings):
    docs = make_corpus(spark, {"hot": [5, 20, 80] * 2_000})
    mix = mix_sources(docs, round_robin_weights([1]), budget=1.1)
    rows = mix.decisions().collect()
    for size in (5, 20, 80):
        size_group = [row for row in rows if row.size == size]
        assert abs(sum(row.copies - row.rate for row in size_group)) <= 1
    assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= 40

    sampled_df = mix.take(docs)
    assert (
        "hashpartitioning"
        not in sampled_df._jdf.queryExecution().executedPlan().toString()
    )
    copy_counts = Counter(row.doc_id for row in sampled_df.collect())
    assert copy_counts == {row.doc_id: row.copies for row in rows}
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert Counter(row.doc_id for row in mix.take(docs).collect()) == copy_counts


def test_job_meets_targets_regardless_of_partitioning(
    spark, corpus_dir, settings, monkeypatch
):
    mix = queries.source_mix(spark, corpus_dir)
    assert_agrees_with_sql(mix, "source_targets", corpus_dir)
    sources = {doc["doc_id"]: doc["source"] for doc in read_table_rows(corpus_dir)}
    sampled_sizes = Counter()
    max_sizes = defaultdict(int)
    targets = {}
    for row in mix.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        source = sources[row.doc_id]
        sampled_sizes[source] += row.taken
        max_sizes[source], targets[source] = (
            max(max_sizes[source], row.size),
            row.target,
        )
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_sizes[name] / 2 + 1
        for name in targets
    )

    monkeypatch.setattr("cohortlab.operators.ordering.ONE_CHUNK_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert collect_sorted(queries.source_mix(spark, corpus_dir)) == collect_sorted(mix)


def test_sampling_rates_match_reference_bisection(spark):
    sizes = {"a": [*range(1, 60), 300], "b": [5, 9, 200] * 9, "c": [*range(20, 90, 2)]}
    mix = collect_mixing_decisions(make_corpus(spark, sizes), [3, 1, 2], budget=1.2)
    for source, doc_sizes in sizes.items():
        rows, low, high = [row for row in mix if row.source == source], -1.0, 1.0
        for _ in range(60):
            tilt = (low + high) / 2
            expected_words = sum(
                size * min(math.exp(tilt * size), 2) for size in doc_sizes
            )
            low, high = (tilt, high) if expected_words < rows[0].target else (low, tilt)
        expected_rates = [min(math.exp(tilt * row.size), 2) for row in rows]
        assert [row.rate for row in rows] == pytest.approx(expected_rates, rel=1e-3)
