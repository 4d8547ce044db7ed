"""Tests for the filter audit against brute-force evaluation of every filter order."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from cohortlab.llm import queries
from cohortlab.llm.filter_audit import audit_filters, count_paths
from tests.checks import collect_sorted
from tests.llm.corpora import (
    assert_agrees_with_sql,
    make_documents,
    with_conflicting_columns,
)


def test_counts_paths_to_and_from_each_state():
    paths_to, paths_from = count_paths(6)
    assert paths_to == [math.factorial(state.bit_count()) for state in range(64)]
    assert paths_from == [math.factorial(6 - state.bit_count()) for state in range(64)]


def test_steps_and_shapley_values_match_brute_force(spark):
    rng = random.Random(0)
    names = ["short", "loud", "copy"]
    rows = [
        (
            rng.choice([None, "a", "a"]),
            rng.randint(1, 9),
            *rng.choices([True, False, None], k=4),
        )
        for _ in range(200)
    ]
    df = spark.createDataFrame(rows + rows[:9], ["source", "size", *names, "good"])
    docs = df.collect()
    expected = {}
    removals = Counter()

    def sum_sizes(subset) -> int:
        return sum(doc.size for doc in subset)

    for source in (None, "a"):
        source_docs = [doc for doc in docs if doc.source == source]
        for order in permutations(names):
            remaining = source_docs
            for step, name in enumerate(order, 1):
                removed, remaining = [d for d in remaining if d[name]], [
                    d for d in remaining if not d[name]
                ]
                failing = [doc for doc in source_docs if doc[name]]
                exclusive_size = sum_sizes(
                    doc for doc in failing if sum(bool(doc[n]) for n in names) == 1
                )
                counts = (
                    sum_sizes(remaining),
                    sum_sizes(removed),
                    sum_sizes(failing) - sum_sizes(removed),
                    exclusive_size,
                )
                expected[source, ">".join(order), step] = *counts, sum_sizes(
                    d for d in removed if d.good
                )
                removals[source, name] += sum_sizes(removed)

    conflicting_df = with_conflicting_columns(
        df, "part failed rows state bit filter orders kept shapley lost"
    )
    filters = {name: col(name) for name in names}
    audit = audit_filters(
        conflicting_df, filters, losses={"lost": col("good")}, weight="size"
    )
    steps = audit.steps(">").collect()
    assert (
        len(steps) == len(expected)
        and {row[:3]: row[3:-1] for row in steps} == expected
    )
    assert all(
        r.shapley == removals[r.part, r.filter_order.split(">")[r.step - 1]]
        for r in steps
    )
    means = {row[:2]: row.mean_removed for row in audit.shapley_values().collect()}
    assert means == {key: total_removed / 6 for key, total_removed in removals.items()}


def test_each_standard_filter_rejects_just_past_its_threshold(spark, tmp_path):
    words = [f"w{i:03}" for i in range(200)]
    clean = " ".join(words) + "é"
    texts = {
        "": [clean, clean.replace("w", "W", 20), "\t".join(words[:100] * 2)],
        "A": [" ".join(words[:199]), None],
        "B": [" ".join(words[:100] * 2 + words[:1]), f"{clean} " * 3_000],
        "C": [clean.replace("w", "W", 21)],
        "D": [clean + "|"],
        "E": [clean],
        "AE": [""],
    }
    cases = [
        (text, failed or None)
        for failed, examples in texts.items()
        for text in examples
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(cases)]
    rows += [rows[0], (None, clean, "")]
    docs = with_conflicting_columns(
        make_documents(spark, rows, ", source string"), "A E digest quality count part"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(3, 1, None), (3, 1, 0), (4, None, 1), (None, 1, 1), (99, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    first_steps = (
        queries.filter_interactions(spark, str(tmp_path)).filter("step = 1").collect()
    )
    sizes = Counter(source or "" for *_, source in rows)
    assert len(first_steps) == 120 * len(texts)
    for row in first_steps:
        fails = row.filter_order[0] in row.part
        assert (row.removed, row.kept + row.removed) == (
            fails * sizes[row.part],
            sizes[row.part],
        )
        assert row.good_lost == row.toxic_lost == (fails and row.part == "A")


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        audit_filters(spark.range(1), {str(i): lit(True) for i in range(9)})


def test_job_audits_entire_corpus(spark, corpus_dir):
    audit = queries.filter_interactions(spark, corpus_dir)
    assert_agrees_with_sql(audit, "filter_orders", corpus_dir)
    assert {count for _, count in collect_sorted(audit.groupBy("part").count())} == {
        600
    }
