"""Tests that stratified splits have exact sizes and are random but reproducible."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from cohortlab.operators import splits
from tests.checks import collect_sorted


def create_stratified_df(spark, sizes: dict):
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(strata)), "id long, stratum string")


def count_test_arm_by_stratum(assignments) -> Counter:
    return Counter(row.stratum for row in assignments.collect() if row.arm == "test")


@pytest.mark.parametrize(
    ("fraction", "expected"),
    [
        (0.5, {1: 0, 2: 1, 3: 2, 4: 2, 5: 2, 6: 3, 7: 4}),
        (0.1, {5: 0, 15: 2, 25: 2, 35: 4, 45: 4}),
    ],
)
def test_stratum_sample_size_rounds_half_to_even(spark, fraction, expected):
    units = create_stratified_df(spark, {str(size): size for size in expected})
    assignments = splits.split_each_stratum(units, "id", ["stratum"], fraction, seed=1)
    assert count_test_arm_by_stratum(assignments) == Counter(
        {str(size): n for size, n in expected.items()}
    )
    assert collect_sorted(assignments, "id") == collect_sorted(units, "id")


def test_assignment_depends_on_seed_not_partitioning_or_id_order(spark):
    units = create_stratified_df(spark, {None: 2000})

    def get_test_arm_ids(df, seed):
        assignments = splits.split_each_stratum(df, "id", ["stratum"], 0.5, seed)
        return {row.id for row in assignments.filter("arm = 'test'").collect()}

    baseline_ids = get_test_arm_ids(units, 100)
    assert len(baseline_ids) == 1000
    assert (
        get_test_arm_ids(units.orderBy(desc("id")).repartition(3), 100) == baseline_ids
    )
    assert 430 < len(baseline_ids & get_test_arm_ids(units, 101)) < 570
    assert 430 < sum(unit_id < 1000 for unit_id in baseline_ids) < 570


def test_proportional_split_uses_largest_remainder_method(spark):
    units = create_stratified_df(spark, {"a": 2, "b": 3, "c": 5, None: 11})
    assignments = splits.split_proportionally(units, "id", ["stratum"], 0.5, seed=1)
    assert count_test_arm_by_stratum(assignments) == {"a": 1, "b": 2, "c": 2, None: 5}


def test_proportional_split_preserves_total_size_when_remainders_tie(spark):
    units = create_stratified_df(spark, dict.fromkeys("abc", 3))
    assignments = splits.split_proportionally(units, "id", ["stratum"], 0.5, seed=1)
    assert sorted(count_test_arm_by_stratum(assignments).values()) == [1, 1, 2]


def test_out_of_range_fraction_is_rejected(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        splits.split_each_stratum(
            create_stratified_df(spark, {"a": 1}), "id", ["stratum"], 50, seed=1
        )


def test_rare_strata_are_dropped(spark):
    filtered = splits.drop_rare_strata(
        create_stratified_df(spark, {"a": 1, None: 2}), "id", ["stratum"]
    )
    assert collect_sorted(filtered) == [(1, None), (2, None)]


def test_category_codes_follow_code_point_order(spark):
    units = create_stratified_df(spark, {"low": 2, "Top": 1, None: 1, "lower": 1})
    encoded = splits.with_category_code(units, "stratum", "code")
    assert [code for _, code in collect_sorted(encoded, "id", "code")] == [
        1,
        1,
        0,
        -1,
        2,
    ]
