"""Scalability tests for skew handling, predicate pushdown and shuffle volume."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from cohortlab.catalog import JOBS, get_expected_sql
from cohortlab.operators import bloom, joins, ordering, splits
from cohortlab.operators.asof import asof_join
from cohortlab.operators.partitioning import estimate_shuffle_partitions
from cohortlab.periods import ALL_DAYS, DayRange
from cohortlab.plans.mart.daily import build_mart
from cohortlab.plans.subscriptions import frequency
from cohortlab.plans.subscriptions.purchases import read_purchases
from cohortlab.sources.warehouse import Warehouse
from tests.checks import assert_matches_sql, counting_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ROWS = 20_000


def chunk_id():
    return floor(col("id") / 50)


def make_spells(df):
    return df.filter("id % 100 = 0").selectExpr("key", "id AS a", "id + 99 AS b")


HOT_KEY_OPERATORS = {
    "with_next": lambda df: ordering.with_next(df, ["key"], ["id"], chunk_id(), ["id"]),
    "number_rows": lambda df: ordering.number_rows(
        df, ["key"], ["id"], chunk_id(), "n"
    ),
    "with_next_by_ranges": lambda df: ordering.with_next(
        df, ["key"], ["time", "id"], None, ["id"]
    ),
    "number_by_ranges": lambda df: ordering.number_rows(
        df, ["key"], ["time", "id"], None, "n"
    ),
    "rank_by_count": lambda df: ordering.rank_by_count(df, "key", ["id"], "n"),
    "category_code": lambda df: splits.with_category_code(df, "key", "code"),
    "split_join": lambda df: joins.split_join(
        df, df.groupBy("key").count(), ["key"], "count"
    ),
    "split": lambda df: splits.split_each_stratum(df, "id", ["key"], 0.5, 1),
    "salted_join": lambda df: joins.salted_join(
        df, df.groupBy("key").count(), ["key"], "id"
    ),
    "group_size": lambda df: joins.with_group_size(df, ["key"], "id", "n"),
    "asof_join": lambda df: asof_join(
        df, df.filter("id % 999 = 0"), ["key"], ["time"], "last"
    ),
    "interval_join": lambda df: joins.interval_join(
        make_spells(df), df, "key", "a", "b", "id", 50
    ),
}


@pytest.mark.parametrize("name", HOT_KEY_OPERATORS)
def test_hot_key_is_distributed_across_partitions(spark, settings, monkeypatch, name):
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", 0)
    settings({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    settings({"spark.sql.shuffle.partitions": "32"})
    # Half of the rows share one timestamp; the rest are 30 seconds apart.
    time_expr = f"greatest(id, {ROWS // 2}) * 30000 AS time"
    skewed = spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "if(id < 100, 1, 0) AS key", time_expr
    )
    result = HOT_KEY_OPERATORS[name](skewed).select(
        "*", spark_partition_id().alias("task")
    )
    partition_sizes = Counter(row.task for row in result.collect()).values()
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 4


@pytest.mark.parametrize(
    "name",
    [
        "dispatch_features",
        "event_study_first_purchase",
        "resolve_contact_sheets",
        "subscription_orders_by_arm",
        "activity_funnel_by_arm",
        "bot_rating_call_sequence",
        "matched_control_lift",
        "service_work_trend",
    ],
)
def test_results_do_not_depend_on_broadcast_joins(spark, settings, rough_dir, name):
    settings(NO_BROADCAST)
    assert_matches_sql(
        JOBS[name](spark, rough_dir), get_expected_sql(JOBS[name]), rough_dir
    )


@pytest.mark.parametrize(
    "name", ["bot_rating_call_sequence", "pay_model_audit", "plan_spells"]
)
def test_results_do_not_depend_on_chunk_count(spark, monkeypatch, rough_dir, name):
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", 0)
    assert_matches_sql(
        JOBS[name](spark, rough_dir), get_expected_sql(JOBS[name]), rough_dir
    )


def get_table_scans(df, table: str, capsys) -> list[str]:
    """Return the details of each scan of the table in the physical plan."""
    df.explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if f"{table}.parquet" in node
    ]
    assert scans
    return scans


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("dispatch_features", "dispatch_events"),
        ("login_hour_features", "login_slices"),
        ("wallet_report", "app_events"),
        ("purchase_attribution", "ledger_txns"),
        ("approx_stage_reach", "order_facts"),
    ],
)
def test_date_filter_is_pushed_down_to_every_scan(
    spark, sample_dir, capsys, name, table
):
    result = JOBS[name](spark, sample_dir, start="2025-02-01", end="2025-02-07")
    for scan in get_table_scans(result, table, capsys):
        assert "GreaterThanOrEqual(day,2025-02-01)" in scan
        assert "LessThanOrEqual(day,2025-02-07)" in scan


def test_bound_parameters_are_pushed_down_to_scan(spark, sample_dir, capsys):
    report = JOBS["parameterised_order_report"](
        spark, sample_dir, runs=[{"start": "2025-02-01"}]
    )
    assert (
        "GreaterThanOrEqual(day,2025-02-01)"
        in get_table_scans(report, "order_facts", capsys)[0]
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("lifecycle_spine", "app_events"), ("purchase_paths", "subscriptions")],
)
def test_unused_payload_columns_are_pruned(spark, sample_dir, capsys, name, table):
    for scan in get_table_scans(JOBS[name](spark, sample_dir), table, capsys):
        assert not re.search("props|_json", scan)


def test_large_basket_pairs_are_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    basket = spark.range(1).selectExpr("sequence(1, 400) AS prices", "id")
    pair_counts = (
        frequency._generate_price_pairs(basket, "id")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in pair_counts.collect()]
    assert (
        sum(partition_sizes) == 400 * 399 / 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, settings):
    settings(NO_BROADCAST)
    keys_df = spark.range(0, ROWS, 10).selectExpr("int(id) AS id")
    retained_ids = {
        row.id for row in joins.prefilter(spark.range(ROWS), keys_df, ["id"]).collect()
    }
    assert retained_ids >= set(range(0, ROWS, 10)) and len(retained_ids) < 0.11 * ROWS


def test_bloom_prefilter_has_low_false_positive_rate_at_ten_million_keys(spark):
    num_keys, num_probes = 10_000_000, 500_000
    probe_df = spark.range(num_keys - num_probes, num_keys + num_probes)
    counts = (
        joins.prefilter(probe_df, spark.range(num_keys), ["id"])
        .groupBy(col("id") < num_keys)
        .count()
    )
    true_positives, false_positives = (
        dict(counts.collect())[is_match] for is_match in (True, False)
    )
    assert true_positives == num_probes and false_positives < 0.02 * num_probes


@pytest.mark.parametrize(("room", "most"), [(24_000, 0.3), (2_400, 1.0)])
def test_bloom_filter_respects_size_limit_or_is_skipped(spark, settings, room, most):
    settings({**NO_BROADCAST, bloom.MAX_BYTES_SETTING: str(room)})
    bloom_filter = bloom.build_bloom_filter(spark.range(ROWS), xxhash64("id"))
    assert (
        bloom_filter is None
        if most == 1
        else bloom_filter.blocks.count() * bloom.BLOCK_BYTES <= room
    )
    filtered = joins.prefilter(spark.range(2 * ROWS), spark.range(ROWS), ["id"])
    assert (
        filtered.filter(col("id") < ROWS).count() == ROWS
        and filtered.count() <= (1 + most) * ROWS
    )


def sources(plan, is_filtered: bool = False):
    """Yield each table scanned by the plan and whether it is semi-joined before any aggregation."""
    if plan.nodeName() == "LogicalRelation":
        yield Path(plan.relation().inputFiles()[0]).stem, is_filtered
    is_semi_join = (
        plan.nodeName() == "Join" and plan.joinType().toString() == "LeftSemi"
    )
    for index in range(plan.children().size()):
        is_child_filtered = is_semi_join or (
            is_filtered and plan.nodeName() != "Aggregate"
        )
        yield from sources(plan.children().apply(index), is_child_filtered)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_funnel_prefilters_each_log_and_shuffles_it_once(
    spark, settings, sample_dir, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    query_execution = JOBS["activity_funnel_by_arm"](
        spark, sample_dir
    )._jdf.queryExecution()
    scan_counts = Counter(sources(query_execution.optimizedPlan()))
    for table in ("app_events", "dispatch_events", "order_facts"):
        assert (scan_counts[table, True], scan_counts[table, False]) == (1, 0)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)", query_execution.executedPlan().toString()
    )
    assert (
        len([keys for keys in shuffles if "entity_id" in keys and "stage" in keys]) == 1
    )
    assert not any("day#" in keys for keys in shuffles)


def test_read_purchases_avoids_full_scan_for_short_date_range(spark, warehouse):
    data_dir = Path(warehouse())
    total_rows = 1_000_000
    empty_df = spark.read.parquet(str(data_dir / "subscriptions.parquet"))
    df = spark.range(total_rows, numPartitions=4).selectExpr(
        "id AS subscription_id",
        "int(1 + id % 2) AS revision",
        "date_add(DATE '2025-01-01', int(id div 10000)) AS day",
    )
    subscriptions = df.unionByName(empty_df, allowMissingColumns=True)[empty_df.columns]
    subscriptions.write.mode("append").parquet(str(data_dir / "subscriptions.parquet"))
    with counting_rows(spark, data_dir) as row_counts:
        purchases = read_purchases(
            Warehouse(spark, str(data_dir)), DayRange("2025-02-10", "2025-02-10")
        )
        assert purchases.count() == 10_000
    assert 0 < row_counts["read"] < total_rows / 5


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_mart_filters_before_aggregating_and_limits_scans(
    spark, settings, sample_dir, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    mart = build_mart(Warehouse(spark, sample_dir), ALL_DAYS, city="Marrowgate")
    scan_counts = Counter(sources(mart._jdf.queryExecution().optimizedPlan()))
    expected_scans = {
        "app_events": 2,
        "dispatch_events": 2,
        "order_facts": 1,
        "login_slices": 1,
    }
    assert {
        table: (scan_counts[table, True], scan_counts[table, False])
        for table in expected_scans
    } == {table: (scans, 0) for table, scans in expected_scans.items()}


def test_shuffle_partition_count_scales_with_input_size(spark, settings):
    settings({"spark.sql.shuffle.partitions": "50000"})
    small, large, huge = (spark.range(num_rows) for num_rows in (1, 1 << 30, 1 << 50))
    assert (
        estimate_shuffle_partitions(small) == 2 * spark.sparkContext.defaultParallelism
    )
    assert (
        estimate_shuffle_partitions(small)
        < estimate_shuffle_partitions(large)
        == estimate_shuffle_partitions(large, large) / 2
    )
    assert estimate_shuffle_partitions(huge) == 100_000


def test_daily_activity_is_shuffled_before_expanding_to_deltas(spark, warehouse):
    earnings_rows = [
        {"entity_id": entity, "day": "2025-01-01", "rides": 1} for entity in range(300)
    ]
    data_dir = warehouse(
        earnings_daily=[
            *earnings_rows,
            *earnings_rows[:1] * 1000,
            {"day": "2025-01-03"},
        ]
    )
    with counting_rows(spark, Path(data_dir)) as row_counts:
        history = JOBS["trailing_feature_history"](spark, data_dir)
    # Excluding output rows, each entity-day is shuffled twice, regardless of its input row count.
    assert 0 < row_counts["shuffled"] - history.count() < 2.5 * len(earnings_rows)


def test_service_trend_shuffles_segments_once(spark, settings, warehouse):
    settings(NO_BROADCAST)
    snapshots = [
        {"entity_id": entity, "run_date": "2025-02-16"} for entity in range(300)
    ]
    data_dir = warehouse(
        service_dim=[{"service_id": 1, "category": "bike"}],
        order_facts=[{"service_id": 1}],
        segment_snapshots=snapshots,
    )
    with counting_rows(spark, Path(data_dir)) as row_counts:
        JOBS["service_work_trend"](spark, data_dir)
    assert 0 < row_counts["shuffled"] < 1.5 * len(snapshots)


def test_daily_orders_are_shuffled_before_expanding_to_periods(
    spark, settings, warehouse
):
    settings(NO_BROADCAST)
    orders = [{"entity_id": entity} for entity in range(300)]
    data_dir = warehouse(service_dim=[{"service_id": 1}], order_facts=orders)
    with counting_rows(spark, Path(data_dir)) as row_counts:
        published = JOBS["metric_table_publish"](spark, data_dir)
    # Excluding output rows, each order is shuffled four times: by ID, service, day and entity.
    assert 0 < row_counts["shuffled"] - published.count() < 4.5 * len(orders)
