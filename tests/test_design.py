"""Tests for the experiment design jobs. All phone numbers are synthetic."""

from collections import Counter
from functools import partial

import pytest

from cohortlab.catalog import read_sql
from cohortlab.plans import design
from cohortlab.plans.design.balance import SplitError, check_arms
from tests.checks import assert_matches_sql, read_text_table, collect_sorted


def check_and_count_strata(
    result, strata_sql: str, data_dir: str
) -> tuple[Counter, Counter]:
    """Check population and strata against SQL; return total and test-arm counts per stratum."""
    reference_sql = read_sql(f"plans/design/sql/{strata_sql}")
    assert assert_matches_sql(result.drop("arm"), reference_sql, data_dir) > 0
    rows = result.collect()
    return Counter(r.stratum for r in rows), Counter(
        r.stratum for r in rows if r.arm == "test"
    )


def assert_split_published(result, out_dir) -> None:
    for arm in ("test", "control"):
        exported = read_text_table(out_dir / arm, ",")
        assert {"contact", "rides", "performance", "consistency", "gig_segment"} <= set(
            exported[0]
        )
        expected = collect_sorted(result.filter(result.arm == arm), "entity_id")
        assert sorted((int(row["entity_id"]),) for row in exported) == expected
    balance = read_text_table(out_dir / "balance")
    assert (
        sum(int(row["test_n"]) + int(row["control_n"]) for row in balance)
        == result.count()
    )


@pytest.mark.parametrize(
    ("job", "strata_sql"),
    [
        (design.design_tertile_experiment, "tertile_strata.sql"),
        (design.design_contact_sheet_experiment, "contact_sheet_strata.sql"),
    ],
)
def test_tertile_designs_split_each_stratum_evenly(
    spark, large_dir, out_dir, job, strata_sql
):
    result = job(spark, large_dir, out_dir=out_dir)
    sizes, test_counts = check_and_count_strata(result, strata_sql, large_dir)
    assert test_counts == Counter(
        {stratum: round(size / 2) for stratum, size in sizes.items()}
    )
    assert_split_published(result, out_dir)


def test_quartile_design_allocates_half_by_largest_remainder(spark, large_dir, out_dir):
    result = design.design_quartile_experiment(spark, large_dir, out_dir=out_dir)
    sizes, test_counts = check_and_count_strata(
        result, "quartile_strata.sql", large_dir
    )
    test_quota = sizes.total() // 2
    assert test_counts.total() == test_quota
    remainders = {0: [], 1: []}
    for stratum, size in sizes.items():
        base_quota, remainder = divmod(size * test_quota, sizes.total())
        remainders[test_counts[stratum] - base_quota].append(remainder)
    assert min(remainders[1]) >= max(remainders[0])
    assert_split_published(result, out_dir)


@pytest.fixture
def equal_riders(warehouse):
    """Build a warehouse of ten audience members whose covariates differ only by city."""
    ids = range(1, 11)
    labels = {"performance": "low", "consistency": "sporadic"}
    audience = {"list_name": "a_subs_offer", "day": "2025-02-22", "user_type": "driver"}
    return warehouse(
        earnings_daily=[{"entity_id": i, "rides": 1, "city": "AB"[i > 4]} for i in ids],
        entity_profile=[
            {"entity_id": i, "contact": f"+0{i}", "city": "AB"[i > 4]} for i in ids
        ],
        cohort_lists=[{"entity_id": i, **audience} for i in ids],
        segment_snapshots=[
            {"entity_id": i, "run_date": run_date, **labels}
            for i in ids
            for run_date in ("2025-01-12", "2025-02-23")
        ],
    )


def test_quartile_design_accepts_cohort_file(spark, equal_riders, tmp_path):
    (tmp_path / "cohort.csv").write_text("entity_id\n1\n2\n2\n3\n4\n5\n99\n")
    result = design.design_quartile_experiment(
        spark, equal_riders, cohort=str(tmp_path / "cohort.csv"), control_fraction=0.3
    )
    assert collect_sorted(result, "entity_id", "stratum") == [
        (i, "-1--1--1--1-0-0") for i in range(1, 6)
    ]
    assert Counter(row.arm for row in result.collect()) == {"test": 3, "control": 2}


def test_tertile_design_accepts_city_and_test_fraction(spark, equal_riders):
    result = design.design_tertile_experiment(
        spark, equal_riders, city="a", test_fraction=0.75
    )
    assert set(collect_sorted(result, "stratum")) == {("NA-low-sporadic-0-0-0-0",)}
    assert Counter(row.arm for row in result.collect()) == {"test": 3, "control": 1}


def test_design_uses_resolved_external_contact_sheets(
    spark, equal_riders, tmp_path, out_dir
):
    (tmp_path / "sheet.csv").write_text(
        "list_name;contact\na; +01 \nb;+01\nb;+02\nb;3\nb; \n"
    )
    resolved_df = design.resolve_contact_sheets(
        spark, equal_riders, files=str(tmp_path / "sheet.csv"), sep=";", out_dir=out_dir
    )
    assert collect_sorted(resolved_df) == [("+01", 1, 2), ("+02", 2, 1)]
    result = design.design_contact_sheet_experiment(
        spark, equal_riders, saved_contacts=str(out_dir / "contacts")
    )
    assert collect_sorted(result, "arm") == [("control",), ("test",)]


def test_overlapping_or_incomplete_arms_are_rejected(spark):
    population = spark.createDataFrame([(1,), (2,)], ["entity_id"])
    arms = spark.createDataFrame(
        [(1, "test"), (1, "control"), (3, "test")], ["entity_id", "arm"]
    )
    with pytest.raises(
        SplitError, match="1 in no arm, 1 assigned more than once, 1 outside"
    ):
        check_arms(population, arms)


def test_stratified_split_samples_ten_percent_per_city(spark, rough_dir):
    result = design.stratified_split(spark, rough_dir)
    sizes, test_counts = check_and_count_strata(result, "city_strata.sql", rough_dir)
    assert test_counts == Counter(
        {city: round(size / 10) for city, size in sizes.items()}
    )


def test_linked_accounts_are_assigned_to_same_arm(spark, rough_dir):
    result = design.linked_group_split(spark, rough_dir)
    groups = design.linked_accounts(spark, rough_dir)
    assert collect_sorted(result, "entity_id", "group_id") == collect_sorted(
        groups, "entity_id", "group_id"
    )
    units = set(collect_sorted(result, "group_id", "stratum", "arm"))
    assert len(units) == len({group_id for group_id, _, _ in units})
    expected = {
        city: round(n / 2) for city, n in Counter(city for _, city, _ in units).items()
    }
    assert Counter(city for _, city, arm in units if arm == "test") == Counter(expected)


def test_arm_contamination_detects_and_exports_misdeployed_entities(
    spark, warehouse, out_dir
):
    planned = {1: "test", 2: "control", 3: "control"}
    deployed = {1: "low_price_test", 2: "low_price_test", 4: "low_price_control"}
    data_dir = warehouse(
        cohort_lists=[
            *(
                {"entity_id": i, "list_name": "exp_low_price", "arm": a}
                for i, a in planned.items()
            ),
            *(
                {"entity_id": i, "list_name": n, "day": "2025-04-18"}
                for i, n in deployed.items()
            ),
        ]
    )
    assert collect_sorted(
        design.arm_contamination(spark, data_dir, out_dir=out_dir)
    ) == [
        ("control", "none", 1),
        ("control", "test", 1),
        ("none", "control", 1),
        ("test", "test", 1),
    ]
    assert {
        row["entity_id"] for row in read_text_table(out_dir / "misdeployed", ",")
    } == {"2", "4"}


def test_audience_filters_can_be_disabled(spark, equal_riders, out_dir):
    assert collect_sorted(design.audience_export(spark, equal_riders)) == []
    design.audience_export(spark, equal_riders, kind=None, active=None, out_dir=out_dir)
    assert len(read_text_table(out_dir / "members", ",")) == 10


def test_covariate_base_is_saved_for_cohort(spark, equal_riders, out_dir):
    cohort_df = spark.createDataFrame([(2,), (2,), (77,)], ["entity_id"])
    base_df = design.covariate_base(
        spark, equal_riders, cohort=cohort_df, out_dir=out_dir
    )
    saved_df = spark.read.parquet(str(out_dir / "base"))
    assert saved_df.dtypes == base_df.dtypes
    assert collect_sorted(saved_df, "entity_id", "rides", "performance", "contact") == [
        (2, 1, "low", "+02")
    ]


def test_split_balance_reports_ratio_quantiles(spark, warehouse, out_dir):
    members = [("a", "test"), ("a", "control"), ("b", "test"), (None, "control")]
    data_dir = warehouse(
        cohort_lists=[
            {"entity_id": i, "list_name": "exp_plan_choice", "city": city, "arm": arm}
            for i, (city, arm) in enumerate(members)
        ]
    )
    balance = design.split_balance(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(balance, "city", "test_ratio") == [
        (None, 0.0),
        ("a", 0.5),
        ("b", 1.0),
    ]
    (quantiles,) = read_text_table(out_dir / "ratio_quantiles")
    assert list(map(float, quantiles.values())) == pytest.approx(
        [0.05, 0.25, 0.5, 0.75, 0.95]
    )


def make_audience_entry(
    list_name: str, entity_id: int | None, day: str = "2025-01-18", **fields
) -> dict:
    defaults = (
        {"kind": "custom", "user_type": "driver", "active": True} if not fields else {}
    )
    return {
        "list_name": list_name,
        "entity_id": entity_id,
        "day": day,
        **defaults,
        **fields,
    }


def test_eligibility_uses_only_latest_paid_order(spark, warehouse, out_dir):
    rides = [
        (1, "North", 1),
        (1, "NORTH", 16),
        (1, "north", 16),
        (1, "North", 17),
        (1, None, 5),
    ]
    rides += [(entity, "North", 5) for entity in (2, 3, 4)]
    payments = [
        (1, 3, "per_km"),
        (1, 4, "other"),
        (2, 2, "per_km"),
        (2, 3, None),
        (3, 1, "per_km"),
    ]
    paid_order = {"txn_type": "order", "status": "success", "service": "bike"}
    data_dir = warehouse(
        order_facts=[
            {
                "entity_id": entity,
                "city": city,
                "day": f"2025-02-{day:02}",
                "order_type": "app",
            }
            for entity, city, day in rides
        ],
        ledger_txns=[
            {
                "entity_id": entity,
                "day": f"2025-02-{day:02}",
                "pay_model": model,
                **paid_order,
            }
            for entity, day, model in payments
        ],
        cohort_lists=[
            make_audience_entry("a_subs", 1),
            make_audience_entry("a_subs", 1),
            make_audience_entry("a_subs", 3, "2025-01-17"),
        ],
    )
    eligible_df = design.eligible_by_latest_pay_model(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(eligible_df.drop("last_txn_day")) == [
        (1, None, 1, 1, True),
        (1, "north", 2, 2, True),
        (3, "north", 1, 2, False),
    ]
    exported = read_text_table(out_dir / "eligible", ",")
    assert sorted(row["last_txn_day"] for row in exported) == [
        "2025-02-01",
        *["2025-02-03"] * 2,
    ]


def test_audience_overlap_includes_matched_and_unmatched_members(
    spark, warehouse, out_dir
):
    arms = [
        (1, "test", "North"),
        (1, "test", "NORTH"),
        (2, "test", None),
        (3, "control", "North"),
    ]
    rows = [
        make_audience_entry("exp_plan_choice", entity, arm=arm, city=city)
        for entity, arm, city in arms
    ]
    rows += [
        make_audience_entry("subs_a", 1, "2025-01-10"),
        *[make_audience_entry("b_subs", 1)] * 2,
        make_audience_entry("subs_a", 3),
    ]
    rows += [
        make_audience_entry("subs_a", 2, "2025-01-09"),
        make_audience_entry("SUBS", 2),
    ]
    data_dir = warehouse(cohort_lists=rows)
    overlap = design.experiment_audience_overlap(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(overlap.drop("audience_day")) == [
        (1, "north", "b_subs"),
        (1, "north", "subs_a"),
        (2, None, None),
    ]
    assert len(read_text_table(out_dir / "overlap", ",")) == 3
    assert read_text_table(out_dir / "summary") == [
        {"members": "2", "in_any_audience": "1"}
    ]


def test_leakage_detects_links_via_non_members_and_accounts_in_both_arms(
    spark, warehouse
):
    profiles = [
        (1, "p", None),
        (2, "p", "d"),
        (3, "", "d"),
        (4, "", None),
        (5, "d", None),
    ]
    arms = [(1, "test"), (1, "test"), (3, "control"), (5, "control")]
    arms += [(entity, arm) for entity in (4, 9) for arm in ("test", "control")]
    data_dir = warehouse(
        entity_profile=[
            dict(zip(("entity_id", "contact", "device"), row)) for row in profiles
        ],
        cohort_lists=[
            make_audience_entry("exp", entity, arm=arm) for entity, arm in arms
        ],
    )
    leaks = design.linked_account_leakage(spark, data_dir)
    assert collect_sorted(leaks) == [("exp", 1, 3, 1, 1), ("exp", 4, 1, 1, 1)]


def test_quantile_buckets_assigns_boundary_values_to_lower_bucket(spark, warehouse):
    rows = [
        {"entity_id": n, "rides": 1, "login_hours": n // 7}
        for n in range(1, 8)
        for _ in range(n)
    ]
    buckets = collect_sorted(
        design.quantile_buckets(spark, warehouse(earnings_daily=rows))
    )
    by_measure = {
        name: [row[3:] for row in buckets if row[1] == name] for _, name, *_ in buckets
    }
    assert by_measure["rides"] == [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 3),
        (2, 3),
    ]
    assert by_measure["login_hours"] == [(0, 0)] * 7
    assert by_measure["order_earnings"] == [(None, None)] * 7


def test_rerun_completes_interrupted_cab_design(spark, warehouse, out_dir, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    entities = [{"entity_id": entity} for entity in range(6)]
    snapshot = {"run_date": "2025-01-12", "performance": "mid"}
    data_dir = warehouse(
        earnings_daily=[
            entity | {"rides": 1, "order_earnings": 1} for entity in entities
        ],
        segment_snapshots=[
            entity | snapshot | {"service": "cab"} for entity in entities[:4]
        ],
    )
    options = {"service": "cab", "out_dir": out_dir}
    job = partial(design.design_quartile_experiment, spark, data_dir, **options)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "cohortlab.plans.design.experiments.stratum_balance", raise_interrupted
        )
        job()
    result = job()
    assert_split_published(result, out_dir)
    assert collect_sorted(result, "entity_id") == [(0,), (1,), (2,), (3,)]
    with pytest.raises(FileExistsError, match="another run"):
        job(control_fraction=1)
