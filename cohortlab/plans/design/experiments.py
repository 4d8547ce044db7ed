"""End-to-end experiment designs: population, stratification, split, validation and export.

Each design saves its ``assignment`` with all covariates, exports it as ``test`` and ``control``,
reports the ``balance`` of every stratum, and returns each entity's contact, stratum and arm. To
resume an interrupted design, rerun it with the same ``out_dir``. Each design uses the segments of
a single ``service``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.labels import equals_ignore_case, stratum_key
from cohortlab.functions.numeric import zero_if_null
from cohortlab.operators.joins import enrich, semi_join
from cohortlab.operators.quantiles import fit_buckets
from cohortlab.operators.splits import (
    ARMS,
    drop_rare_strata,
    split_each_stratum,
    split_proportionally,
    with_category_code,
)
from cohortlab.periods import DayRange, Days
from cohortlab.plans import cohorts, facts
from cohortlab.plans.design.balance import check_arms, stratum_balance
from cohortlab.plans.design.contacts import (
    match_contacts,
    deduplicate_contacts,
    read_uploaded_sheets,
)
from cohortlab.plans.design.covariates import aggregate_rider_totals
from cohortlab.plans.facts import ENTITY
from cohortlab.sources.output import Output, ResumableOutput
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import frees_scratch, materialize

# Covariates for each type of design, in the order they appear in the stratum key.
TERTILE_COVARIATES = ("rides", "hours", "earnings", "active_days")
QUARTILE_COVARIATES = ("hours", "rides", "earnings", "active_days")

_STRATUM = ["stratum"]


def _publish_split(
    output: Output, population: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Save the assignments, validate the saved rows, then export the arms and balance report."""
    saved_assignments = output.save(assignments, "assignment")
    check_arms(population, saved_assignments)
    for arm in ARMS:
        output.export(saved_assignments.filter(col("arm") == arm), arm)
    output.report(stratum_balance(saved_assignments, _STRATUM), "balance", _STRATUM)
    return saved_assignments.select("entity_id", "contact", "stratum", "arm")


@frees_scratch
def design_tertile_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    audience_patterns: Sequence[str] = ("%subs_offer%", "%subs_lapsed%"),
    audience_days: Days = ("2025-02-22", "2025-02-22"),
    covariate_days: Days = ("2025-02-08", "2025-02-22"),
    segment_runs: Days = ("2025-02-23", "2025-02-23"),
    service: str = "bike",
    city: str | None = None,
    test_fraction: float = 0.5,
    seed: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the riders in saved audiences into arms, stratified by segments and tertiles.

    Covariates come from finance lines with rides; ``city`` filters those lines to one city.
    """
    warehouse = Warehouse(spark, data_dir)
    audience = cohorts.read_audience_entries(
        warehouse,
        patterns=audience_patterns,
        days=DayRange.of(audience_days),
        kind=None,
        active=None,
    )
    lines = facts.read_finance_lines(warehouse, DayRange.of(covariate_days))
    lines = lines.filter((col("rides") > 0) & equals_ignore_case("city", city))
    riders = semi_join(
        aggregate_rider_totals(lines, facts.net_earnings()), audience, ENTITY
    )
    segments = cohorts.get_latest_segments(
        warehouse, DayRange.of(segment_runs), service
    )
    population = materialize(
        enrich(riders, [segments, cohorts.read_contacts(warehouse)], ENTITY)
    )

    fits = fit_buckets(population, TERTILE_COVARIATES, [3])
    tertiles = (fit.bucket(3, merge_edges=False) for fit in fits)
    stratum = stratum_key(["gig_segment", "performance", "consistency", *tertiles])
    stratified = population.withColumn("stratum", stratum)
    assignments = split_each_stratum(
        stratified, "entity_id", _STRATUM, test_fraction, seed
    )
    output = ResumableOutput(spark, "design_tertile_experiment", out_dir)
    return _publish_split(output, population, assignments)


@frees_scratch
def design_contact_sheet_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    saved_contacts: str | None = None,
    consistency: str = "sporadic",
    covariate_days: Days = ("2025-02-08", "2025-02-22"),
    segment_runs: Days = ("2025-02-23", "2025-02-23"),
    service: str = "bike",
    test_fraction: float = 0.5,
    seed: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the riders on field teams' phone lists into arms, for one consistency segment.

    The uploaded sheets are deduplicated and saved as ``contacts``. A later run can pass that
    table's path as ``saved_contacts`` to reuse the same list.
    """
    warehouse = Warehouse(spark, data_dir)
    output = ResumableOutput(spark, "design_contact_sheet_experiment", out_dir)
    lines = facts.read_finance_lines(warehouse, DayRange.of(covariate_days))
    segments = cohorts.get_latest_segments(
        warehouse, DayRange.of(segment_runs), service
    )
    if saved_contacts is None:
        contacts = output.save(
            deduplicate_contacts(read_uploaded_sheets(warehouse)), "contacts"
        )
    else:
        contacts = spark.read.parquet(saved_contacts)
    population = materialize(
        aggregate_rider_totals(lines, facts.net_earnings())
        .join(segments.filter(col("consistency") == consistency), ENTITY)
        .join(match_contacts(warehouse, contacts.select("contact")), ENTITY)
    )

    tertiles = (
        fit.bucket(3) for fit in fit_buckets(population, TERTILE_COVARIATES, [3])
    )
    stratum = stratum_key(["gig_segment", "performance", *tertiles])
    stratified = population.withColumn("stratum", stratum)
    assignments = split_each_stratum(
        stratified, "entity_id", _STRATUM, test_fraction, seed
    )
    return _publish_split(output, population, assignments)


@frees_scratch
def design_quartile_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    covariate_days: Days = ("2025-02-01", "2025-02-16"),
    segment_runs: Days = ("2025-01-09", "2025-01-15"),
    service: str = "bike",
    cohort: DataFrame | str | None = None,
    control_fraction: float = 0.5,
    seed: int = 123,
    out_dir: str | None = None,
) -> DataFrame:
    """Split segmented riders into arms of exact overall size, stratified by quartiles and segments.

    ``cohort`` limits the population to the ``entity_id`` values in a DataFrame or id file.
    Singleton strata are dropped because the entity would have no match in the other arm.
    """
    warehouse = Warehouse(spark, data_dir)
    lines = facts.read_finance_lines(warehouse, DayRange.of(covariate_days))
    earnings = zero_if_null("order_earnings") + zero_if_null("total_incentives")
    riders = cohorts.limit_to_cohort(
        aggregate_rider_totals(lines, earnings, "order_earnings"), cohort
    )
    segments = cohorts.get_latest_segments(
        warehouse, DayRange.of(segment_runs), service
    )
    segmented_riders = riders.join(segments.filter(all_not_null("performance")), ENTITY)
    base = materialize(
        enrich(segmented_riders, [cohorts.read_contacts(warehouse)], ENTITY)
    )

    fits = fit_buckets(base, QUARTILE_COVARIATES, [4])
    quartiles = (lit(-1) if fit.is_constant else fit.bucket(4) for fit in fits)
    encoded = with_category_code(base, "performance", "performance_code")
    encoded = with_category_code(encoded, "consistency", "consistency_code")
    stratum = stratum_key([*quartiles, "performance_code", "consistency_code"])
    stratified = encoded.select(*base.columns, stratum.alias("stratum"))
    population = materialize(drop_rare_strata(stratified, "entity_id", _STRATUM))
    assignments = split_proportionally(
        population, "entity_id", _STRATUM, control_fraction, seed
    )
    output = ResumableOutput(spark, "design_quartile_experiment", out_dir)
    return _publish_split(output, population, assignments)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    strata: Sequence[str] = ("city",),
    test_fraction: float = 0.1,
    seed: int = 100,
) -> DataFrame:
    """Compute an exact, deterministic split of all entity profiles, for strata of any size.

    ``strata`` are profile columns, compared in lower case; null is treated as a separate value.
    """
    profiles = Warehouse(spark, data_dir).table("entity_profile")
    strata_exprs = (lower(col(name).cast("string")).alias(name) for name in strata)
    units = profiles.select("entity_id", *strata_exprs)
    assignments = split_each_stratum(units, "entity_id", strata, test_fraction, seed)
    stratum = col(strata[0]) if len(strata) == 1 else stratum_key(strata)
    return assignments.select("entity_id", stratum.alias("stratum"), "arm")
