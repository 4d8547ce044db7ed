"""Audit order payments against each entity's confirmed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lower, when

from cohortlab.functions.columns import all_not_null
from cohortlab.operators.asof import asof_join
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import BY_TIME, ENTITY, ENTITY_DAY
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import ScratchScope


def pay_model_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare each order's pay model with the entity's latest confirmed plan as of payment time.

    ``verdict`` is ``unconfirmed`` if there is no such plan, ``unknown`` if the pay model is null,
    and otherwise ``match`` or ``mismatch``. Mismatched rows are exported as ``mismatches``. The
    date range filters only orders: confirmations never expire. Those with a null plan are ignored.
    """
    warehouse = Warehouse(spark, data_dir)
    payments = facts.read_order_payments(warehouse, DayRange(start, end)).select(
        "txn_id",
        *ENTITY_DAY,
        "amount",
        lower("pay_model").alias("pay_model"),
        "epoch_ms",
    )
    confirmations = (
        facts.read_plan_confirmations(warehouse)
        .filter(all_not_null("plan"))
        .drop("day", "city")
    )
    match_status = (
        when(isnull("chosen"), "unconfirmed")
        .when(isnull("pay_model"), "unknown")
        .when(col("pay_model") == col("chosen.plan"), "match")
        .otherwise("mismatch")
    )
    with ScratchScope() as scratch:
        audited_payments = scratch.keep(
            asof_join(payments, confirmations, ENTITY, BY_TIME, "chosen").select(
                *payments.drop("epoch_ms").columns,
                col("chosen.event_id").alias("confirmation_id"),
                "chosen.plan",
                match_status.alias("verdict"),
            )
        )
    output = Output(spark, "pay_model_audit", out_dir)
    output.export(audited_payments.filter("verdict = 'mismatch'"), "mismatches")
    return audited_payments
