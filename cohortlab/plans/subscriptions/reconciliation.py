"""Reconcile plan purchases across the subscription log, wallet ledger and finance lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortlab.functions.numeric import total
from cohortlab.operators.reshape import merge_by_key
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import ENTITY_DAY
from cohortlab.plans.subscriptions.purchases import read_paid_purchases
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize


def _read_wallet_entries(warehouse: Warehouse, days: DayRange) -> DataFrame:
    is_charge = col("txn_type") == "subscription_purchase"
    is_refund = col("txn_type") == "subscription_refund"
    is_settled = (
        facts.owned_by_entity() & (col("status") == "success") & (is_charge | is_refund)
    )
    entries = warehouse.table("ledger_txns", days).filter(is_settled)
    return entries.select(
        *ENTITY_DAY,
        when(is_charge, 1).alias("charges"),
        when(is_charge, -col("amount")).alias("charged"),
        when(is_refund, col("amount")).alias("refunded"),
    )


def purchase_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile plan sales per entity and day against the wallet ledger and finance lines.

    ``verdict`` is ``ok`` or the source that differs from the subscription log: ``wallet``,
    ``finance`` or ``both``. Mismatched rows are exported as ``disagreements``.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    bookings = facts.read_finance_lines(warehouse, days).filter(
        "plan_purchase_amount != 0"
    )
    sources = [
        read_paid_purchases(warehouse, days).selectExpr(
            *ENTITY_DAY, "1 AS purchases", "amount AS sold"
        ),
        _read_wallet_entries(warehouse, days),
        bookings.selectExpr(*ENTITY_DAY, "plan_purchase_amount AS booked"),
    ]
    amount_exprs = {
        **{name: name for name in ("sold", "charged", "refunded", "booked")},
        "wallet_gap": "charged - refunded - sold",
        "finance_gap": "booked - sold",
    }
    wallet_mismatch = col("wallet_gap") != 0
    finance_mismatch = col("finance_gap") != 0
    match_status = (
        when(wallet_mismatch & finance_mismatch, "both")
        .when(wallet_mismatch, "wallet")
        .when(finance_mismatch, "finance")
    )
    reconciliation = materialize(
        merge_by_key(sources, ENTITY_DAY, total)
        .withColumns(
            {
                name: facts.cast_money(F.expr(expr))
                for name, expr in amount_exprs.items()
            }
        )
        .withColumn("verdict", match_status.otherwise("ok"))
    )
    output = Output(spark, "purchase_reconciliation", out_dir)
    output.export(reconciliation.filter("verdict != 'ok'"), "disagreements")
    return reconciliation
