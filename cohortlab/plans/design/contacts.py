"""Clean external phone lists and match their numbers to entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, trim

from cohortlab.operators.joins import salted_join
from cohortlab.plans import cohorts
from cohortlab.sources.delimited import read_delimited, write_delimited
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse

SHEET_SCHEMA = "list_name string, contact string"


def read_uploaded_sheets(warehouse: Warehouse) -> DataFrame:
    """Read the raw, manually entered phone lists uploaded to the warehouse."""
    sheets = warehouse.table("cohort_lists").filter(col("kind") == "sheet")
    return sheets.select("list_name", "contact")


def deduplicate_contacts(sheets: DataFrame) -> DataFrame:
    """Trim and deduplicate non-empty contacts, counting the ``sheets`` each appears in."""
    trimmed = sheets.withColumn("contact", trim("contact")).filter(col("contact") != "")
    return trimmed.distinct().groupBy("contact").agg(count("*").alias("sheets"))


def match_contacts(warehouse: Warehouse, contacts: DataFrame) -> DataFrame:
    """Join contacts to entities, with salting because a placeholder number may match many."""
    return salted_join(
        cohorts.read_contacts(warehouse), contacts, ["contact"], spread_by="entity_id"
    )


def resolve_contact_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | Sequence[str] | None = None,
    sep: str = "\t",
    out_dir: str | None = None,
) -> DataFrame:
    """Resolve the numbers in delimited phone lists to entities.

    ``files`` must have a header and match ``SHEET_SCHEMA``. If omitted, the sheets uploaded to the
    warehouse are exported as ``sheets`` and read back. The deduplicated list is saved as
    ``contacts``, which ``design_contact_sheet_experiment`` can reuse.
    """
    warehouse = Warehouse(spark, data_dir)
    output = Output(spark, "resolve_contact_sheets", out_dir)
    if files is None:
        files = output.path("sheets")
        write_delimited(read_uploaded_sheets(warehouse), files, sep)
    sheets = read_delimited(spark, files, SHEET_SCHEMA, sep, free_text=True)
    contacts = output.save(deduplicate_contacts(sheets), "contacts")
    return match_contacts(warehouse, contacts).select("contact", "entity_id", "sheets")
