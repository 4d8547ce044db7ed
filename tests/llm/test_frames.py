"""Tests for the DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame

from cohortlab.llm.frames import deduplicate_by_doc_id
from tests.checks import collect_sorted
from tests.llm.corpora import make_documents, with_conflicting_columns


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_does_not_shuffle_texts_when_ids_are_unique(spark):
    deduped_df = deduplicate_by_doc_id(
        make_documents(spark, [(1, "a"), (2, "a"), (None, "b"), (None, "b")])
    )
    assert "Exchange" not in get_physical_plan(deduped_df)
    assert collect_sorted(deduped_df) == [(1, "a"), (2, "a")]


def test_skewed_id_is_partially_deduplicated_before_shuffle(spark):
    rows = [(7, f"text {n:03}") for n in range(300, 0, -1)] + [(8, None), (None, "b")]
    deduped_df = deduplicate_by_doc_id(
        with_conflicting_columns(make_documents(spark, rows), "place count")
    )
    pre_shuffle_plan = get_physical_plan(deduped_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert collect_sorted(deduped_df) == [
        (7, "text 001", "extra", "extra"),
        (8, None, "extra", "extra"),
    ]
