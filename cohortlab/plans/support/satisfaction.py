"""Support contact counts and satisfaction (CSAT) ratings. Every job writes a ``report``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.labels import recode
from cohortlab.operators.reshape import pivot_measures
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse

# Map contact and rating event kinds to their support channel.
CONTACT_KINDS = {"bot_start": "bot", "call_request": "call"}
RATING_KINDS = {"bot_rating": "bot", "bot_escalation": "call"}

# CSAT survey answers. A blank answer is an empty string, which is distinct from null.
ANSWERS = {"satisfied": "satisfied", "not_satisfied": "not_satisfied", "blank": ""}

PLANS_CONTEXT = "plans"


def read_support_events(
    warehouse: Warehouse, days: DayRange, *channels: str
) -> DataFrame:
    """Read contact and rating events for the given channels, with an ``is_contact`` flag."""
    channel_by_kind = {
        k: c for k, c in (CONTACT_KINDS | RATING_KINDS).items() if c in channels
    }
    events = facts.read_events(
        warehouse, *channel_by_kind, days=days, props=["context", "service", "csat"]
    )
    return events.withColumns(
        {
            "channel": recode("kind", channel_by_kind),
            "is_contact": col("kind").isin(*CONTACT_KINDS),
            "service": lower("service"),
        }
    )


def summarise_satisfaction(
    events: DataFrame, group_cols: Sequence[str], matched: bool = False
) -> DataFrame:
    """Count contacts, ratings, distinct entities for each, and ratings by answer per group.

    Contact or rating counts are null if the group has no such events. With ``matched``, a rating
    counts only if its entity also has a contact in the same group and no grouping key is null.
    """
    is_contact = col("is_contact")
    is_rating = ~col("is_contact")
    answer_counts = (
        F.sum(when(is_rating, col("csat").eqNullSafe(answer).cast("int"))).alias(name)
        for name, answer in ANSWERS.items()
    )
    per_entity = events.groupBy(*group_cols, "entity_id").agg(
        F.sum(when(is_contact, 1)).alias("contacts"),
        F.sum(when(is_rating, 1)).alias("ratings"),
        *answer_counts,
    )
    if matched:
        is_matched = all_not_null("contacts", *group_cols)
        matched_counts = {
            name: when(is_matched, col(name)) for name in ("ratings", *ANSWERS)
        }
        per_entity = per_entity.withColumns(matched_counts)
    return per_entity.groupBy(*group_cols).agg(
        F.sum("contacts").alias("contacts"),
        F.sum(when(all_not_null("contacts"), 1)).alias("contacters"),
        F.sum("ratings").alias("ratings"),
        F.sum(when(all_not_null("ratings"), 1)).alias("raters"),
        *(F.sum(name).alias(name) for name in ANSWERS),
    )


def support_satisfaction_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    context: str = PLANS_CONTEXT,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare daily contacts and ratings for the bot in one ``context`` with those for all calls."""
    events = read_support_events(
        Warehouse(spark, data_dir), DayRange(start, end), "bot", "call"
    )
    filtered_events = events.filter(
        (col("channel") == "call") | (col("context") == context)
    )
    group_cols = ["channel", "day"]
    daily = summarise_satisfaction(filtered_events, group_cols).filter(
        all_not_null("contacts")
    )
    return Output(spark, "support_satisfaction_daily", out_dir).publish(
        daily, group_cols
    )


def satisfaction_by_city_service(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarise ratings from entities that started the bot, by city, service and context."""
    events = read_support_events(
        Warehouse(spark, data_dir), DayRange(start, end), "bot"
    )
    group_cols = ["city", "service", "context"]
    summary = (
        summarise_satisfaction(
            events.filter(~col("context").eqNullSafe("")), group_cols, matched=True
        )
        .filter(all_not_null("contacts"))
        .selectExpr(
            *group_cols,
            "contacters AS entities",
            "contacts AS starts",
            "ratings",
            *ANSWERS,
        )
    )
    return Output(spark, "satisfaction_by_city_service", out_dir).publish(
        summary, group_cols
    )


def support_channels_by_city(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare bot and phone support volume and satisfaction for each city that uses the bot."""
    events = read_support_events(
        Warehouse(spark, data_dir), DayRange(start, end), "bot", "call"
    )
    by_channel = summarise_satisfaction(
        events.filter(all_not_null("city")), ["city", "channel"]
    )
    measures = ["contacts", "ratings", "raters", *ANSWERS]
    by_city = pivot_measures(
        by_channel, ["city"], "channel", ["bot", "call"], measures
    ).selectExpr(
        "city",
        "contacts_bot AS bot_starts",
        *(f"{name}_bot AS bot_{name}" for name in ("ratings", *ANSWERS)),
        "contacts_call AS calls",
        *(f"{name}_call AS call_{name}" for name in ("ratings", "raters", *ANSWERS)),
    )
    output = Output(spark, "support_channels_by_city", out_dir)
    return output.publish(by_city.filter(all_not_null("bot_starts")), ["city"])
