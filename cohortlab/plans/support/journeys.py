"""Event sequence analysis of entities' support journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, timestamp_diff

from cohortlab.functions.dates import seconds_between, parse_timestamp
from cohortlab.functions.numeric import to_number
from cohortlab.operators.joins import semi_join, salted_join
from cohortlab.operators.ordering import rank_by_count
from cohortlab.operators.quantiles import describe
from cohortlab.operators.reshape import union_with_label, value_counts
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import BY_DAY_AND_TIME, BY_TIME, ENTITY_DAY
from cohortlab.plans.support.satisfaction import PLANS_CONTEXT
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import ScratchScope, materialize

GAP_PERCENTS = (5, 10, 15, 20, 25, 30, 40, 50, 70, 75, 80, 85, 90, 95, 99)
QUICK_RATING_S = 119

# Calls with a longer wrap-up time were left open, so their outcomes are unreliable.
MAX_WRAP_S = 600

_REASON = ["outcome", "sub_outcome"]


def select_bot_steps(app_events: DataFrame, context: str) -> DataFrame:
    """Select the bot start and rating events for the given context."""
    steps = facts.select_events(
        app_events, "bot_start", "bot_rating", props=["context", "csat"]
    )
    context_steps = steps.filter(col("context") == context)
    return context_steps.select("entity_id", *BY_DAY_AND_TIME, "kind", "csat")


def get_rated_sessions(steps: DataFrame) -> DataFrame:
    """Return bot starts where the entity's next event is a rating, with no limit on the gap."""
    return (
        facts.with_next_event(steps, ["kind", *BY_TIME, "csat"])
        .filter("kind = 'bot_start' AND next.kind = 'bot_rating'")
        .select(
            "entity_id",
            *BY_DAY_AND_TIME,
            col("next.event_id").alias("rating_event_id"),
            col("next.epoch_ms").alias("rated_ms"),
            seconds_between("epoch_ms", "next.epoch_ms").alias("gap_s"),
            col("next.csat").alias("csat"),
        )
    )


def _select_inbound_calls(
    app_events: DataFrame, max_wrap_s: float, *props: str
) -> DataFrame:
    calls = facts.select_events(
        app_events, "support_call", props=["direction", "wrap_s", *props]
    )
    return calls.filter(
        (col("direction") == "in") & (to_number("wrap_s") <= max_wrap_s)
    )


def _get_escalation_days(app_events: DataFrame, context: str) -> DataFrame:
    escalations = facts.select_events(app_events, "bot_escalation", props=["context"])
    return escalations.filter(col("context") == context).select(*ENTITY_DAY).distinct()


def _pair_sessions_with_calls(
    app_events: DataFrame, context: str, max_wrap_s: float
) -> DataFrame:
    talk_s = timestamp_diff(
        "second", parse_timestamp("start"), parse_timestamp("end")
    ).cast("double")
    inbound = _select_inbound_calls(app_events, max_wrap_s, "start", "end", *_REASON)
    inbound = materialize(
        inbound.select(*ENTITY_DAY, *BY_TIME, talk_s.alias("talk_s"), *_REASON)
    )
    calls = salted_join(
        inbound, _get_escalation_days(app_events, context), ENTITY_DAY, "event_id"
    )
    sessions = get_rated_sessions(select_bot_steps(app_events, context)).drop(
        "rating_event_id", "csat"
    )
    steps = union_with_label({"session": sessions, "call": calls}, "step").drop("day")
    return (
        facts.with_next_event(steps, ["step", *BY_TIME, "talk_s", *_REASON])
        .filter("step = 'session' AND next.step = 'call'")
        .select(
            col("event_id").alias("start_event_id"),
            "entity_id",
            col("next.event_id").alias("call_event_id"),
            col("gap_s").alias("to_rate_s"),
            seconds_between("rated_ms", "next.epoch_ms").alias("to_call_s"),
            *(col("next")[name].alias(name) for name in ("talk_s", *_REASON)),
        )
    )


def _describe_gaps(gaps: DataFrame, gap_col: str, quick_s: int) -> DataFrame:
    quick_count_col = f"under_{quick_s}"
    extra_aggs = [count_if(col(gap_col) < quick_s).alias(quick_count_col)]
    return describe(gaps, gap_col, GAP_PERCENTS, extra=extra_aggs).selectExpr(
        "count AS pairs",
        quick_count_col,
        *(f"{name} AS {name}_s" for name in ("mean", "stddev", "min")),
        *(f"p{percentile:02d}" for percentile in GAP_PERCENTS),
        "max AS max_s",
    )


def time_to_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    context: str = PLANS_CONTEXT,
    quick_s: int = QUICK_RATING_S,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarise the seconds from bot start to rating as a single row of exact quantiles."""
    app_events = Warehouse(spark, data_dir).table("app_events", DayRange(start, end))
    summary = _describe_gaps(
        get_rated_sessions(select_bot_steps(app_events, context)), "gap_s", quick_s
    )
    return Output(spark, "time_to_rating", out_dir).publish(summary)


def bot_rating_call_sequence(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    context: str = PLANS_CONTEXT,
    max_wrap_s: float = MAX_WRAP_S,
    quick_s: int = QUICK_RATING_S,
    out_dir: str | None = None,
) -> DataFrame:
    """Return rated bot sessions where the entity's next step was a support call.

    Sessions are ordered by start time, so ``to_call_s`` is negative if the call preceded the rating.
    Also writes the ``time_to_rate`` report, which summarises time to rating for these sessions.
    """
    app_events = Warehouse(spark, data_dir).table("app_events", DayRange(start, end))
    with ScratchScope() as scratch:
        sequences = scratch.keep(
            _pair_sessions_with_calls(app_events, context, max_wrap_s)
        )
        output = Output(spark, "bot_rating_call_sequence", out_dir)
        output.report(_describe_gaps(sequences, "to_rate_s", quick_s), "time_to_rate")
    return sequences


def escalation_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    context: str = PLANS_CONTEXT,
    max_wrap_s: float = MAX_WRAP_S,
    top: int = 11,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank the reasons for calls that entities made on a day they escalated from the bot.

    Writes the full ranking to ``report``, most frequent first, and ``top`` rows to ``top_reasons``.
    """
    app_events = Warehouse(spark, data_dir).table("app_events", DayRange(start, end))
    inbound = _select_inbound_calls(app_events, max_wrap_s, *_REASON)
    daily_counts = value_counts(inbound, [*ENTITY_DAY, *_REASON], "calls")
    escalated = semi_join(
        daily_counts, _get_escalation_days(app_events, context), ENTITY_DAY
    )
    reason_counts = escalated.groupBy(_REASON).agg(F.sum("calls").alias("calls"))
    ranked = rank_by_count(reason_counts, "calls", _REASON, "reason_rank")
    output = Output(spark, "escalation_reasons", out_dir)
    ranking = output.publish(ranked, ["reason_rank"])
    output.report(ranking.orderBy("reason_rank").limit(top), "top_reasons")
    return ranking
