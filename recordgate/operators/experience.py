"""Lapse experience: time at risk, lapses per policy year, and survival curves.

A policy is at risk while a usable version of it is Active and its start date has been reached. A lapse
is a change that ends such a version and opens a usable Lapsed one. Exposure is kept in whole
microseconds, so sums don't depend on the order of the rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordgate.operators import quality
from recordgate.operators.enrich import DAYS_PER_YEAR, start_date
from recordgate.operators.history import policy_events, policy_versions

DAY_MICROS = 86_400_000_000
YEAR_MICROS = int(DAYS_PER_YEAR * DAY_MICROS)


def _with_risk(records: DataFrame, rules: quality.RuleSet, active: str, lapsed: str) -> DataFrame:
    """What a record says about lapsing; narrow, so that little is shuffled."""
    usable = F.col("dq_status") != quality.BLOCKED
    return quality.apply_gate(records, rules).withColumns({
        "active": F.coalesce(usable & (F.col("policy_status") == active), F.lit(False)),
        "lapsed": F.coalesce(usable & (F.col("policy_status") == lapsed), F.lit(False)),
        "started": F.unix_date(start_date()).cast("long") * DAY_MICROS,
    })


def risk_versions(extract: DataFrame, changes: DataFrame, rules: quality.RuleSet, period: tuple[datetime, datetime],
                  active: str = "Active", lapsed: str = "Lapsed") -> DataFrame:
    """Versions at risk within ``period`` (its end excluded), times in microseconds.

    Columns: policy_id, policy_type, ``started``, and the exposed stretch ``since`` to ``until``, empty if
    ``since >= until``, and ``lapsed_at``, the time of the lapse that ended the version, or NULL.
    """
    columns = ["policy_type", "active", "lapsed", "started"]
    events = policy_events(*[_with_risk(df, rules, active, lapsed) for df in (extract, changes)], columns)
    first, end = (F.unix_micros(F.lit(moment).cast("timestamp")) for moment in period)
    stop = F.unix_micros("valid_to")
    lapse = F.col("next_lapsed") & (stop >= first) & (stop < end) & (stop >= F.col("started"))
    return (
        policy_versions(events, keep_next=["lapsed"]).where(F.col("active") & F.col("started").isNotNull())
        .select("policy_id", "policy_type", "started", F.greatest(F.unix_micros("valid_from"), first, F.col("started")).alias("since"),
                F.least(stop, end).alias("until"), F.when(lapse, stop).alias("lapsed_at"))
        .where("since < until or lapsed_at is not null")
    )


def experience_study(versions: DataFrame) -> DataFrame:
    """Lapses, exposed years and lapse rate per policy_type and policy year.

    ``versions`` is what ``risk_versions`` gives. A stretch is split where the policy year changes.
    """
    def year(moment: str) -> Column:
        return F.expr(f"({moment} - started) div {YEAR_MICROS}")

    none = F.expr("CAST(array() AS array<struct<policy_year: bigint, exposed: bigint, lapses: int>>)")
    exposed = F.transform(F.sequence(year("since"), year("(until - 1)")), lambda y: F.struct(
        y.alias("policy_year"),
        (F.least(F.col("until"), F.col("started") + (y + 1) * YEAR_MICROS)
         - F.greatest(F.col("since"), F.col("started") + y * YEAR_MICROS)).alias("exposed"), F.lit(0).alias("lapses")))
    lapse = F.array(F.struct(year("lapsed_at").alias("policy_year"), F.lit(0).cast("long").alias("exposed"), F.lit(1).alias("lapses")))
    parts = F.concat(F.when(F.col("since") < F.col("until"), exposed).otherwise(none),
                     F.when(F.col("lapsed_at").isNotNull(), lapse).otherwise(none))
    years = F.sum(F.col("exposed").cast("decimal(20,0)")).cast("double") / F.lit(float(YEAR_MICROS))
    return (
        versions.select("policy_type", F.inline(parts)).groupBy("policy_type", F.col("policy_year").cast("int").alias("policy_year"))
        .agg(F.sum("lapses").alias("lapses"), years.alias("exposure_years"))
        .withColumn("lapse_rate", F.when(F.col("exposure_years") > 0, F.col("lapses") / F.col("exposure_years")))
    )


def survival_curve(versions: DataFrame) -> DataFrame:
    """Share of policies not lapsed after each number of days since their start, per policy_type.

    A policy counts once a day, however many versions it has. Its days are first made distinct,
    which leaves at most a few hundred stretches per policy and start date, and then joined into
    stretches that don't overlap. The running product goes over one row per type and day.
    """
    def day(moment: str) -> Column:
        return F.expr(f"({moment} - started) div {DAY_MICROS}")

    none = F.expr("CAST(array() AS array<struct<first: bigint, last: bigint, lapse: int>>)")
    exposed = F.array(F.struct(day("since").alias("first"), day("(until - 1)").alias("last"), F.lit(0).alias("lapse")))
    lapse = F.array(F.struct(day("lapsed_at").alias("first"), day("lapsed_at").alias("last"), F.lit(1).alias("lapse")))
    stretches = versions.select("policy_id", "policy_type", F.inline(F.concat(
        F.when(F.col("since") < F.col("until"), exposed).otherwise(none),
        F.when(F.col("lapsed_at").isNotNull(), lapse).otherwise(none)))).distinct()
    before = Window.partitionBy("policy_id", "policy_type").orderBy("first", "last", "lapse").rowsBetween(Window.unboundedPreceding, -1)
    joined = stretches.withColumn("first_new", F.greatest("first", F.max("last").over(before) + 1)).withColumn(
        "adds", (F.col("first_new") <= F.col("last")).cast("int"))
    moves = F.array(*[F.struct(day.alias("day"), policies.alias("policies"), lapses.alias("lapses")) for day, policies, lapses in (
        (F.col("first_new"), F.col("adds"), F.lit(0)), (F.col("last") + 1, -F.col("adds"), F.lit(0)), (F.col("first"), F.lit(0), F.col("lapse")))])
    per_day = joined.select("policy_type", F.inline(moves)).groupBy("policy_type", "day").agg(
        F.sum("policies").alias("policies"), F.sum("lapses").alias("lapses"))
    so_far = Window.partitionBy("policy_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_day.withColumn("at_risk", F.sum("policies").over(so_far)).where("lapses > 0")
        .select("policy_type", F.col("day").cast("int").alias("duration_days"), "at_risk", "lapses",
                F.product(1 - F.col("lapses") / F.col("at_risk")).over(so_far).alias("survival"))
    )
