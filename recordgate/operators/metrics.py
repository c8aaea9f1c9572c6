"""Segment metrics and quality summaries over graded or Gold frames.

All are grouped aggregations with map-side partial aggregation, so a segment that
holds a large share of the rows is mostly combined before the shuffle. Sorting
applies only to the small aggregated results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordgate.operators.enrich import eligible
from recordgate.operators.quality import BLOCKED, DEGRADED, PASS, REASON_SEPARATOR, RuleSet, apply_gate

LAPSED = "Lapsed"


def _rate(lapsed: Column, eligible_count: Column, round_to: int | None) -> Column:
    rate = lapsed / eligible_count
    return F.round(rate, round_to) if round_to is not None else rate


def _lapse_aggs(lapsed_value: str = LAPSED) -> list[Column]:
    return [
        F.count_if(F.col("policy_status") == F.lit(lapsed_value)).alias("lapsed_count"),
        F.count(F.lit(1)).alias("eligible_count"),
    ]


def lapse_rates(eligible_rows: DataFrame, by: Sequence[Column | str], round_to: int | None = 4,
                keep_null_segments: bool = True) -> DataFrame:
    """Lapsed count, eligible count and their ratio per group of ``by``.

    The input must already be restricted to eligible policies. ``round_to`` rounds
    half away from zero; None keeps the unrounded ratio. A proportion, not an annual
    rate.
    """
    rows = eligible_rows
    if not keep_null_segments:
        names = [c for c in by if isinstance(c, str)]
        for name in names:
            rows = rows.where(F.col(name).isNotNull())
    agg = rows.groupBy(*by).agg(*_lapse_aggs())
    return agg.withColumn("lapse_rate", _rate(F.col("lapsed_count"), F.col("eligible_count"), round_to))


def lapse_rate_by_segment(gold: DataFrame, segment_col: str, round_to: int | None = 4,
                          keep_null_segments: bool = True) -> DataFrame:
    """Lapse rate per value of one column among policies exposed to lapsing, highest first, then by segment value."""
    return (
        lapse_rates(eligible(gold), [segment_col], round_to, keep_null_segments)
        .select(segment_col, "lapsed_count", "eligible_count", "lapse_rate")
        .orderBy(F.desc("lapse_rate"), F.asc_nulls_first(segment_col))
    )


def lapse_rate_report(eligible_rows: DataFrame, dimensions: Sequence[str],
                      round_to: int | None = None) -> DataFrame:
    """Lapse rates for several segment columns in one scan, one block per dimension.

    Rows are grouped by grouping sets, one set per dimension; NULL segment values
    are omitted. Ordered by dimension (in the given order), then rate descending,
    then segment.
    """
    order = F.create_map(*[x for i, d in enumerate(dimensions) for x in (F.lit(d), F.lit(i))])
    grouped = (
        eligible_rows.groupingSets([[d] for d in dimensions], *dimensions)
        .agg(*_lapse_aggs(), *[F.grouping(d).alias(f"_g_{d}") for d in dimensions])
    )
    dimension = None
    segment = None
    for d in dimensions:
        is_d = F.col(f"_g_{d}") == 0
        dimension = F.when(is_d, F.lit(d)) if dimension is None else dimension.when(is_d, F.lit(d))
        segment = F.when(is_d, F.col(d).cast("string")) if segment is None else segment.when(
            is_d, F.col(d).cast("string"))
    return (
        grouped.select(dimension.alias("dimension"), segment.alias("segment"),
                       "lapsed_count", "eligible_count")
        .where(F.col("segment").isNotNull())
        .withColumn("lapse_rate", _rate(F.col("lapsed_count"), F.col("eligible_count"), round_to))
        .orderBy(F.try_element_at(order, F.col("dimension")), F.desc("lapse_rate"), "segment")
    )


def lapse_rate_cube(eligible_rows: DataFrame, first: str, second: str) -> DataFrame:
    """Rates for every (first, second) pair, each column alone and overall, in one result.

    ``by_<first>``/``by_<second>`` flags tell a grouped NULL segment from a rolled-up one.
    """
    return (
        eligible_rows.cube(first, second)
        .agg(*_lapse_aggs(), F.grouping(first).alias("_g1"), F.grouping(second).alias("_g2"))
        .select(
            first,
            second,
            (F.col("_g1") == 0).alias("by_first"),
            (F.col("_g2") == 0).alias("by_second"),
            "lapsed_count",
            "eligible_count",
            (F.col("lapsed_count") / F.col("eligible_count")).alias("lapse_rate"),
        )
    )


def status_summary(gated: DataFrame, status_col: str = "dq_status") -> DataFrame:
    """Rows per status that occurs, ordered by status name."""
    return gated.groupBy(status_col).count().orderBy(status_col)


def reason_summary(gated: DataFrame, reason_col: str = "dq_reason") -> DataFrame:
    """Rows carrying each single reason; a row with several reasons counts under each."""
    return (
        gated.where(F.col(reason_col) != "")
        .select(F.explode(F.split(F.col(reason_col), REASON_SEPARATOR, -1)).alias("reason"))
        .groupBy("reason")
        .count()
        .orderBy(F.desc("count"), "reason")
    )


def reason_combinations(gated: DataFrame, reason_col: str = "dq_reason") -> DataFrame:
    """Rows per complete reason text (the combination of fired rules)."""
    return (
        gated.where(F.col(reason_col) != "")
        .groupBy(F.col(reason_col).alias("reason_set"))
        .count()
        .orderBy(F.desc("count"), "reason_set")
    )


def combination_counts(gated: DataFrame, status_col: str = "dq_status",
                       reason_col: str = "dq_reason") -> DataFrame:
    """Rows per (status, full reason text): the few hundred combinations both summaries derive from."""
    return gated.groupBy(status_col, reason_col).agg(F.count(F.lit(1)).alias("count"))


def status_summary_from_combinations(combinations: DataFrame, status_col: str = "dq_status") -> DataFrame:
    return (combinations.groupBy(status_col).agg(F.sum("count").cast("long").alias("count"))
            .orderBy(status_col))


def reason_summary_from_combinations(combinations: DataFrame, reason_col: str = "dq_reason") -> DataFrame:
    return (
        combinations.where(F.col(reason_col) != "")
        .select(F.explode(F.split(F.col(reason_col), REASON_SEPARATOR, -1)).alias("reason"), "count")
        .groupBy("reason").agg(F.sum("count").cast("long").alias("count"))
        .orderBy(F.desc("count"), "reason")
    )


def status_shares(gated: DataFrame, status_col: str = "dq_status",
                  statuses: Sequence[str] = (PASS, DEGRADED, BLOCKED)) -> DataFrame:
    """Exactly one row per status: count, total and share (NULL share on empty input)."""
    totals = gated.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(status_col) == F.lit(s)).alias(f"_n{i}") for i, s in enumerate(statuses)],
    )
    per_status = F.array(*[
        F.struct(F.lit(s).alias("dq_status"), F.col(f"_n{i}").alias("count"))
        for i, s in enumerate(statuses)
    ])
    return totals.select("total", F.inline(per_status)).select(
        "dq_status", "count", "total",
        F.try_divide(F.col("count"), F.col("total")).cast("double").alias("share"),
    )


def status_by_segment(gated: DataFrame, segment_col: str, status_col: str = "dq_status") -> DataFrame:
    """Status counts per segment value (NULL its own group) and the blocked share."""
    status = F.col(status_col)
    return (
        gated.groupBy(segment_col)
        .agg(
            F.count_if(status == PASS).alias("pass_count"),
            F.count_if(status == DEGRADED).alias("degraded_count"),
            F.count_if(status == BLOCKED).alias("blocked_count"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("blocked_share", F.col("blocked_count") / F.col("total"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of each non-NULL value per column, values compared exactly.

    Ordered by the given column order, then count descending, then value.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)
    ])))
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("_pos", "column_name", "value")
        .count()
        .orderBy("_pos", F.desc("count"), "value")
        .drop("_pos")
    )


def histogram(df: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Exactly ``bins`` equal-width bins from the smallest to the largest value.

    A value x falls in bin floor((x - lo) / w) + 1, the maximum in the last bin;
    empty bins are kept; NULLs are ignored. When all values are equal there is one
    bin; with no values there are no rows. The bounds come from one global
    aggregate, read on the driver as two numbers.
    """
    spark = df.sparkSession
    values = df.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        return values.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lower"), F.lit(lo).alias("upper"), "count")
    width = (hi - lo) / bins
    binned = values.select(
        F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int").alias("bin")
    ).groupBy("bin").count()
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(binned), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


def compare_rules(records: DataFrame, current: RuleSet, proposed: RuleSet, group: str,
                  lapsed: str, eligible_statuses: Sequence[str]) -> DataFrame:
    """Per group: records whose status changes under the proposed rules, and blocked records and lapse rates under both.

    Both sets are applied in one pass. A rate is NULL without eligible records that aren't blocked.
    """
    both = apply_gate(apply_gate(records, current, "_reason", "_current"), proposed, "_reason", "_proposed")

    def blocked(status: str) -> Column:
        return F.count_if(F.col(status) == BLOCKED)

    def rate(status: str) -> Column:
        usable = F.col(status) != BLOCKED
        return F.try_divide(F.count_if(usable & (F.col("policy_status") == lapsed)),
                            F.count_if(usable & F.col("policy_status").isin(*eligible_statuses)))

    return both.groupBy(group).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("_current") != F.col("_proposed")).alias("regraded"),
        blocked("_current").alias("current_blocked"), blocked("_proposed").alias("proposed_blocked"),
        rate("_current").alias("current_lapse_rate"), rate("_proposed").alias("proposed_lapse_rate"))
