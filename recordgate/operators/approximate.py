"""Approximate profiles for very large feeds: distinct counts, quantiles, frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Nominal entries of a sketch, as a power of two: counts below 16384 are exact, larger ones
# have a relative standard error under one percent.
SKETCH_BITS = 14


def distinct_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: exact row count and the distinct non-NULL ``value`` count, from one sketch per group.

    The prefix makes an empty string a value like any other; the sketch skips empty input.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), F.col(value)), SKETCH_BITS)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("records"),
                                 F.theta_sketch_estimate(sketch).alias("distinct_customers"))


def quantiles_per_group(df: DataFrame, group: str, value: str, fractions: Sequence[float],
                        names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group with values: count and approximate quantiles (values that occur in the group).

    ``percentile_approx`` keeps a bounded summary per group; rank error is at most
    ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx(F.col(value), list(fractions), accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("durations"), q.alias("_q"))
        .select(group, "durations", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def frequent_values(df: DataFrame, columns: Sequence[str], min_share: float = 0.0095) -> DataFrame:
    """Non-NULL values of ``columns`` held by at least ``min_share`` of all rows, with counts.

    Counts are exact: values are counted per (column, value) with map-side partial
    aggregation, which keeps the shuffle to one row per distinct value per task; the
    row total is a separate count (a metadata read on Parquet).
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)
    ])))
    n = df.count()
    counts = (stacked.where(F.col("value").isNotNull())
              .groupBy("_pos", "column_name", "value").agg(F.count(F.lit(1)).alias("approx_count")))
    return (
        counts.where(F.col("approx_count") >= F.lit(n * min_share))
        .orderBy("_pos", F.desc("approx_count"), "value")
        .select("column_name", "value", "approx_count")
    )
