"""Stored, mergeable summaries: holders per product, and values per delivery.

Questions are answered from the summaries alone, so the records behind them are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Nominal entries of a holder summary, as a power of two: exact up to 262144 holders, and a
# standard error of 0.2 percent of both products' holders together beyond.
HOLDER_BITS = 18

# Size of a value summary (rank error about 0.1 percent) and the points two of them are compared at.
VALUE_SUMMARY_SIZE = 4000
POINTS = 500


def holder_summaries(records: DataFrame, group: str = "policy_type", holder: str = "customer_id") -> DataFrame:
    """One summary of distinct non-NULL holders per non-NULL group.

    The prefix makes an empty identifier one like any other; the sketch skips empty input.
    """
    return records.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.theta_sketch_agg(F.concat(F.lit("="), F.col(holder)), HOLDER_BITS).alias("holders"))


def holder_overlap(summaries: DataFrame, group: str = "policy_type") -> DataFrame:
    """Estimated holders of either and of both groups, for every pair of groups.

    There are as many summaries as products, so the pairs are few however large the book is.
    """
    a, b = (summaries.select(F.col(group).alias(f"type_{s}"), F.col("holders").alias(s)) for s in "ab")
    count = F.theta_sketch_estimate
    return a.join(b, F.col("type_a") < F.col("type_b")).select(
        "type_a", "type_b", count("a").alias("holders_a"), count("b").alias("holders_b"),
        count(F.theta_union("a", "b", HOLDER_BITS)).alias("holders_either"), count(F.theta_intersection("a", "b")).alias("holders_both"))


def delivery_summaries(rows: DataFrame, day: Column, columns: Sequence[str]) -> DataFrame:
    """Per delivery day and column: records, missing values, and a summary of the others."""
    stacked = rows.select(day.alias("delivery_date"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])))
    return stacked.groupBy("delivery_date", "column_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.kll_sketch_agg_double("value", F.lit(VALUE_SUMMARY_SIZE)).alias("summary"))


def delivery_drift(summaries: DataFrame) -> DataFrame:
    """Distance of each delivery's values from those of all earlier deliveries together.

    The distance is the largest difference between the shares of values at or below any number. Both sides are
    taken at evenly spaced ranks, which adds at most 0.002 to the summaries' own error. It is NULL if a side has no values.
    """
    earlier = Window.partitionBy("column_name").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    values = F.col("records") - F.col("missing")
    both = summaries.select("*", values.alias("_new"), F.sum(values).over(earlier).alias("_old"),
                            F.kll_merge_agg_double("summary").over(earlier).alias("_earlier")).where("_new > 0 and _old > 0")
    ranks = F.array(*[F.lit((k + 0.5) / POINTS) for k in range(POINTS)])

    def points(summary: str, new: int) -> DataFrame:
        return both.select("delivery_date", "column_name", F.explode(F.kll_sketch_get_quantile_double(summary, ranks)).alias("value"),
                           F.lit(new).alias("new"), F.lit(1 - new).alias("old"))

    at = points("summary", 1).unionByName(points("_earlier", 0)).groupBy("delivery_date", "column_name", "value").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"))
    below = Window.partitionBy("delivery_date", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    distance = (at.select("delivery_date", "column_name", F.abs(F.sum("new").over(below) - F.sum("old").over(below)).alias("gap"))
                .groupBy("delivery_date", "column_name").agg((F.max("gap") / F.lit(POINTS)).alias("distance")))
    return summaries.drop("summary").join(distance, ["delivery_date", "column_name"], "left")
