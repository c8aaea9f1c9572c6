"""Profiling of a record feed: repeated keys, copies, concentration, NULLs, bad dates.

"Latest per key" and "copies" are grouped aggregations (``max`` over a struct led by
the ordering column, ``count`` per group of columns), never windows, so a key that
holds a large share of the rows is combined map-side instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recordgate.functions.columns import strict_iso_date


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` per non-NULL ``key``; all columns unchanged."""
    others = [c for c in df.columns if c not in (key, order_col)]
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(order_col, *others)).alias("_row"))
    )
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def repeated_keys(df: DataFrame, key: str, version_cols: Sequence[str], order_col: str) -> DataFrame:
    """Keys held by two or more rows: rows, distinct versions, smallest and largest ``order_col``.

    Versions are distinct combinations of ``version_cols`` (NULL equal to NULL). Two
    aggregations: per (key, version) and then per key, so no key's rows are gathered.
    """
    per_version = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, *[c for c in version_cols if c != key])
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first"), F.max(order_col).alias("_last"))
    )
    return (
        per_version.groupBy(key)
        .agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("versions"),
             F.min("_first").alias(f"first_{order_col}"), F.max("_last").alias(f"last_{order_col}"))
        .where(F.col("records") >= 2)
    )


def collapse_copies(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """One row per group of identical ``columns`` (NULL equal to NULL): smallest ``order_col``,
    the columns, and ``copies``."""
    return (
        df.groupBy(*columns)
        .agg(F.min(order_col).alias(order_col), F.count(F.lit(1)).alias("copies"))
        .select(order_col, *columns, "copies")
    )


def holder_concentration(df: DataFrame, holder: str, item: str, amount: str) -> DataFrame:
    """Per non-NULL holder: rows, distinct non-NULL items and the 64-bit sum of amounts.

    The distinct count is planned as a two-level aggregation on (holder, item), so a
    holder with a large share of rows is spread over many tasks.
    """
    return (
        df.where(F.col(holder).isNotNull())
        .groupBy(holder)
        .agg(F.count(F.lit(1)).alias("records"),
             F.count_distinct(item).alias("policies"),
             F.sum(F.col(amount).cast("long")).alias("total_sum_assured"))
    )


def top_holders(df: DataFrame, holder: str, amount: str, k: int) -> DataFrame:
    """The ``k`` holders with the largest total amount (ties by holder), with rank and rows.

    Per-partition top-k, then a merge of at most ``k`` rows per partition.
    """
    totals = (
        df.where(F.col(holder).isNotNull())
        .groupBy(holder)
        .agg(F.sum(F.col(amount).cast("long")).alias("total_sum_assured"),
             F.count(F.lit(1)).alias("records"))
        .where(F.col("total_sum_assured").isNotNull())
    )
    top = totals.orderBy(F.desc("total_sum_assured"), F.asc(holder)).limit(k)
    return top.select(
        F.row_number().over(_rank_window("total_sum_assured", holder)).cast("int").alias("rank"),
        holder, "total_sum_assured", "records",
    )


def _rank_window(value: str, tie: str):
    from pyspark.sql import Window
    return Window.orderBy(F.desc(value), F.asc(tie))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, NULLs, empty strings (text columns only) and distinct non-NULL values.

    Each column is grouped by itself, so a task holds the different values of one column only,
    and a columnar source is read once in all.
    """
    def profile(position: int, name: str, is_text: bool) -> DataFrame:
        values = df.groupBy(F.col(name).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))

        def rows_where(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0).cast("long"))

        return values.agg(
            rows_where(F.col("_value").isNull()).alias("nulls"),
            (rows_where(F.col("_value") == "") if is_text else F.lit(None).cast("long")).alias("empties"),
            F.count("_value").alias("distinct_values"),
        ).select(F.lit(name).alias("column_name"), F.lit(position).alias("position"), "nulls", "empties", "distinct_values")

    return reduce(DataFrame.unionByName, [
        profile(i, f.name, isinstance(f.dataType, StringType)) for i, f in enumerate(df.schema.fields, start=1)])


def unparseable_dates(df: DataFrame, date_col: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose date text is present but not exactly a valid ``YYYY-MM-DD`` date."""
    return df.where(F.col(date_col).isNotNull() & strict_iso_date(date_col).isNull()).select(*keep, date_col)

