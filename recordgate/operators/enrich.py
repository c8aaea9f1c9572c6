"""Gold enrichment: drop unusable rows, add policy duration and the lapse flag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordgate.functions.columns import strict_iso_date
from recordgate.operators.quality import BLOCKED

DAYS_PER_YEAR = 365.25


def filter_usable(df: DataFrame, status_col: str = "dq_status") -> DataFrame:
    """Drop BLOCKED rows. A NULL status is dropped too; any other status is kept."""
    return df.where(F.col(status_col) != BLOCKED)


def start_date(start_col: str = "policy_start_date") -> Column:
    """The start date: a date column as is, or text parsed strictly as ``YYYY-MM-DD``."""
    return strict_iso_date(start_col)


def duration_years(start: Column, as_of: date | None) -> Column:
    """Days from ``start`` to ``as_of`` (today when None) over 365.25, to 2 places.

    Negative when the start is later than the as-of date; NULL without a start.
    """
    as_of_col = F.lit(as_of) if as_of is not None else F.current_date()
    return F.round(F.date_diff(as_of_col, start) / F.lit(DAYS_PER_YEAR), 2)


def add_policy_duration(df: DataFrame, as_of: date | None, start_col: str = "policy_start_date",
                        out_col: str = "policy_duration_years") -> DataFrame:
    start = F.col(start_col)
    if dict(df.dtypes).get(start_col) == "string":
        start = start_date(start_col)
    return df.withColumn(out_col, duration_years(start, as_of))


def add_lapse_flag(df: DataFrame, status_col: str = "policy_status", lapsed_value: str = "Lapsed",
                   out_col: str = "is_lapsed") -> DataFrame:
    """TRUE for exactly ``lapsed_value``, FALSE for any other text, NULL for NULL."""
    return df.withColumn(out_col, F.col(status_col) == F.lit(lapsed_value))


def enrich(gated: DataFrame, as_of: date | None) -> DataFrame:
    """Gold: usable rows with ``policy_duration_years`` and ``is_lapsed`` appended."""
    return add_lapse_flag(add_policy_duration(filter_usable(gated), as_of))


def eligible(gold: DataFrame, statuses: Sequence[str] = ("Active", "Lapsed"),
             status_col: str = "policy_status") -> DataFrame:
    """Policies still exposed to lapsing (status matched exactly)."""
    return gold.where(F.col(status_col).isin(*statuses))
