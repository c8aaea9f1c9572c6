"""Running values in a per-key order, without gathering a key's rows in one task.

As in ``recordgate.operators.sequence``, each key's rows are cut into slices along the order, which bounds
a task's share of a very busy key. Values are gathered within every slice, then
combined with those of the key's other slices, of which there is one row each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a busy key that one task handles, about.
SLICE_ROWS = 1_000_000

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """``how`` (sum, max or min) of ``value`` over a key's rows up to each row, itself included.

    With ``after``, over the rows that follow it. NULLs don't count; without any value the result is NULL.
    """

    value: Column
    how: str
    after: bool = False

    def combine(self, here: Column, elsewhere: Column) -> Column:
        if self.how == "sum":
            return F.coalesce(here + elsewhere, here, elsewhere)
        return (F.greatest if self.how == "max" else F.least)(here, elsewhere)


def time_slice(rows: DataFrame, column: str, moment: str, slice_rows: int = SLICE_ROWS) -> Column:
    """Number of the slice that ``moment`` falls in, -1 for NULL.

    The time that ``column`` spans in ``rows`` is cut into equal slices, one per ``slice_rows`` rows. What
    comes earlier belongs to the first one.
    """
    micros = F.unix_micros(column)
    low, high, count = rows.agg(F.min(micros), F.max(micros), F.count(F.lit(1))).first()
    width = ((high or 0) - (low or 0)) // (count // slice_rows + 1) + 1
    number = F.floor((F.unix_micros(moment) - F.lit(low or 0)) / F.lit(width))
    return F.when(F.col(moment).isNull(), -1).otherwise(F.greatest(number, F.lit(0))).cast("long")


def with_running(df: DataFrame, key: str, order: Sequence[str], part: Column, values: Mapping[str, Running]) -> DataFrame:
    """``df`` with a column per running value.

    Rows are ordered by ``order`` within ``key``, NULLs first; ``part`` numbers the slices and never falls along that
    order. Rows that tie in it are taken in any order. Rows without a key see those of their slice only.
    """
    sliced = df.select("*", part.alias("_part"), *[r.value.alias(f"_of_{name}") for name, r in values.items()])

    def gathered(keys: Sequence[str], along: Sequence[str], source: str, name: str, with_itself: bool) -> Column:
        r = values[name]
        window = Window.partitionBy(*keys).orderBy(*[F.desc(c) if r.after else F.asc(c) for c in along])
        end = 0 if with_itself and not r.after else -1
        return _AGGREGATES[r.how](f"{source}{name}").over(window.rowsBetween(Window.unboundedPreceding, end))

    here = sliced.select("*", *[gathered([key, "_part"], order, "_of_", n, True).alias(f"_here_{n}") for n in values])
    slices = sliced.groupBy(key, "_part").agg(*[_AGGREGATES[r.how](f"_of_{n}").alias(f"_all_{n}") for n, r in values.items()])
    others = slices.select(key, "_part", *[gathered([key], ["_part"], "_all_", n, False).alias(f"_else_{n}") for n in values])
    return here.join(others, [key, "_part"], "left").select(
        *df.columns, *[r.combine(F.col(f"_here_{n}"), F.col(f"_else_{n}")).alias(n) for n, r in values.items()])
