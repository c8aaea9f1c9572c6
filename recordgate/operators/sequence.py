"""Previous row in a per-key order, without gathering a key's rows in one task.

A window ``partitionBy(key).orderBy(...)`` sorts all rows of a key in one task, so a
key that holds a third of the rows would set the pace of the whole job. Here each
key's rows are cut into chunks by a column that never decreases along the order
(for a change feed, ``change_seq // width``). ``lag`` is taken within each
(key, chunk), which bounds a task's share of a hot key by the chunk width. The
first row of a chunk is then patched from the last row of the key's nearest
non-empty chunk before it: those last rows form a table with one row per
(key, chunk), found by a grouped ``max`` (combined map-side) and ordered per key.
Everything is a pure function of the rows, so a recomputed partition after a lost
executor gets the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                  chunk: Column, prefix: str = "prev_", key_has_nulls: bool = True) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the same key.

    Rows are ordered by ``order`` within ``key`` (NULL keys form one group, as in a
    window); ``chunk`` must not decrease along that order. The first row of a key
    gets NULLs. Ties in the order between different rows are broken arbitrarily, as
    in a window. When the key is never NULL, pass ``key_has_nulls=False``: the patch
    join then uses plain equality and reuses the window's partitioning instead of
    shuffling the rows again.
    """
    chunked = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = chunked.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in carry],
    )
    last_rows = chunked.groupBy(key, "_chunk").agg(
        F.max(F.struct(*order, *[F.col(c).alias(f"_v_{c}") for c in carry])).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_chunk")
    boundary = last_rows.select(
        key, "_chunk",
        *[F.lag(F.col(f"_last._v_{c}")).over(per_key).alias(f"_b_{c}") for c in carry],
    )
    key_match = local[key].eqNullSafe(boundary[key]) if key_has_nulls else local[key] == boundary[key]
    joined = local.join(boundary, [key_match, local["_chunk"] == boundary["_chunk"]], "left")
    first = F.col("_rn") == 1
    return joined.select(
        *[local[c] for c in df.columns],
        *[F.when(first, F.col(f"_b_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}") for c in carry],
    )
