"""Repeatable keyed draws.

A draw is a hash of ``(seed, salt, key)`` where ``key`` is a unique row key, so the
value of a row never depends on partitioning, row order or the other rows, and
different salts give independent draws. ``rand(seed)`` is not used because its
sequence depends on how rows are split into partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def keyed_hash(seed: int, salt: str, key: Column) -> Column:
    """64-bit hash of seed, salt and key (``xxhash64``)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), key)


def keyed_uniform(seed: int, salt: str, key: Column) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of the keyed hash."""
    return F.shiftrightunsigned(keyed_hash(seed, salt, key), 11).cast("double") / F.lit(_TWO_POW_53)


def keyed_hex(seed: int, salt: str, key: Column, width: int) -> Column:
    """``width`` upper-case hexadecimal digits drawn from the key; 16 digits per 64-bit hash."""
    if width < 1:
        raise ValueError("width must be positive")
    parts = [
        F.lpad(F.hex(keyed_hash(seed, f"{salt}#{i}", key)), 16, "0")
        for i in range((width + 15) // 16)
    ]
    return F.substring(F.concat(*parts), 1, width)


def weighted_choice(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """Pick ``values[i]`` when ``u`` falls in the i-th slice of the cumulative weights.

    Weights are normalised to sum to 1; the last value takes any rounding remainder,
    so the result is never NULL for a non-NULL ``u``.
    """
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    total = float(sum(weights))
    expr = None
    cumulative = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight / total
        expr = (F.when if expr is None else expr.when)(u < F.lit(cumulative), F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def keyed_pick(u: Column, values: Sequence) -> Column:
    """Pick one of ``values`` with equal chance from a uniform draw ``u``."""
    index = F.least(F.floor(u * F.lit(len(values))).cast("int"), F.lit(len(values) - 1))
    return F.get(F.array(*[F.lit(v) for v in values]), index)
