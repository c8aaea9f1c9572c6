"""Scalar column expressions: lookups, strict date parsing, text cleaning, time zones.

Each helper returns a ``Column`` made only of Spark built-ins, so it stays inside
whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timezone
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

ColumnOrName = Column | str

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000

# Four-digit year, two-digit month and day, nothing else (ASCII digits only).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def exact_lookup(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping`` (exact, case- and space-sensitive); keep the rest."""
    c = _col(c)
    return F.coalesce(F.try_element_at(_literal_map(mapping), c), c)


def case_folded_lookup(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values whose lower-case form is a key of ``mapping``; keep the rest unchanged.

    Keys must be lower case. Nothing is trimmed, and non-ASCII letters are not folded
    to ASCII, so ``' f'`` or a full-width ``'Ｆ'`` stay as they are. NULL stays NULL.
    """
    c = _col(c)
    return F.coalesce(F.try_element_at(_literal_map(mapping), F.lower(c)), c)


def strict_iso_date(c: ColumnOrName) -> Column:
    """Parse text that is exactly a valid ``YYYY-MM-DD`` calendar date, else NULL.

    ``DD/MM/YYYY``, empty text, ``n/a`` and impossible dates such as 2019-02-30 give
    NULL instead of failing the query under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strip_token(c: ColumnOrName, token: str, edge_chars: str) -> Column:
    """Remove every occurrence of ``token``, then ``edge_chars`` at both ends."""
    return F.btrim(F.replace(_col(c), F.lit(token), F.lit("")), F.lit(edge_chars))


def utc_timestamp(c: ColumnOrName, data_type: DataType) -> Column:
    """Turn a wall-clock UTC timestamp column into an instant (``timestamp``).

    Parquet timestamps written without a time zone load as ``timestamp_ntz``. They are
    UTC wall-clock times, so the instant is taken from their distance to 1970-01-01
    00:00 in microseconds, which involves no time zone: the result does not depend on
    ``spark.sql.session.timeZone``, not even in the repeated hour when clocks go back.
    """
    c = _col(c)
    if isinstance(data_type, TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)
        return F.timestamp_micros(micros)
    return c.cast(TimestampType())


def utc_date(c: ColumnOrName) -> Column:
    """Calendar day, in UTC, of a ``timestamp`` column (from epoch days, independent of the session zone)."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def stored_at_or_before(name: str, data_type: DataType, moment) -> Column:
    """``name <= moment`` written against the column as stored, so Parquet can prune on it.

    ``moment`` is a time-zone-aware datetime. A zone-less stored column holds UTC
    wall-clock times and is compared with the moment's UTC wall-clock time.
    """
    if isinstance(data_type, TimestampNTZType):
        wall = moment.astimezone(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        return F.col(name) <= F.expr(f"TIMESTAMP_NTZ'{wall}'")
    return F.col(name) <= F.lit(moment).cast(TimestampType())
