"""Audit trail: change rows for corrected values, stamping, search and audit summaries.

A correction is a ``Correction(original, corrected, rule)`` triple of column names
and rule text. ``audit_changes`` emits one row per record and correction whose two
values differ, for all corrections in a single scan (no union of one scan per
correction). Values are compared in their own types, then written as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordgate.operators.quality import Standardiser
from recordgate.sources.schemas import AUDIT_LOG


@dataclass(frozen=True)
class Correction:
    original: str
    corrected: str
    rule: str


def corrections_of(standardisers: Sequence[Standardiser]) -> list[Correction]:
    return [Correction(s.source, s.target, s.description) for s in standardisers]


def audit_changes(df: DataFrame, corrections: Sequence[Correction], keep: Sequence[str],
                  null_safe: bool = False) -> DataFrame:
    """One row per record and correction whose values differ: ``keep`` columns, field_name,
    old_value, new_value, rule_applied.

    By default a change to or from NULL is not a change (plain inequality); with
    ``null_safe`` it is. Duplicate rows are kept. No corrections give an empty log.
    """
    if not corrections:
        empty = df.select(*keep).where(F.lit(False))
        return empty.select(*keep, *[F.lit(None).cast("string").alias(c)
                                     for c in ("field_name", "old_value", "new_value", "rule_applied")])
    entries = []
    for c in corrections:
        old, new = F.col(c.original), F.col(c.corrected)
        changed = ~old.eqNullSafe(new) if null_safe else (old != new)
        entries.append(F.struct(
            F.coalesce(changed, F.lit(False)).alias("changed"),
            F.lit(c.original).alias("field_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
            F.lit(c.rule).alias("rule_applied"),
        ))
    return (
        df.select(*keep, F.inline(F.array(*entries)))
        .where(F.col("changed"))
        .drop("changed")
    )


def run_prefix(run_id: str) -> str:
    """First two groups of every identifier of a run, hashed from the run id."""
    h = hashlib.sha256(run_id.encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-"


def of_run(audit: DataFrame, run_id: str) -> DataFrame:
    """The rows that a run logged. The filter reaches the Parquet scan and skips other runs' files."""
    return audit.where(F.col("transformation_id").startswith(run_prefix(run_id)))


def deterministic_id(run_id: str, key: Column, field: Column) -> Column:
    """UUID-shaped identifier hashed from run id, row key and field name.

    The first 48 bits come from the run id alone, the other 80 from all three, so a
    rerun of the same run reproduces its identifiers and a new run gets new ones.
    """
    h = F.sha2(F.concat_ws("\u0001", F.lit(run_id), key.cast("string"), field), 256)
    return F.concat(F.lit(run_prefix(run_id)), F.concat_ws(
        "-", F.substring(h, 1, 4), F.substring(h, 5, 4), F.substring(h, 9, 12)))


def stamp(changes: DataFrame, run_time: datetime, run_id: str | None = None,
          key_col: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Give each change row its identifier and the run's single log time.

    With ``run_id`` and a unique ``key_col`` the identifier is repeatable; otherwise
    it is a random UUID. Returns the audit schema's columns in order, then ``extra``.
    """
    if run_id is not None and key_col is not None:
        tid = deterministic_id(run_id, F.col(key_col), F.col("field_name"))
    else:
        tid = F.expr("uuid()")
    return changes.select(
        tid.alias("transformation_id"),
        "policy_id", "field_name", "old_value", "new_value", "rule_applied",
        F.lit(run_time).cast("timestamp").alias("transformed_at"),
        *extra,
    )


def gate_audit_log(gated: DataFrame, standardisers: Sequence[Standardiser], run_time: datetime,
                   run_id: str | None = None, key_col: str | None = None,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Audit rows for every value the gate's standardisers changed, BLOCKED rows included.

    ``extra`` columns of the graded frame are carried after the audit columns.
    """
    keep = list(dict.fromkeys(["policy_id", *([key_col] if key_col else []), *extra]))
    changes = audit_changes(gated, corrections_of(standardisers), keep)
    return stamp(changes, run_time, run_id, key_col, extra)


def search(audit: DataFrame, pattern: str, literal: bool = False, key_col: str = "policy_id") -> DataFrame:
    """Rows whose key contains a match of ``pattern``, ignoring case (Java regex).

    NULL keys never match; an empty pattern returns every row. With ``literal`` the
    pattern is matched as plain text.
    """
    if pattern == "":
        return audit
    body = "\\Q" + pattern.replace("\\E", "\\E\\\\E\\Q") + "\\E" if literal else pattern
    return audit.where(F.col(key_col).rlike("(?iu)" + body))


def count_rows(audit: DataFrame, name: str = "corrections") -> DataFrame:
    return audit.agg(F.count(F.lit(1)).alias(name))


CORRECTION_KEY = ["policy_id", "field_name", "old_value", "new_value", "rule_applied"]


def rerun_duplicates(audit: DataFrame) -> DataFrame:
    """Corrections logged two or more times (NULL equal to NULL), with first and last time."""
    return (
        audit.groupBy(*CORRECTION_KEY)
        .agg(F.count(F.lit(1)).alias("times_logged"),
             F.min("transformed_at").alias("first_logged_at"),
             F.max("transformed_at").alias("last_logged_at"))
        .where(F.col("times_logged") >= 2)
    )


def daily_counts(audit: DataFrame, day: Column) -> DataFrame:
    """Corrections and distinct non-NULL policies per day and field."""
    return (
        audit.groupBy(day.alias("log_date"), "field_name")
        .agg(F.count(F.lit(1)).alias("corrections"), F.count_distinct("policy_id").alias("policies"))
    )


def latest_per_key(audit: DataFrame, keys: Sequence[str] = ("policy_id", "field_name")) -> DataFrame:
    """The latest row per key (ties: greatest transformation_id); rows with a NULL key left out.

    A grouped ``max`` over a struct ordered by (time, id) instead of a window, so a
    key with very many rows is combined map-side rather than sorted in one task.
    """
    others = [c for c in AUDIT_LOG.fieldNames() if c not in keys]
    order_first = ["transformed_at", "transformation_id"] + [c for c in others
                                                              if c not in ("transformed_at", "transformation_id")]
    rows = audit
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*order_first)).alias("_latest"))
    return latest.select(*[
        (F.col(c) if c in keys else F.col(f"_latest.{c}")).alias(c) for c in AUDIT_LOG.fieldNames()
    ])


def change_summary(audit: DataFrame) -> DataFrame:
    """How often each (field, old, new) correction was logged, and for how many policies."""
    return (
        audit.groupBy("field_name", "old_value", "new_value")
        .agg(F.count(F.lit(1)).alias("corrections"), F.count_distinct("policy_id").alias("policies"))
        .orderBy(F.desc("corrections"), F.asc_nulls_first("field_name"),
                 F.asc_nulls_first("old_value"), F.asc_nulls_first("new_value"))
    )
