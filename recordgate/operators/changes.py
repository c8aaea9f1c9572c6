"""Change-feed operators: redelivery, current state, state as of a moment, transitions.

A change row carries ``change_seq`` (its order), ``change_type`` (insert, update or
delete) and the record as it stands after the change. Rows sharing a change_seq
are redeliveries of one change. For each policy the change with the highest
change_seq decides, whatever its arrival time, so applying the feed is
order-independent and idempotent.

"Latest per policy" is a grouped ``max`` over a struct led by change_seq:
redeliveries collapse on their own (equal structs), and a policy changed very
often is combined map-side instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordgate.operators.sequence import with_previous
from recordgate.sources.schemas import RECORD_COLUMNS, RECORD_FIELDS

DELETE = "delete"


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per change_seq with the earliest arrival's values and ``deliveries``."""
    others = [c for c in changes.columns if c not in ("change_seq", "ingested_at")]
    first = changes.groupBy("change_seq").agg(
        F.min(F.struct("ingested_at", *others)).alias("_first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return first.select(
        *[F.col(c) if c == "change_seq" else F.col(f"_first.{c}").alias(c) for c in changes.columns],
        "deliveries",
    )


def start_state(extract: DataFrame, order_col: str = "record_key",
                columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Latest extract record per non-NULL policy_id: policy_id and ``columns``."""
    latest = (
        extract.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.max(F.struct(order_col, *columns)).alias("_row"))
    )
    return latest.select("policy_id", *[F.col(f"_row.{c}").alias(c) for c in columns])


def live_policies(state: DataFrame) -> DataFrame:
    """The policies of a state table that keeps deleted ones as rows."""
    return state.where(~F.col("deleted")).drop("deleted")


def latest_changes(changes: DataFrame, until: Column | None = None) -> DataFrame:
    """The deciding change per non-NULL policy: highest change_seq (optionally up to a moment).

    Redeliveries are dropped here: copies of a change are equal structs and collapse in
    the map-side part of the aggregation, before anything is applied.
    """
    rows = changes.where(F.col("policy_id").isNotNull())
    if until is not None:
        rows = rows.where(until)
    latest = rows.groupBy("policy_id").agg(
        F.max(F.struct("change_seq", "change_type", *RECORD_COLUMNS)).alias("_c"))
    return latest.select(
        "policy_id",
        F.col("_c.change_seq").alias("change_seq"),
        F.col("_c.change_type").alias("change_type"),
        *[F.col(f"_c.{c}").alias(c) for c in RECORD_COLUMNS],
    )


def apply_changes(state: DataFrame, latest: DataFrame, state_seq: str | None = None,
                  keep_deleted: bool = False) -> DataFrame:
    """Upsert deciding changes into a state table; deletes remove the policy.

    ``state`` has policy_id and the record columns (and ``state_seq``, the change_seq
    already applied, if it came from an earlier merge). A change replaces the state
    only when its change_seq is higher, so re-applying a feed changes nothing.
    Both sides are keyed by policy_id after their aggregations, so the full outer
    join reuses that partitioning. Returns policy_id, record columns, last_change_seq;
    with ``keep_deleted`` a deleted policy stays as a row with ``deleted`` TRUE and
    NULL record columns (a tombstone), and ``state`` may carry such rows too.
    """
    seq = F.col(state_seq) if state_seq else F.lit(None).cast("long")
    was_deleted = F.col("deleted") if "deleted" in state.columns else F.lit(False)
    s = state.select("policy_id", *RECORD_COLUMNS, seq.alias("_state_seq"), F.lit(True).alias("_in_state"),
                     was_deleted.alias("_state_deleted"))
    c = latest.select("policy_id", F.col("change_seq").alias("_seq"), F.col("change_type").alias("_type"),
                      *[F.col(x).alias(f"_c_{x}") for x in RECORD_COLUMNS])
    joined = s.join(c, "policy_id", "full_outer")
    takes_change = F.col("_seq").isNotNull() & (
        F.col("_state_seq").isNull() | (F.col("_seq") > F.col("_state_seq")))
    deleted = F.when(takes_change, F.col("_type") == DELETE).otherwise(F.coalesce(F.col("_state_deleted"),
                                                                                   F.lit(False)))
    in_table = F.when(takes_change, F.lit(True)).otherwise(F.col("_in_state").isNotNull())
    rows = joined.where(in_table if keep_deleted else in_table & ~deleted)
    columns = [
        "policy_id",
        *[F.when(takes_change & (F.col("_type") == DELETE), F.lit(None).cast(dtype))
          .when(takes_change, F.col(f"_c_{x}")).otherwise(F.col(x)).alias(x)
          for x, dtype in RECORD_FIELDS],
        F.when(takes_change, F.col("_seq")).otherwise(F.col("_state_seq")).alias("last_change_seq"),
    ]
    if keep_deleted:
        columns.append(deleted.alias("deleted"))
    return rows.select(*columns)


def merge_feed(extract: DataFrame, changes: DataFrame, until: datetime | None = None) -> DataFrame:
    """Current policy table from the extract and the change feed (up to ``until`` if given)."""
    cond = F.col("changed_at") <= F.lit(until).cast("timestamp") if until is not None else None
    return apply_changes(start_state(extract), latest_changes(changes, cond))


# Width of a slice of change_seq handled by one task when ordering a policy's changes.
CHUNK_WIDTH = 1_000_000


def status_transitions(extract: DataFrame, changes: DataFrame, chunk_width: int = CHUNK_WIDTH,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Per non-delete change: the policy's status just before it and its own status.

    The policy starts from its latest extract record's status, or no state. Changes
    apply in change_seq order; after a delete there is no state (from_status NULL).
    Redeliveries count once: copies are collapsed before ordering (and a copy that
    still followed its first delivery would be dropped, as it repeats the same values).
    Returns policy_id, change_seq, changed_at, policy_type, from_status, to_status, and the change's ``keep`` columns.

    The previous event of each change is found with ``with_previous``, which spreads
    a very frequently changed policy over several tasks.
    """
    start = start_state(extract, columns=["policy_status"]).select(
        "policy_id", F.lit(0).alias("_phase"), F.lit(None).cast("long").alias("change_seq"),
        F.lit("start").alias("change_type"), F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("string").alias("policy_type"), "policy_status",
        *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in keep])
    # Copies of a change are identical in these columns: collapsing them first (partial
    # aggregation, map-side) keeps a change delivered very many times out of one task.
    feed = changes.where(F.col("policy_id").isNotNull()).select(
        "policy_id", F.lit(1).alias("_phase"), "change_seq", "change_type", "changed_at",
        "policy_type", "policy_status", *keep).distinct()
    chunk = F.when(F.col("_phase") == 0, F.lit(-1)).otherwise(
        F.floor(F.col("change_seq") / F.lit(chunk_width))).cast("long")
    events = with_previous(start.unionByName(feed), "policy_id", ["_phase", "change_seq"],
                           ["change_seq", "change_type", "policy_status"], chunk, key_has_nulls=False)
    prev_type = F.col("prev_change_type")
    from_status = F.when(prev_type.isNull() | (prev_type == DELETE), F.lit(None).cast("string")) \
        .otherwise(F.col("prev_policy_status"))
    repeat = F.coalesce(F.col("prev_change_seq") == F.col("change_seq"), F.lit(False))
    return events.where(
        (F.col("_phase") == 1) & (F.col("change_type") != DELETE) & ~repeat
    ).select("policy_id", "change_seq", "changed_at", "policy_type",
             from_status.alias("from_status"), F.col("policy_status").alias("to_status"), *keep)


def snapshot_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What turns one full delivery of the policy table into a later one.

    Both have one row per policy_id, with the record columns. Returns a row per policy that differs:
    policy_id, change_type (insert, update or delete), ``changed_columns`` (on updates the
    columns that differ, joined by commas, else NULL) and the later record (NULL on deletes).
    NULL equals NULL, and text is compared exactly.
    """
    old = earlier.select("policy_id", F.struct(*RECORD_COLUMNS).alias("_old"))
    new = later.select("policy_id", F.struct(*RECORD_COLUMNS).alias("_new"))
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    differing = F.concat_ws(",", *[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c))
                                   for c in RECORD_COLUMNS])
    kind = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), DELETE).otherwise("update")
    return (
        old.join(new, "policy_id", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select("policy_id", kind.alias("change_type"), F.when(both, differing).alias("changed_columns"),
                *[F.col(f"_new.{c}").alias(c) for c in RECORD_COLUMNS])
    )


def transition_counts(transitions: DataFrame) -> DataFrame:
    """Changes per (from_status, to_status) pair where the status actually changed."""
    return (
        transitions.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def lapse_events(transitions: DataFrame, lapsed: str = "Lapsed") -> DataFrame:
    """Transitions into ``lapsed`` from any other status (or none)."""
    return transitions.where((F.col("to_status") == lapsed)
                             & (F.col("from_status").isNull() | (F.col("from_status") != lapsed)))


def lapse_events_by_month(transitions: DataFrame, month: Column, lapsed: str = "Lapsed") -> DataFrame:
    """Lapses per month and product."""
    return (
        lapse_events(transitions, lapsed)
        .groupBy(month.alias("month"), "policy_type")
        .agg(F.count(F.lit(1)).alias("lapses"))
    )


def lateness_report(changes: DataFrame, day: Column, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of change: changes, changes later than the threshold, largest lateness (s).

    Redeliveries count once, at their earliest arrival.
    """
    first = changes.groupBy("change_seq").agg(
        F.min("changed_at").alias("changed_at"), F.min("ingested_at").alias("ingested_at"))
    micros = F.unix_micros("ingested_at") - F.unix_micros("changed_at")
    return (
        first.select(day.alias("change_date"), micros.alias("_late_us"))
        .groupBy("change_date")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("_late_us") > F.lit(late_after_seconds * 1_000_000)).alias("late_changes"),
            F.floor(F.max("_late_us") / F.lit(1_000_000.0)).cast("long").alias("max_lateness_seconds"),
        )
    )


def most_changed(changes: DataFrame, k: int) -> DataFrame:
    """The ``k`` policies with most distinct changes (ties by policy_id), with first and last time."""
    per_policy = (
        changes.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.count_distinct("change_seq").alias("changes"),
             F.min("changed_at").alias("first_changed_at"),
             F.max("changed_at").alias("last_changed_at"))
    )
    top = per_policy.orderBy(F.desc("changes"), "policy_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), "policy_id")).cast("int")
    return top.select(rank.alias("rank"), "policy_id", "changes", "first_changed_at", "last_changed_at")
