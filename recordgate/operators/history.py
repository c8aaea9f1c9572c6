"""Histories of policies: versions with their validity, records as of many moments, replacements.

A policy starts with its latest extract record, if it has one, and goes on with its changes in the order
of change_seq. Arrival order and redeliveries don't matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordgate.operators.changes import CHUNK_WIDTH, DELETE, start_state
from recordgate.operators.running import SLICE_ROWS, Running, time_slice, with_running
from recordgate.sources.schemas import RECORD_COLUMNS

START = "start"
REPLACED_WITHIN_DAYS = 90


def policy_events(extract: DataFrame, changes: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Each policy's first record and its changes: policy_id, change_seq, change_type, changed_at and ``columns``.

    First records have the change_type ``start`` and neither change_seq nor changed_at. Rows without policy_id are left out.
    """
    first = start_state(extract, columns=columns).select(
        "policy_id", F.lit(None).cast("long").alias("change_seq"), F.lit(START).alias("change_type"),
        F.lit(None).cast("timestamp").alias("changed_at"), *columns)
    feed = changes.where(F.col("policy_id").isNotNull()).select("policy_id", "change_seq", "change_type", "changed_at", *columns)
    return first.unionByName(feed.distinct())


def policy_versions(events: DataFrame, keep_next: Sequence[str] = (), slice_width: int = CHUNK_WIDTH) -> DataFrame:
    """A row per version of a policy, with the time from and to which it held.

    ``valid_to`` is the time of the policy's next change, deletes included, and NULL if none
    follows; deletes open no version. ``keep_next`` names event columns whose value at that next
    change is added as ``next_<name>``.
    """
    columns = [c for c in events.columns if c not in ("policy_id", "change_seq", "change_type", "changed_at")]
    part = F.coalesce(F.floor(F.col("change_seq") / F.lit(slice_width)), F.lit(-1)).cast("long")
    rows = with_running(events, "policy_id", ["change_seq"], part, {
        "version": Running(F.when(F.col("change_type") != DELETE, F.lit(1)), "sum"),
        "_next": Running(F.struct("change_seq", "changed_at", *keep_next), "min", after=True),
    })
    return rows.where(F.col("change_type") != DELETE).select(
        "policy_id", F.col("version").cast("int").alias("version"), "change_seq", F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"), *columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in keep_next])


def records_at(moments: DataFrame, at: str, extract: DataFrame, changes: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every row of ``moments`` with its policy's record as it stood at the time in column ``at``.

    Of the changes made by then, also those delivered later, the one with the highest change_seq holds. Adds
    ``in_book``, ``last_change_seq`` and the record columns; these are NULL and ``in_book`` is FALSE if
    the policy is unknown, deleted by then, or NULL. Only policies that ``moments`` names are followed through time.
    """
    named = moments.select("policy_id").distinct()
    events, state = policy_events(extract, changes).join(named, "policy_id", "left_semi"), F.struct("change_seq", "change_type", *RECORD_COLUMNS)
    asked = moments.select("policy_id", F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.struct("*").alias("_row"),
                           F.lit(None).cast(events.select(state.alias("s")).schema["s"].dataType).alias("_state"))
    known = asked.where(F.col("policy_id").isNotNull()).unionByName(
        events.select("policy_id", F.col("changed_at").alias("_at"), F.lit(0).alias("_asks"), state.alias("_state")),
        allowMissingColumns=True)
    part = time_slice(changes, "changed_at", "_at", slice_rows)
    found = with_running(known, "policy_id", ["_at", "_asks"], part, {"_held": Running(F.col("_state"), "max")})
    rows = found.where("_asks = 1").select("_row", "_held").unionByName(
        asked.where(F.col("policy_id").isNull()).select("_row", F.col("_state").alias("_held")))
    in_book = F.coalesce(F.col("_held.change_type") != DELETE, F.lit(False))
    return rows.select("_row.*", in_book.alias("in_book"), *[
        F.when(in_book, F.col(f"_held.{c}")).alias(name) for c, name in
        [("change_seq", "last_change_seq"), *zip(RECORD_COLUMNS, RECORD_COLUMNS)]])


def new_policies(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """First insert or update of every policy that the extract lacks, with its holder."""
    first = F.min(F.struct("change_seq", "changed_at", "customer_id")).alias("_first")
    return (
        changes.where(F.col("policy_id").isNotNull() & (F.col("change_type") != DELETE)).groupBy("policy_id").agg(first)
        .join(extract.select("policy_id").where("policy_id is not null").distinct(), "policy_id", "left_anti")
        .select("policy_id", "_first.*")
    )


def replaced_lapses(lapses: DataFrame, new: DataFrame, changes: DataFrame, within_days: int = REPLACED_WITHIN_DAYS,
                    slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Lapses followed by a new policy of the same holder within ``within_days``.

    ``lapses`` has policy_id, change_seq, changed_at, policy_type and customer_id, ``new`` is what ``new_policies`` gives,
    and ``changes`` the feed that both come from, which tells how finely time has to be cut. The
    new policies of a holder are counted up to each lapse and up to the end of its time, so no pairs are formed,
    however many policies a holder has.
    """
    def events(rows: DataFrame, moment, kind: int) -> DataFrame:
        of_lapse = kind > 0
        return rows.where("customer_id is not null").select(
            "customer_id", moment.alias("_at"), F.lit(kind).alias("_kind"), "change_seq", "policy_id", F.col("changed_at").alias("_made"),
            (F.col("policy_type") if of_lapse else F.lit(None).cast("string")).alias("policy_type"))

    end = F.timestamp_micros(F.unix_micros("changed_at") + F.lit(within_days * 86_400_000_000))
    # At one moment new policies come first: one made at the time of the lapse doesn't replace it.
    rows = events(new, F.col("changed_at"), 0).unionByName(events(lapses, F.col("changed_at"), 1)).unionByName(events(lapses, end, 2))
    is_new = F.col("_kind") == 0
    counted = with_running(rows, "customer_id", ["_at", "_kind"], time_slice(changes, "changed_at", "_at", slice_rows), {
        "_new": Running(F.when(is_new, F.lit(1)), "sum"),
        "_next": Running(F.when(is_new, F.struct("_at", "change_seq", "policy_id")), "min", after=True),
    })
    so_far = F.coalesce("_new", F.lit(0))
    return (
        counted.where(~is_new)
        .groupBy(F.col("change_seq").alias("lapse_seq"), "policy_id", "policy_type", "customer_id", F.col("_made").alias("lapsed_at"))
        .agg(F.max(F.when(F.col("_kind") == 1, F.col("_next"))).alias("_next"),
             F.sum(F.when(F.col("_kind") == 2, so_far).otherwise(-so_far)).alias("replacements"))
        .where("replacements > 0")
        .select("lapse_seq", "policy_id", "policy_type", "customer_id", "lapsed_at", F.col("_next.policy_id").alias("replacement_policy_id"),
                F.col("_next._at").alias("replaced_at"), "replacements")
    )
