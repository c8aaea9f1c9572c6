"""Streaming jobs over the change feed, each resumable from its checkpoint.

- ``start_current_table``: keeps the current policy table up to date and graded.
  Each micro-batch stores its deciding change per policy. A change replaces a
  row only when its change_seq is higher, so late rows never overwrite later
  changes, and redeliveries and repeated batches change nothing. Optionally the lapse
  rates per product are kept up to date from each batch's change in counts.
- ``start_status_counts``: grades each change and keeps status counts per day of
  change; redeliveries are dropped by change_seq and no row is too late. There is
  deliberately no watermark: a watermark would drop changes that arrive late, and
  nothing bounds how long after a change its redelivery may arrive. The dedupe
  state therefore holds one key per change; use the RocksDB state store (as
  ``recordgate.session.build_session`` does) so that it lives on disk.
- ``start_audit_log``: appends one audit row per gender correction to a Parquet
  table through the exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordgate.functions.columns import utc_date
from recordgate.operators import changes as ch
from recordgate.operators import enrich, metrics, quality
from recordgate.plans import life_policy as lp
from recordgate.plans.jobs import merge_into_current
from recordgate.sources.schemas import RECORD_COLUMNS
from recordgate.sources.sinks import Target

def graded_current(current: DataFrame) -> DataFrame:
    """The current table with the gate's columns appended."""
    return quality.apply_gate(current, lp.POLICY_RULES)


def current_lapse_rates(graded: DataFrame) -> DataFrame:
    """Unrounded lapse rate per product over usable, eligible current policies."""
    rows = enrich.eligible(enrich.filter_usable(graded), lp.LAPSE_ELIGIBLE_STATUSES)
    return metrics.lapse_rates(rows, ["policy_type"], round_to=None).select(
        "policy_type", "lapsed_count", "eligible_count", "lapse_rate")


def _complete(spark: SparkSession, folder: str) -> bool:
    return Target(path=f"{folder}/_SUCCESS").exists(spark)


def _logged(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """Folders of the batches stored whole, optionally those before a batch only.

    A batch that was stopped while it was written isn't among them, whatever it has left behind.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [status.getPath().getParent() for status in found]
    return [f.toString() for f in folders if before is None or int(f.getName().split("=")[1]) < before]


def _state(spark: SparkSession, folder: str, policies: DataFrame | None = None, before: int | None = None) -> DataFrame:
    """The current table with its logged changes applied, for all policies or those given.

    Deleted policies are rows marked ``deleted``. ``before`` leaves out that batch and later ones.
    """
    def chosen(rows: DataFrame) -> DataFrame:
        return rows if policies is None else rows.join(policies, "policy_id", "left_semi")

    state = chosen(spark.read.parquet(f"{folder}/current"))
    batches = _logged(spark, f"{folder}/changes", before)
    if not batches:
        return state
    logged = chosen(spark.read.parquet(*batches))
    return ch.apply_changes(state, ch.latest_changes(logged), state_seq="last_change_seq", keep_deleted=True)


def _lapse_counts(state: DataFrame, sign: int = 1) -> DataFrame:
    """Signed lapsed and eligible counts per product."""
    rates = current_lapse_rates(graded_current(ch.live_policies(state)))
    return rates.select("policy_type", (sign * F.col("lapsed_count")).alias("lapsed_count"),
                        (sign * F.col("eligible_count")).alias("eligible_count"))


def _log_batch(folder: str, with_rates: bool) -> Callable[[DataFrame, int], None]:
    def log(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{folder}/changes/batch={batch_id}"
        if _complete(spark, target):
            return
        latest = ch.latest_changes(batch)
        if with_rates:
            # Without this batch: one that is repeated after a stop then finds the same state.
            before = _state(spark, folder, latest.select("policy_id"), before=batch_id)
            after = ch.apply_changes(before, latest, state_seq="last_change_seq", keep_deleted=True)
            (_lapse_counts(after).unionByName(_lapse_counts(before, -1)).repartition(1)
             .write.mode("overwrite").parquet(f"{folder}/lapse_counts/batch={batch_id}"))
        latest.write.mode("overwrite").parquet(target)
    return log


def start_current_table(start: DataFrame, change_stream: DataFrame, folder: str,
                        available_now: bool = True, with_rates: bool = False) -> StreamingQuery:
    """Keep the current policy table in ``folder`` (and its lapse rates) up to date from the stream.

    The table is written once from ``start``. Each micro-batch then stores its deciding change per
    policy, so a batch costs what its changes cost; ``read_current`` applies them, and
    ``fold_changes`` merges them into the table now and then. Lapse rates are kept by
    each batch's change in counts per product, which reads the touched policies only.
    """
    spark = start.sparkSession
    if not _complete(spark, f"{folder}/current"):
        (start.select("policy_id", *RECORD_COLUMNS, F.lit(None).cast("long").alias("last_change_seq"),
                      F.lit(False).alias("deleted")).write.mode("overwrite").parquet(f"{folder}/current"))
    if with_rates and not _complete(spark, f"{folder}/lapse_counts/batch=-1"):
        (_lapse_counts(spark.read.parquet(f"{folder}/current")).repartition(1)
         .write.mode("overwrite").parquet(f"{folder}/lapse_counts/batch=-1"))
    writer = (
        change_stream.writeStream
        .foreachBatch(_log_batch(folder, with_rates))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fold_changes(spark: SparkSession, folder: str) -> None:
    """Merge the logged changes into the stored table, as the batch merge does.

    Run it while the stream is stopped. Logged changes stay; applying them again changes nothing.
    """
    batches = _logged(spark, f"{folder}/changes")
    if batches:
        current = Target(path=f"{folder}/current")
        merge_into_current(current.read(spark), spark.read.parquet(*batches), current)


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current policies, graded."""
    return graded_current(ch.live_policies(_state(spark, folder)))


def read_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Lapse rate per product of the current policies, from the stored counts."""
    counts = spark.read.parquet(*_logged(spark, f"{folder}/lapse_counts")).groupBy("policy_type").agg(
        F.sum("lapsed_count").alias("lapsed_count"), F.sum("eligible_count").alias("eligible_count"))
    return counts.where("eligible_count > 0").withColumn("lapse_rate", F.col("lapsed_count") / F.col("eligible_count"))


def start_status_counts(change_stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Status counts per day of change, rewritten as a small table after every batch."""
    # Copies of a change are identical, so filtering before the dedupe is the same as
    # after it and keeps deletes out of the dedupe state.
    graded = quality.apply_gate(
        change_stream.where(F.col("change_type") != ch.DELETE).dropDuplicates(["change_seq"]),
        lp.POLICY_RULES,
    )
    counts = graded.groupBy(utc_date("changed_at").alias("change_date"), "dq_status").agg(
        F.count(F.lit(1)).alias("changes"))
    table = f"{folder}/status_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A shuffle of the few counts: coalescing would put the state of all partitions into one task.
        batch.repartition(1).write.mode("overwrite").parquet(table)

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_audit_log(change_stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Append one audit row per gender correction of a non-delete change (exactly once)."""
    # Only corrected, non-delete changes reach the dedupe state (copies are identical).
    std = quality.standardise(change_stream.where(F.col("change_type") != ch.DELETE), [lp.GENDER])
    corrected = std.where(F.coalesce(lp.GENDER.corrected(), F.lit(False))).dropDuplicates(["change_seq"])
    rows = corrected.select(
        "change_seq", "policy_id",
        F.lit(lp.GENDER.source).alias("field_name"),
        F.col(lp.GENDER.source).alias("old_value"),
        F.col(lp.GENDER.target).alias("new_value"),
        F.lit(lp.GENDER.description).alias("rule_applied"),
        F.current_timestamp().alias("transformed_at"),
    )
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", f"{folder}/audit")
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
