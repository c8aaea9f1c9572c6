"""Bursts of changes: policies changed again and again within a short time, found as changes stream in.

Every micro-batch stores its changes in one of two tables: those that came in time, and those
that came too late to tell a burst while it lasts. A batch's folder is written once, under the
batch's number, so a stop loses and repeats nothing. There is no watermark: it would drop changes by the order in
which batches happen to arrive, while here only a change's own delay decides.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordgate.operators.running import SLICE_ROWS, Running, time_slice, with_running
from recordgate.operators.sequence import with_previous
from recordgate.streaming.changes import _complete, _logged

TOO_LATE = timedelta(hours=48)
GAP = timedelta(hours=24)
LEAST_CHANGES = 3

_COLUMNS = "change_seq bigint, policy_id string, changed_at timestamp, ingested_at timestamp"


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def start_burst_log(change_stream: DataFrame, folder: str, too_late: timedelta = TOO_LATE,
                    available_now: bool = True) -> StreamingQuery:
    """Store changes of known policies from the stream, those delivered more than ``too_late`` after they were made apart."""
    late = F.unix_micros("ingested_at") - F.unix_micros("changed_at") > _micros(too_late)
    rows = change_stream.where("policy_id is not null").select("change_seq", "policy_id", "changed_at", "ingested_at", late.alias("late"))

    def log(batch: DataFrame, batch_id: int) -> None:
        for table, wanted in (("timely", ~F.col("late")), ("late", F.col("late"))):
            target = f"{folder}/{table}/batch={batch_id}"
            if not _complete(batch.sparkSession, target):
                batch.where(wanted).drop("late").distinct().write.mode("overwrite").parquet(target)

    writer = rows.writeStream.foreachBatch(log).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read(spark: SparkSession, table: str) -> DataFrame:
    """Each change of a table once; none before the first batch."""
    batches = _logged(spark, table)
    return spark.read.schema(_COLUMNS).parquet(*batches).distinct() if batches else spark.createDataFrame([], _COLUMNS)


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    """The changes that came too late."""
    return _read(spark, f"{folder}/late")


def read_bursts(spark: SparkSession, folder: str, gap: timedelta = GAP, least_changes: int = LEAST_CHANGES,
                slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Runs of at least ``least_changes`` changes of a policy, each less than ``gap`` after the one before.

    Returns policy_id, started_at, ended_at and changes. A very busy policy is spread over several tasks.
    """
    rows = _read(spark, f"{folder}/timely").select("policy_id", "change_seq", "changed_at").distinct()
    part, order = time_slice(_read(spark, f"{folder}/timely"), "changed_at", "changed_at", slice_rows), ["changed_at", "change_seq"]
    known = with_previous(rows, "policy_id", order, ["changed_at"], part, key_has_nulls=False)
    apart = F.unix_micros("changed_at") - F.unix_micros("prev_changed_at") >= _micros(gap)
    begins = F.coalesce(apart, F.lit(True)).cast("int")
    runs = with_running(known, "policy_id", order, part, {"run": Running(begins, "sum")})
    return (
        runs.groupBy("policy_id", "run").agg(F.min("changed_at").alias("started_at"), F.max("changed_at").alias("ended_at"),
                                             F.count(F.lit(1)).alias("changes"))
        .where(F.col("changes") >= least_changes).drop("run")
    )
