"""Streaming jobs: the final state equals the batch result, however arrivals are batched or stopped."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordgate.operators import changes as ch
from recordgate.operators import quality
from recordgate.plans import life_policy as lp
from recordgate.sources.readers import read_table, stream_table
from recordgate.streaming import bursts
from recordgate.streaming import changes as streams
from tests.conftest import tables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    """The odd tables with the change feed split, in arrival order, into four files."""
    folder = str(tmp_path_factory.mktemp("feed"))
    shutil.copy(os.path.join(tables("odd"), "policy_extract.parquet"), folder)
    t = pq.read_table(os.path.join(tables("odd"), "policy_changes.parquet"))
    t = t.take(pc.sort_indices(t, [("ingested_at", "ascending")]))
    step = (t.num_rows + 3) // 4
    parts = [t.slice(i * step, step) for i in range(4)]
    pq.write_table(parts[0], os.path.join(folder, "policy_changes.parquet"))
    for i, part in enumerate(parts[1:], start=1):
        pq.write_table(part, os.path.join(folder, f"policy_changes-{i:03d}.parquet"))
    return folder


def batch_current(spark, folder):
    merged = ch.merge_feed(read_table(spark, folder, "policy_extract"), read_all_changes(spark, folder))
    return streams.graded_current(merged)


def read_all_changes(spark, folder):
    from recordgate.sources.readers import conform_to_schema
    from recordgate.sources.schemas import POLICY_CHANGES
    raw = spark.read.option("pathGlobFilter", "policy_changes*.parquet").parquet(folder)
    return conform_to_schema(raw, POLICY_CHANGES)


def test_current_table_one_file_per_batch_matches_batch_merge(spark, feed_dir, scratch):
    start = ch.start_state(read_table(spark, feed_dir, "policy_extract"))
    stream = stream_table(spark, feed_dir, "policy_changes", max_files_per_trigger=1)
    streams.start_current_table(start, stream, scratch, with_rates=True).awaitTermination()
    logged = spark.read.parquet(f"{scratch}/changes")
    assert logged.select("batch").distinct().count() == 4  # one delivery file each
    assert logged.count() <= read_all_changes(spark, feed_dir).count()
    expected = batch_current(spark, feed_dir)
    assert same_rows(streams.read_current(spark, scratch), expected)
    rates = streams.current_lapse_rates(expected)
    assert same_rows(streams.read_rates(spark, scratch), rates)
    streams.fold_changes(spark, scratch)
    assert same_rows(streams.read_current(spark, scratch), expected)


def test_current_table_resumes_after_stop(spark, feed_dir, scratch, tmp_path):
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    shutil.copy(os.path.join(feed_dir, "policy_extract.parquet"), partial)
    shutil.copy(os.path.join(feed_dir, "policy_changes.parquet"), partial)
    shutil.copy(os.path.join(feed_dir, "policy_changes-001.parquet"), partial)
    start = ch.start_state(read_table(spark, partial, "policy_extract"))
    stream = stream_table(spark, partial, "policy_changes", max_files_per_trigger=1)
    streams.start_current_table(start, stream, scratch, with_rates=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/changes").select("batch").distinct().count() == 2
    streams.fold_changes(spark, scratch)
    for name in ("policy_changes-002.parquet", "policy_changes-003.parquet"):
        shutil.copy(os.path.join(feed_dir, name), partial)
    stream = stream_table(spark, partial, "policy_changes", max_files_per_trigger=1)
    streams.start_current_table(start, stream, scratch, with_rates=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/changes").select("batch").distinct().count() == 4
    expected = batch_current(spark, feed_dir)
    assert same_rows(streams.read_current(spark, scratch), expected)
    assert same_rows(streams.read_rates(spark, scratch), streams.current_lapse_rates(expected))


def test_replayed_batch_gives_the_same_table(spark, feed_dir, scratch):
    """A batch whose replacement already happened, replayed as after a crash, changes nothing."""
    start = ch.start_state(read_table(spark, feed_dir, "policy_extract"))
    stream = stream_table(spark, feed_dir, "policy_changes", max_files_per_trigger=1)
    streams.start_current_table(start, stream, scratch, with_rates=True).awaitTermination()
    before = streams.read_current(spark, scratch).collect()
    rates_before = streams.read_rates(spark, scratch).collect()
    replay = streams._log_batch(scratch, True)
    replay(read_all_changes(spark, feed_dir).limit(0), 3)
    replay(read_all_changes(spark, feed_dir), 4)  # every change delivered once more
    assert sorted(map(tuple, streams.read_current(spark, scratch).collect()), key=repr) == \
        sorted(map(tuple, before), key=repr)
    assert sorted(map(tuple, streams.read_rates(spark, scratch).collect()), key=repr) == \
        sorted(map(tuple, rates_before), key=repr)


@pytest.mark.parametrize("moved", [0, 1])
def test_restart_after_a_stop_while_a_batch_was_written(spark, feed_dir, scratch, moved):
    """The first batch left a folder without data, or some of its files, but wasn't finished."""
    start = ch.start_state(read_table(spark, feed_dir, "policy_extract"))
    for table in ("changes", "lapse_counts"):
        os.makedirs(f"{scratch}/{table}/batch=0/_temporary/0")
    if moved:
        part = ch.latest_changes(read_all_changes(spark, feed_dir)).coalesce(1)
        part.write.mode("overwrite").parquet(f"{scratch}/changes/batch=0")
        os.remove(f"{scratch}/changes/batch=0/_SUCCESS")
    stream = stream_table(spark, feed_dir, "policy_changes", max_files_per_trigger=1)
    streams.start_current_table(start, stream, scratch, with_rates=True).awaitTermination()
    expected = batch_current(spark, feed_dir)
    assert same_rows(streams.read_current(spark, scratch), expected)
    assert same_rows(streams.read_rates(spark, scratch), streams.current_lapse_rates(expected))


def test_status_counts_and_audit_resume_without_repeats(spark, feed_dir, tmp_path):
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    out = str(tmp_path / "out")
    audit_out = str(tmp_path / "audit")
    names = sorted((f for f in os.listdir(feed_dir) if f.startswith("policy_changes")), key=lambda f: (f != "policy_changes.parquet", f))
    for i, name in enumerate(names):
        shutil.copy(os.path.join(feed_dir, name), partial)
        if i % 2 == 1:
            streams.start_status_counts(stream_table(spark, partial, "policy_changes"), out).awaitTermination()
            streams.start_audit_log(stream_table(spark, partial, "policy_changes"), audit_out).awaitTermination()
    changes = read_all_changes(spark, feed_dir)
    distinct = changes.dropDuplicates(["change_seq"]).where(F.col("change_type") != "delete")
    counts = spark.read.parquet(f"{out}/status_counts")
    assert counts.agg(F.sum("changes")).first()[0] == distinct.count()
    graded = quality.apply_gate(distinct, lp.POLICY_RULES)
    expected = graded.groupBy(F.to_date("changed_at").alias("change_date"), "dq_status").agg(
        F.count(F.lit(1)).alias("changes"))
    assert same_rows(counts, expected)
    logged = spark.read.parquet(f"{audit_out}/audit")
    corrected = quality.standardise(distinct, [lp.GENDER]).where(lp.GENDER.corrected())
    assert logged.count() == corrected.count()
    assert logged.select("change_seq").distinct().count() == logged.count()


def test_bursts_and_late_changes_do_not_depend_on_batches_or_stops(spark, feed_dir, tmp_path):
    partial, out, whole = (str(tmp_path / name) for name in ("partial", "out", "whole"))
    os.makedirs(partial)
    os.makedirs(f"{out}/timely/batch=0/_temporary")  # left by a stop while the first batch was written
    for name in sorted(f for f in os.listdir(feed_dir) if f.startswith("policy_changes")):
        shutil.copy(os.path.join(feed_dir, name), partial)
    assert bursts.read_bursts(spark, out).isEmpty()
    stream = stream_table(spark, partial, "policy_changes", max_files_per_trigger=1)
    bursts.start_burst_log(stream, out).awaitTermination()
    shutil.copy(os.path.join(feed_dir, "policy_changes-001.parquet"), os.path.join(partial, "policy_changes-again.parquet"))
    bursts.start_burst_log(stream_table(spark, partial, "policy_changes"), out).awaitTermination()
    bursts.start_burst_log(stream_table(spark, feed_dir, "policy_changes"), whole).awaitTermination()
    found = bursts.read_bursts(spark, out, slice_rows=50)
    assert not found.isEmpty() and same_rows(found, bursts.read_bursts(spark, whole))
    late = bursts.read_late(spark, out)
    assert same_rows(late, bursts.read_late(spark, whole))
    kept = bursts._read(spark, f"{out}/timely")
    changes = read_all_changes(spark, feed_dir).where("policy_id is not null").select("change_seq").distinct()
    assert same_rows(changes, late.select("change_seq").union(kept.select("change_seq")).distinct())
    assert late.join(kept, "change_seq").isEmpty()


def test_status_counts_spread_their_state_over_all_partitions(spark, feed_dir, scratch):
    query = streams.start_status_counts(stream_table(spark, feed_dir, "policy_changes"), scratch)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    # One stage drops redeliveries, another one counts; each has a task per partition of its state.
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2
