"""Sinks and end-to-end jobs: round trips, layout, reruns and catalog tables."""

from __future__ import annotations

import glob
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordgate.operators import audit, metrics, quality
from recordgate.plans import jobs
from recordgate.plans import life_policy as lp
from recordgate.sources import sinks
from recordgate.sources.readers import SchemaMismatch, read_table
from recordgate.sources.schemas import AUDIT_LOG, GOLD
from recordgate.sources.sinks import Target
from tests.conftest import tables

RUN_TIME = datetime(2025, 1, 1, 6, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def odd_extract(spark):
    return read_table(spark, tables("odd"), "policy_extract")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_spaces_empties_nulls_and_doubles(spark, scratch, odd_extract):
    gated = quality.apply_gate(odd_extract, lp.POLICY_RULES)
    gold = jobs.grade_and_enrich(odd_extract, lp.AS_OF_DATE)[1]
    run_audit = audit.gate_audit_log(gated, [lp.GENDER], RUN_TIME, "r", "record_key")
    jobs.export_csv(scratch, gold, metrics.status_summary(gated), metrics.reason_summary(gated), run_audit)
    back = jobs.read_gold_csv(spark, scratch)
    assert same_rows(back, gold.select(*GOLD.fieldNames()))
    assert back.where(F.col("dq_reason") == "").count() > 0
    audit_back = sinks.read_csv_back(spark, f"{scratch}/audit", AUDIT_LOG)
    assert same_rows(audit_back, run_audit)
    assert len(glob.glob(f"{scratch}/dq_status_summary/*.csv")) == 1
    assert len(glob.glob(f"{scratch}/dq_reason_summary/*.csv")) == 1


def test_csv_text_edge_values(spark, scratch):
    # Made-up values for the test: quotes, separators, newlines, padding, the NULL marker's neighbours.
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", ' "q",\nz '), ("d", "Ｆ"), ("e", "N"),
                                ("f", "\\N"), ("g", "\\\\N"), ("h", "a\\N"), ("i", "\\")],
                               "k string, v string")
    sinks.write_csv(df, f"{scratch}/t")
    assert same_rows(sinks.read_csv_back(spark, f"{scratch}/t", df.schema), df)


def test_clustered_files_hold_disjoint_ranges(spark, scratch, odd_extract):
    gold = jobs.grade_and_enrich(odd_extract, lp.AS_OF_DATE)[1]
    target = Target(path=f"{scratch}/gold")
    jobs.publish_gold(gold, target, files=6)
    ranges = []
    for path in sorted(glob.glob(f"{scratch}/gold/*.parquet")):
        t = pq.read_table(path, columns=["policy_type", "distribution_channel"]).to_pylist()
        keys = sorted(((r["policy_type"] is not None, r["policy_type"] or ""),
                       (r["distribution_channel"] is not None, r["distribution_channel"] or "")) for r in t)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2, "file ranges overlap"
    stored = target.read(spark)
    assert same_rows(stored, gold)
    sliced = stored.where((F.col("policy_type") == "Term Assurance") & (F.col("distribution_channel") == "IFA"))
    expected = gold.where((F.col("policy_type") == "Term Assurance") & (F.col("distribution_channel") == "IFA"))
    assert same_rows(sliced, expected)


def test_ingest_fails_on_missing_or_retyped_column(spark, scratch, odd_extract):
    with pytest.raises(SchemaMismatch):
        jobs.ingest_bronze(odd_extract.drop("age"), Target(path=f"{scratch}/b1"))
    with pytest.raises(SchemaMismatch):
        jobs.ingest_bronze(odd_extract.withColumn("age", F.col("age").cast("string")),
                           Target(path=f"{scratch}/b2"))


def test_run_replaces_bronze_and_gold_and_appends_audit_once(spark, scratch, odd_extract):
    targets = jobs.RunTargets.under(scratch)
    first = jobs.run_policy_quality(odd_extract, targets, lp.AS_OF_DATE, RUN_TIME, "run-1")
    gold_rows = first.rows["gold"]
    audit_rows = first.rows["audit"]
    assert gold_rows == first.status_counts["PASS"] + first.status_counts["DEGRADED"]
    assert targets.bronze.read(spark).count() == odd_extract.count()
    again = jobs.run_policy_quality(odd_extract, targets, lp.AS_OF_DATE, RUN_TIME, "run-1")
    assert targets.bronze.read(spark).count() == odd_extract.count()
    assert targets.gold.read(spark).count() == gold_rows
    assert again.rows["audit_appended"] == 0
    assert again.rows["audit"] == audit_rows
    exported = sinks.read_csv_back(spark, f"{targets.export_dir}/audit", AUDIT_LOG)
    assert same_rows(exported, first.run_audit)
    assert targets.audit.read(spark).count() == audit_rows
    jobs.run_policy_quality(odd_extract, targets, lp.AS_OF_DATE, RUN_TIME, "run-2")
    assert targets.audit.read(spark).count() == 2 * audit_rows
    assert "bronze" in first.describe() and "record_key" in first.describe()


def test_run_into_catalog_tables(spark, odd_extract):
    spark.sql("CREATE DATABASE IF NOT EXISTS policy_test")
    targets = jobs.RunTargets.tables("policy_test")
    report = jobs.run_policy_quality(odd_extract, targets, lp.AS_OF_DATE, RUN_TIME, "run-t")
    assert spark.table("policy_test.gold_policies").count() == report.rows["gold"]
    assert spark.table("policy_test.bronze_policies").count() == odd_extract.count()
    assert spark.table("policy_test.audit_corrections").count() == report.rows["audit"]


def test_csv_scan_with_declared_schema_blocks_bad_cells(spark, scratch):
    path = f"{scratch}/src.csv"
    with open(path, "w") as f:
        f.write("policy_id,age\nPOL-1,abc\nPOL-2,40\n")
    from recordgate.sources.readers import read_csv
    df = read_csv(spark, path, schema=spark.createDataFrame([], "policy_id string, age int").schema,
                  corrupt_column="_corrupt_record")
    rows = {r.policy_id: (r.age, r._corrupt_record) for r in df.collect()}
    assert rows["POL-1"][0] is None and rows["POL-1"][1] is not None
    assert rows["POL-2"] == (40, None)


def test_merge_into_current_is_idempotent_and_incremental(spark, scratch):
    from recordgate.operators import changes as ch
    extract = read_table(spark, tables("odd"), "policy_extract")
    feed = read_table(spark, tables("odd"), "policy_changes")
    current = Target(path=f"{scratch}/current")
    cut = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY change_seq)")).first()[0]
    jobs.merge_into_current(extract, feed.where(F.col("change_seq") <= cut), current)
    stepwise = jobs.merge_into_current(extract, feed.where(F.col("change_seq") > cut), current)
    full = ch.merge_feed(extract, feed)
    assert same_rows(stepwise, full)
    again = jobs.merge_into_current(extract, feed, current)
    assert same_rows(again, full)
    other = Target(path=f"{scratch}/later_half_first")
    jobs.merge_into_current(extract, feed.where(F.col("change_seq") > cut), other)
    assert same_rows(jobs.merge_into_current(extract, feed.where(F.col("change_seq") <= cut), other), full)


def test_snapshot_changes_turn_the_earlier_table_into_the_later(spark):
    from recordgate.operators import changes as ch
    extract = read_table(spark, tables("odd"), "policy_extract")
    earlier = ch.start_state(extract)
    later = ch.merge_feed(extract, read_table(spark, tables("odd"), "policy_changes")).drop("last_change_seq")
    found = ch.snapshot_changes(earlier, later)
    assert {r[0] for r in found.select("change_type").distinct().collect()} == {"insert", "update", "delete"}
    assert found.where("(change_type = 'update') <> (changed_columns IS NOT NULL)").count() == 0
    rebuilt = earlier.join(found, "policy_id", "left_anti").unionByName(
        found.where("change_type <> 'delete'").drop("change_type", "changed_columns"))
    assert same_rows(rebuilt, later)
    assert ch.snapshot_changes(later, later).count() == 0


def test_layers_with_a_lost_row_do_not_reconcile(spark, scratch, odd_extract):
    report = jobs.run_policy_quality(odd_extract, jobs.RunTargets.under(scratch, export=False), lp.AS_OF_DATE, RUN_TIME, "r")
    rows, corrected = odd_extract.count(), report.rows["audit"]
    assert jobs.reconcile_layers(report, rows, rows, corrected).first().consistent
    assert not jobs.reconcile_layers(report, rows, rows - 1, corrected).first().consistent


def test_prepared_source_feeds_the_batch_run_from_its_csv(spark, scratch):
    upstream = read_table(spark, tables("odd"), "upstream_extract")
    prepared = jobs.prepare_source(upstream, 42, scratch)
    csv = jobs.read_source_csv(spark, prepared.csv_path)
    expected = quality.apply_gate(prepared.records, lp.POLICY_RULES).groupBy("dq_status").count().collect()
    report = jobs.run_policy_quality(csv, jobs.RunTargets.under(f"{scratch}/run", export=False), lp.AS_OF_DATE, RUN_TIME, "c")
    assert report.status_counts == {r.dq_status: r["count"] for r in expected}


def test_csv_source_with_bad_cells_is_kept_in_bronze_and_blocked(spark, scratch):
    # A made-up two-row extract: the second row's age is not a number.
    header = ",".join(f.name for f in jobs.POLICY_EXTRACT.fields)
    good = "1,POL-1,c1,40,Female,Married,1,50000,Good,Smoker,Term Assurance,1000,10.5,IFA,2020-01-01,0,Active"
    bad = "2,POL-2,c2,abc,Male,Married,1,50000,Good,Smoker,Term Assurance,1000,10.5,IFA,2020-01-01,0,Active"
    path = f"{scratch}/extract.csv"
    with open(path, "w") as f:
        f.write("\n".join([header, good, bad]) + "\n")
    targets = jobs.RunTargets.under(f"{scratch}/run")
    report = jobs.run_policy_quality(jobs.read_source_csv(spark, path), targets, lp.AS_OF_DATE, RUN_TIME, "csv")
    bronze = targets.bronze.read(spark)
    assert bronze.count() == 2 and jobs.CORRUPT_COLUMN in bronze.columns
    assert report.status_counts == {"PASS": 1, "BLOCKED": 1}
    assert [r.record_key for r in report.gold.collect()] == [1]
    assert report.gold.columns == GOLD.fieldNames()
    extracts = jobs.read_extracts(spark, targets.export_dir)
    assert extracts["gold"].count() == 1
    assert {r.dq_status: r["count"] for r in extracts["dq_status_summary"].collect()} == {"PASS": 1, "BLOCKED": 1}
    assert jobs.REASON_UNPARSEABLE in {r.reason for r in extracts["dq_reason_summary"].collect()}
