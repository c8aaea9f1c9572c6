"""End-to-end jobs over the policy feed.

``run_policy_quality`` is the batch run: snapshot the extract as Bronze, grade the
stored Bronze (not a second read of the source), publish Gold laid out by product
and channel, append this run's corrections to the audit table, write both quality
summaries, export CSV extracts and report rows per layer. Every write goes to a
``Target`` (folder or catalog table), chosen by configuration.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from recordgate.operators import audit, enrich, metrics, prepare, quality
from recordgate.plans import life_policy as lp
from recordgate.sources import sinks
from recordgate.sources.readers import conform_to_schema
from recordgate.sources.schemas import CONFORMED_RECORD, GOLD, POLICY_EXTRACT
from recordgate.sources.sinks import Target

GOLD_CLUSTER_COLUMNS = ("policy_type", "distribution_channel")

log = logging.getLogger("recordgate.jobs")


@dataclass(frozen=True)
class RunTargets:
    """Where the batch run writes each layer."""

    bronze: Target
    gold: Target
    audit: Target
    status_summary: Target
    reason_summary: Target
    export_dir: str | None = None

    @staticmethod
    def under(folder: str, fmt: str = "parquet", export: bool = True) -> "RunTargets":
        """All layers as folders under ``folder``."""
        return RunTargets(
            bronze=Target(path=f"{folder}/bronze", fmt=fmt),
            gold=Target(path=f"{folder}/gold", fmt=fmt),
            audit=Target(path=f"{folder}/audit", fmt=fmt),
            status_summary=Target(path=f"{folder}/dq_status_summary", fmt=fmt),
            reason_summary=Target(path=f"{folder}/dq_reason_summary", fmt=fmt),
            export_dir=f"{folder}/extracts" if export else None,
        )

    @staticmethod
    def tables(database: str, fmt: str = "parquet", export_dir: str | None = None) -> "RunTargets":
        """All layers as catalog tables in ``database``."""
        return RunTargets(
            bronze=Target(table=f"{database}.bronze_policies", fmt=fmt),
            gold=Target(table=f"{database}.gold_policies", fmt=fmt),
            audit=Target(table=f"{database}.audit_corrections", fmt=fmt),
            status_summary=Target(table=f"{database}.dq_status_summary", fmt=fmt),
            reason_summary=Target(table=f"{database}.dq_reason_summary", fmt=fmt),
            export_dir=export_dir,
        )


@dataclass
class RunReport:
    """Rows written per layer, the Bronze schema, and the stored Gold."""

    rows: dict[str, int] = field(default_factory=dict)
    bronze_schema: StructType | None = None
    gold: DataFrame | None = None
    run_audit: DataFrame | None = None
    status_counts: dict[str, int] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)

    def describe(self) -> str:
        lines = [sinks.write_row_counts(self.rows)]
        if self.bronze_schema is not None:
            lines.append("bronze schema: " + self.bronze_schema.simpleString())
        return "\n".join(lines)


# Column holding the raw line of a CSV row that did not parse under the declared schema.
CORRUPT_COLUMN = "_corrupt_record"
REASON_UNPARSEABLE = "source row does not parse under the declared schema"


def read_source_csv(spark: SparkSession, path: str) -> DataFrame:
    """The policy extract as headed CSV under its declared schema, keeping unparseable lines.

    A cell that does not parse becomes NULL and its raw line is kept in
    ``_corrupt_record``; the batch run blocks such rows instead of letting them pass.
    """
    from recordgate.sources.readers import read_csv
    return read_csv(spark, path, schema=POLICY_EXTRACT, corrupt_column=CORRUPT_COLUMN, generated_key="record_key")


def _bronze_schema(source: DataFrame) -> StructType:
    if CORRUPT_COLUMN in source.columns:
        return StructType(POLICY_EXTRACT.fields + [source.schema[CORRUPT_COLUMN]])
    return POLICY_EXTRACT


def ingest_bronze(source: DataFrame, bronze: Target) -> tuple[int, DataFrame]:
    """Check the declared schema, replace the Bronze snapshot, return (rows, stored Bronze).

    Nothing is cleaned, cast or deduplicated; a CSV source's corrupt-record column is kept.
    """
    schema = _bronze_schema(source)
    checked = conform_to_schema(source, schema)
    rows = sinks.overwrite(checked, bronze)
    stored = conform_to_schema(bronze.read(source.sparkSession), schema)
    log.info("bronze: %d rows written; schema %s", rows, stored.schema.simpleString())
    return rows, stored


def run_rules(bronze: DataFrame) -> quality.RuleSet:
    """The preset rules, plus a blocking rule on unparseable rows when Bronze came from CSV."""
    if CORRUPT_COLUMN not in bronze.columns:
        return lp.POLICY_RULES
    unparseable = quality.Rule(REASON_UNPARSEABLE, quality.BLOCKED,
                               lambda: F.col(CORRUPT_COLUMN).isNotNull())
    return quality.RuleSet(rules=(*lp.POLICY_RULES.rules, unparseable),
                           standardisers=lp.POLICY_RULES.standardisers)


def grade_and_enrich(bronze: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    gated = quality.apply_gate(bronze, run_rules(bronze))
    gold = enrich.enrich(gated, as_of)
    if CORRUPT_COLUMN in gold.columns:
        gold = gold.drop(CORRUPT_COLUMN)
    return gated, gold


def publish_gold(gold: DataFrame, target: Target, files: int | None = None) -> int:
    """Replace Gold with files range-laid by policy_type, then distribution_channel."""
    return sinks.clustered_overwrite(gold, target, GOLD_CLUSTER_COLUMNS, files, tie_breaker="record_key")


def append_run_audit(gated: DataFrame, target: Target, run_time: datetime, run_id: str) -> DataFrame:
    """Append this run's corrections, skipping identifiers the table already holds."""
    run_rows = audit.gate_audit_log(gated, [lp.GENDER], run_time, run_id=run_id, key_col="record_key")
    same_run = F.col("transformation_id").startswith(audit.run_prefix(run_id))
    return sinks.append_new(run_rows, target, key="transformation_id", among=same_run)


def export_csv(folder: str, gold: DataFrame, status_summary: DataFrame, reason_summary: DataFrame,
               run_audit: DataFrame) -> dict[str, str]:
    """Gold, both summaries (one file each) and this run's audit rows as headed CSV; returns the folders."""
    return {
        "gold_csv": sinks.write_csv(gold, f"{folder}/gold"),
        "status_summary_csv": sinks.write_csv(status_summary, f"{folder}/dq_status_summary", single_file=True),
        "reason_summary_csv": sinks.write_csv(reason_summary, f"{folder}/dq_reason_summary", single_file=True),
        "audit_csv": sinks.write_csv(run_audit, f"{folder}/audit"),
    }


def read_gold_csv(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_csv_back(spark, f"{folder}/gold", GOLD)


STATUS_SUMMARY_SCHEMA = StructType([StructField("dq_status", StringType()), StructField("count", LongType())])
REASON_SUMMARY_SCHEMA = StructType([StructField("reason", StringType()), StructField("count", LongType())])


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four CSV extracts of a run, reloaded with declared types (start date as text,
    audit time as a timestamp, empty reasons as empty strings)."""
    from recordgate.sources.schemas import AUDIT_LOG
    return {
        "gold": read_gold_csv(spark, folder),
        "dq_status_summary": sinks.read_csv_back(spark, f"{folder}/dq_status_summary", STATUS_SUMMARY_SCHEMA),
        "dq_reason_summary": sinks.read_csv_back(spark, f"{folder}/dq_reason_summary", REASON_SUMMARY_SCHEMA),
        "audit": sinks.read_csv_back(spark, f"{folder}/audit", AUDIT_LOG),
    }


def run_policy_quality(source: DataFrame, targets: RunTargets, as_of: date = lp.AS_OF_DATE,
                       run_time: datetime | None = None, run_id: str | None = None,
                       gold_files: int | None = None) -> RunReport:
    """The full batch run; returns the report with the stored Gold.

    A retry under the same ``run_id`` appends nothing to the audit table and exports the same audit rows.
    """
    spark = source.sparkSession
    run_time = run_time or datetime.now().astimezone()
    run_id = run_id or f"run-{run_time.isoformat()}"
    report = RunReport()

    report.rows["bronze"], bronze = ingest_bronze(source, targets.bronze)
    report.bronze_schema = bronze.schema
    gated, gold = grade_and_enrich(bronze, as_of)

    report.rows["gold"] = publish_gold(gold, targets.gold, gold_files)
    report.rows["audit_appended"] = append_run_audit(gated, targets.audit, run_time, run_id).count()
    report.run_audit = audit.of_run(targets.audit.read(spark), run_id)
    report.rows["audit"] = report.run_audit.count()

    # Both summaries come from one scan: counts per (status, reason combination), a
    # table of at most a few hundred rows, kept in memory for the two small writes.
    combinations = metrics.combination_counts(gated).persist()
    report.rows["dq_status_summary"] = sinks.overwrite(
        metrics.status_summary_from_combinations(combinations), targets.status_summary)
    report.rows["dq_reason_summary"] = sinks.overwrite(
        metrics.reason_summary_from_combinations(combinations), targets.reason_summary)
    combinations.unpersist()
    status_summary = targets.status_summary.read(spark)
    report.status_counts = {r["dq_status"]: int(r["count"]) for r in status_summary.collect()}

    report.gold = targets.gold.read(spark)
    log.info("run %s\n%s", run_id, report.describe())
    if targets.export_dir:
        reason_summary = targets.reason_summary.read(spark).orderBy(F.desc("count"), "reason")
        report.exports = export_csv(targets.export_dir, report.gold, status_summary.orderBy("dq_status"),
                                    reason_summary, report.run_audit)
    return report


def layer_counts(report: RunReport, source_rows: int) -> dict[str, int]:
    """Source, Bronze, status, Gold and audit counts of a run, and whether they agree."""
    statuses = report.status_counts
    pass_n = statuses.get(quality.PASS, 0)
    degraded_n = statuses.get(quality.DEGRADED, 0)
    blocked_n = statuses.get(quality.BLOCKED, 0)
    return {
        "source_rows": source_rows,
        "pass_count": pass_n,
        "degraded_count": degraded_n,
        "blocked_count": blocked_n,
        "gold_rows": report.rows["gold"],
        "audit_rows": report.rows["audit"],
    }


def reconcile_layers(report: RunReport, source_rows: int, bronze_rows: int, corrected_records: int) -> DataFrame:
    """One row comparing the layers of a run with its source."""
    c = layer_counts(report, source_rows)
    consistent = (
        bronze_rows == c["source_rows"]
        and c["pass_count"] + c["degraded_count"] + c["blocked_count"] == c["source_rows"]
        and c["gold_rows"] == c["pass_count"] + c["degraded_count"]
        and c["audit_rows"] == corrected_records
    )
    row = (c["source_rows"], bronze_rows, c["pass_count"], c["degraded_count"], c["blocked_count"],
           c["gold_rows"], c["audit_rows"], consistent)
    return report.gold.sparkSession.createDataFrame(
        [row],
        "source_rows bigint, bronze_rows bigint, pass_count bigint, degraded_count bigint, "
        "blocked_count bigint, gold_rows bigint, audit_rows bigint, consistent boolean",
    )


def quarantine_job(spark: SparkSession, source: DataFrame, target: Target | None = None) -> DataFrame:
    """Replace the quarantine table with this run's BLOCKED records; return it read back."""
    from recordgate.session import new_run_dir
    target = target or Target(path=new_run_dir(spark, "quarantine") + "/blocked")
    gated = quality.apply_gate(source, lp.POLICY_RULES)
    sinks.overwrite(quality.quarantine(gated), target)
    return target.read(spark)


def reconcile_audit(gated: DataFrame, run_time: datetime, run_id: str) -> DataFrame:
    """Corrections the gate made against the rows of its audit log, in one aggregation each."""
    spark = gated.sparkSession
    corrected = gated.agg(F.count_if(F.coalesce(lp.GENDER.corrected(), F.lit(False))).alias("n")).first()["n"]
    log = audit.gate_audit_log(gated, [lp.GENDER], run_time, run_id=run_id, key_col="record_key",
                               extra=["dq_status"])
    counts = log.agg(
        F.count(F.lit(1)).alias("audit_rows"),
        F.count_if(F.col("policy_id").isNull()).alias("null_key_rows"),
        F.count_if(F.col("dq_status") == quality.BLOCKED).alias("blocked_audit_rows"),
    ).first()
    row = (int(corrected), int(counts["audit_rows"]), int(counts["null_key_rows"]),
           int(counts["blocked_audit_rows"]), int(corrected) == int(counts["audit_rows"]))
    return spark.createDataFrame(
        [row], "corrected_records bigint, audit_rows bigint, null_key_rows bigint, "
               "blocked_audit_rows bigint, reconciled boolean")


@dataclass
class PreparedSource:
    records: DataFrame
    csv_path: str
    distributions: DataFrame


def prepare_source(upstream: DataFrame, seed: int, folder: str) -> PreparedSource:
    """Conform the upstream extract, inject defects, write it and report distributions.

    The prepared rows are written once as Parquet (with row_key) and everything else
    reads that snapshot: the CSV (sixteen columns, ISO dates, no row_key) and the
    value counts of status and channel.
    """
    spark = upstream.sparkSession
    records = prepare.inject_defects(prepare.conform_source(upstream, seed), seed)
    snapshot = Target(path=f"{folder}/prepared")
    sinks.overwrite(records, snapshot)
    stored = conform_to_schema(snapshot.read(spark), CONFORMED_RECORD)
    csv_path = f"{folder}/policy_source_csv"
    sinks.write_csv(stored.drop("row_key"), csv_path, null_text="")
    distributions = metrics.value_counts(stored, ["policy_status", "distribution_channel"])
    # The drawn columns take a handful of values, so the report is a few rows.
    for row in distributions.collect():
        log.info("prepared %s = %r: %d rows", row["column_name"], row["value"], row["count"])
    return PreparedSource(records=stored, csv_path=csv_path, distributions=distributions)


def merge_into_current(extract: DataFrame, changes: DataFrame, current: Target) -> DataFrame:
    """Upsert a change feed into the stored current table and replace it; return it read back.

    The first run starts from the extract's latest record per policy; later runs start
    from the stored table and its ``last_change_seq``, so re-applying a feed leaves
    the table unchanged. Deleted policies stay in storage as rows marked ``deleted``, so
    parts of a feed can be applied in any order; the returned table leaves them out.
    Redelivered changes collapse in the per-policy aggregation before anything is
    applied. When a stored table is replaced, the merged rows are checkpointed first,
    because the plan reads that table.
    """
    from recordgate.operators import changes as ch
    from recordgate.session import ensure_checkpoint_dir
    spark = extract.sparkSession
    latest = ch.latest_changes(changes)
    if current.exists(spark):
        ensure_checkpoint_dir(spark)
        merged = ch.apply_changes(current.read(spark), latest, state_seq="last_change_seq", keep_deleted=True).checkpoint()
    else:
        merged = ch.apply_changes(ch.start_state(extract), latest, keep_deleted=True)
    rows = sinks.overwrite(merged, current)
    log.info("current table: %d policies, deleted ones included", rows)
    return ch.live_policies(current.read(spark))
