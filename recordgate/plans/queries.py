"""Query entry points: each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is the folder holding the feeds as ``<name>.parquet``. Queries that
write tables use a fresh folder under the session's work root for each call (see
``recordgate.session``). Parameters the queries fix (as-of date, run time, seed,
search text) are module constants below; the operators they call take them as
arguments.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel

from recordgate.functions.columns import stored_at_or_before, utc_date
from recordgate.operators import approximate, audit, changes, enrich, metrics, model, prepare, profile, quality
from recordgate.plans import jobs
from recordgate.plans import life_policy as lp
from recordgate.session import new_run_dir, work_root
from recordgate.sources import sinks
from recordgate.sources.readers import read_table, stream_table
from recordgate.sources.schemas import POLICY_RECORD_COLUMNS
from recordgate.sources.sinks import Target
from recordgate.streaming import changes as streams

# The batch run's as-of date and the audit run time and id the queries use.
AS_OF = lp.AS_OF_DATE
RUN_TIME = datetime(2025, 1, 1, 6, 0, 0, tzinfo=timezone.utc)
RUN_ID = "policy-run-2025-01-01"
AUDIT_SEARCH_TEXT = "pol-0a"
SLICE_POLICY_TYPE = "Term Assurance"
SLICE_CHANNEL = "IFA"


def extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The policy extract under its declared schema."""
    return read_table(spark, tables_dir, "policy_extract")


def graded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The policy extract graded by the preset rules."""
    return quality.apply_gate(extract(spark, tables_dir), lp.POLICY_RULES)


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: graded records that are not BLOCKED, with duration as of 2025-01-01 and the lapse flag."""
    return enrich.enrich(graded(spark, tables_dir), AS_OF)


def eligible_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold policies still exposed to lapsing (status exactly Active or Lapsed)."""
    return enrich.eligible(gold(spark, tables_dir), lp.LAPSE_ELIGIBLE_STATUSES)


# ---- quality gate -------------------------------------------------------------------

def dq_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record graded PASS / DEGRADED / BLOCKED with its reasons."""
    return graded(spark, tables_dir)


def standardise_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw gender next to its standardised form, per record."""
    std = quality.standardise(extract(spark, tables_dir), [lp.GENDER])
    return std.select("record_key", "gender", "gender_standardised")


def rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and fired rule."""
    return quality.rule_violations(extract(spark, tables_dir), lp.POLICY_RULES,
                                   keep=["record_key", "policy_id"])


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and share of every rule, including rules that never fire."""
    return quality.rule_hit_counts(extract(spark, tables_dir), lp.POLICY_RULES)


def rule_hits_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records each rule fires on, per distribution channel (NULL its own group), with the
    channel's record count and the hit share: which feeds send which defects."""
    ex = extract(spark, tables_dir)
    hits = quality.rule_violations(ex, lp.POLICY_RULES, keep=["distribution_channel"]).groupBy(
        "distribution_channel", "reason", "severity", "position").agg(F.count(F.lit(1)).alias("hits"))
    totals = ex.groupBy("distribution_channel").agg(F.count(F.lit(1)).alias("records"))
    return (
        hits.join(totals, hits["distribution_channel"].eqNullSafe(totals["distribution_channel"]))
        .select(hits["distribution_channel"], "reason", "severity", "position", "hits", "records",
                (F.col("hits") / F.col("records")).alias("share"))
    )


def blocked_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BLOCKED records with their reasons, stored as their own table each run."""
    return jobs.quarantine_job(spark, extract(spark, tables_dir))


def standardisation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw gender spelling, its standard form and how often it occurs."""
    return quality.standardisation_report(extract(spark, tables_dir), lp.GENDER)


# ---- quality summaries --------------------------------------------------------------

def dq_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per quality status that occurs, ordered by status name."""
    return metrics.status_summary(graded(spark, tables_dir))


def dq_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records carrying each single reason; a record with several reasons counts under each."""
    return metrics.reason_summary(graded(spark, tables_dir))


def dq_reason_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per complete reason text, the combination of rules that fired."""
    return metrics.reason_combinations(graded(spark, tables_dir))


def dq_status_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of PASS, DEGRADED and BLOCKED; always three rows."""
    return metrics.status_shares(graded(spark, tables_dir))


def dq_status_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts and blocked share per distribution channel."""
    return metrics.status_by_segment(graded(spark, tables_dir), "distribution_channel")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each non-NULL policy status and distribution channel value."""
    return metrics.value_counts(extract(spark, tables_dir), ["policy_status", "distribution_channel"])


# ---- Gold and lapse rates -----------------------------------------------------------

def enrich_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: usable records with duration as of 2025-01-01 and the lapse flag."""
    return gold(spark, tables_dir)


def lapse_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapse rate per policy type, rounded to four places."""
    return metrics.lapse_rate_by_segment(eligible_gold(spark, tables_dir), "policy_type", round_to=4)


def lapse_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded rates by policy type and by channel, NULL segments omitted."""
    return metrics.lapse_rate_report(eligible_gold(spark, tables_dir),
                                     ["policy_type", "distribution_channel"], round_to=None)


def lapse_rate_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates per type and channel pair with subtotals and the overall rate."""
    return metrics.lapse_rate_cube(eligible_gold(spark, tables_dir), "policy_type",
                                   "distribution_channel").withColumnsRenamed(
        {"by_first": "by_type", "by_second": "by_channel"})


def lapse_rate_by_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapse rate per year the policy started (strictly parsed start date; NULL its own group)."""
    rows = eligible_gold(spark, tables_dir).withColumn(
        "start_year", F.year(enrich.start_date("policy_start_date")))
    return (metrics.lapse_rates(rows, ["start_year"], round_to=4)
            .select("start_year", "lapsed_count", "eligible_count", "lapse_rate")
            .orderBy(F.asc_nulls_first("start_year")))


def lapse_rate_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapse rate per ten-year age band (NULL age its own group)."""
    rows = eligible_gold(spark, tables_dir).withColumn(
        "age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    return (metrics.lapse_rates(rows, ["age_band"], round_to=4)
            .select("age_band", "lapsed_count", "eligible_count", "lapse_rate")
            .orderBy(F.asc_nulls_first("age_band")))


def lapse_rate_by_duration_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapse rate per completed policy year (whole years of duration; NULL duration its own group).

    Lapse assumptions are usually set by policy year, since lapses cluster early in a
    policy's life.
    """
    rows = eligible_gold(spark, tables_dir).withColumn(
        "policy_year", F.floor(F.col("policy_duration_years")).cast("int"))
    return (metrics.lapse_rates(rows, ["policy_year"], round_to=4)
            .select("policy_year", "lapsed_count", "eligible_count", "lapse_rate")
            .orderBy(F.asc_nulls_first("policy_year")))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of policy duration over Gold."""
    return metrics.histogram(gold(spark, tables_dir), "policy_duration_years", bins=30)


def gold_segment_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows of one product and channel; the filter reaches the Parquet scan."""
    return gold(spark, tables_dir).where(
        (F.col("policy_type") == SLICE_POLICY_TYPE) & (F.col("distribution_channel") == SLICE_CHANNEL))


# ---- audit ---------------------------------------------------------------------------

def gate_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of every gender value the gate standardised."""
    return audit.gate_audit_log(graded(spark, tables_dir), [lp.GENDER], RUN_TIME,
                                run_id=RUN_ID, key_col="record_key")


def audit_multi_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows for two corrections of the upstream extract in one scan."""
    upstream = read_table(spark, tables_dir, "upstream_extract")
    corrected = upstream.withColumns({
        "_policy_type_uk": prepare.recode_product(F.col("policy_type")),
        "_customer_id_clean": prepare.clean_customer_id(F.col("customer_id")),
    })
    corrections = [
        audit.Correction("policy_type", "_policy_type_uk", lp.PRODUCT_RECODE_TEXT),
        audit.Correction("customer_id", "_customer_id_clean", lp.CUSTOMER_ID_CLEAN_TEXT),
    ]
    return audit.audit_changes(corrected, corrections, keep=["row_key"])


def correction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulated audit table under its declared schema."""
    return read_table(spark, tables_dir, "correction_log")


def audit_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows whose policy number contains a match of the search pattern, ignoring case."""
    return audit.search(correction_log(spark, tables_dir), AUDIT_SEARCH_TEXT)


def audit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows in the audit table."""
    return audit.count_rows(correction_log(spark, tables_dir))


def audit_rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections logged more than once, with how often and when."""
    return audit.rerun_duplicates(correction_log(spark, tables_dir))


def audit_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections and distinct policies per UTC day and field."""
    log = correction_log(spark, tables_dir)
    return audit.daily_counts(log, utc_date("transformed_at"))


def audit_latest_per_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest logged correction of each field of each policy."""
    return audit.latest_per_key(correction_log(spark, tables_dir))


def audit_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each (field, old value, new value) correction was logged, and for how many policies."""
    return audit.change_summary(correction_log(spark, tables_dir))


def audit_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections the gate made against the audit rows it logged."""
    return jobs.reconcile_audit(graded(spark, tables_dir), RUN_TIME, RUN_ID)


# ---- batch jobs ----------------------------------------------------------------------

def _run_dir(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, name)


def policy_quality_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full batch run into a fresh folder; returns the stored Gold."""
    targets = jobs.RunTargets.under(_run_dir(spark, "policy_quality_run"))
    report = jobs.run_policy_quality(extract(spark, tables_dir), targets, AS_OF, RUN_TIME, RUN_ID)
    return report.gold


def ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract stored untouched as Bronze, read back."""
    source = spark.read.parquet(f"{tables_dir.rstrip('/')}/policy_extract.parquet")
    _, stored = jobs.ingest_bronze(source, Target(path=_run_dir(spark, "ingest_bronze") + "/bronze"))
    return stored


def gold_clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold written range-laid by product and channel, read back."""
    target = Target(path=_run_dir(spark, "gold_clustered_write") + "/gold")
    jobs.publish_gold(gold(spark, tables_dir), target)
    return target.read(spark)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold, summaries and audit rows exported as CSV; returns the Gold CSV read back."""
    folder = _run_dir(spark, "csv_export")
    gated = graded(spark, tables_dir)
    gold_df = enrich.enrich(gated, AS_OF)
    run_audit = audit.gate_audit_log(gated, [lp.GENDER], RUN_TIME, run_id=RUN_ID, key_col="record_key")
    jobs.export_csv(folder, gold_df, metrics.status_summary(gated), metrics.reason_summary(gated), run_audit)
    return jobs.read_gold_csv(spark, folder)


def layer_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the batch layers and compares their row counts."""
    targets = jobs.RunTargets.under(_run_dir(spark, "layer_reconcile"), export=False)
    source = extract(spark, tables_dir)
    report = jobs.run_policy_quality(source, targets, AS_OF, RUN_TIME, RUN_ID)
    bronze = targets.bronze.read(spark)
    hits = quality.rule_hit_counts(bronze, lp.POLICY_RULES).where(
        F.col("reason") == lp.REASON_GENDER_STANDARDISED).first()["hits"]
    return jobs.reconcile_layers(report, source.count(), bronze.count(), int(hits))


def audit_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends this run's corrections to a copy of the accumulated audit table; returns the new rows."""
    table = Target(path=_run_dir(spark, "audit_append") + "/audit")
    sinks.overwrite(correction_log(spark, tables_dir), table)
    return jobs.append_run_audit(graded(spark, tables_dir), table, RUN_TIME, RUN_ID)


# ---- source preparation -----------------------------------------------------------

SEED = 42


def upstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upstream extract under its declared schema."""
    return read_table(spark, tables_dir, "upstream_extract")


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upstream columns the policy record needs, money columns under their UK names."""
    return prepare.conform_columns(upstream(spark, tables_dir))


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source product names next to their UK names (exact-match recode)."""
    return upstream(spark, tables_dir).select(
        "row_key", F.col("policy_type").alias("source_policy_type"),
        prepare.recode_product(F.col("policy_type")).alias("policy_type"))


def clean_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer identifiers with the filler token and edge hyphens removed."""
    return upstream(spark, tables_dir).select(
        "row_key", F.col("customer_id").alias("source_customer_id"),
        prepare.clean_customer_id(F.col("customer_id")).alias("customer_id"))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable policy number per upstream row (POL- plus 16 hex digits)."""
    return upstream(spark, tables_dir).select(
        "row_key", prepare.surrogate_policy_id(SEED, lp.POLICY_ID_WIDTH).alias("policy_id"))


def weighted_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel and months in arrears drawn with the preset weights, per row key."""
    return upstream(spark, tables_dir).select(
        "row_key", prepare.draw_channel(SEED).alias("distribution_channel"),
        prepare.draw_arrears(SEED).alias("months_in_arrears"))


def date_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A start date drawn uniformly from 2000-01-01 to 2024-06-30, per row key."""
    return upstream(spark, tables_dir).select(
        "row_key", prepare.draw_start_date(SEED).alias("policy_start_date"))


def derive_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy status derived from drawn arrears and start date with the preset chances."""
    drawn = upstream(spark, tables_dir).select(
        "row_key", prepare.draw_start_date(SEED).alias("policy_start_date"),
        prepare.draw_arrears(SEED).alias("months_in_arrears"))
    return drawn.withColumn("policy_status", prepare.derive_status(
        SEED, F.col("policy_start_date"), F.col("months_in_arrears")))


def sample_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly four percent of rows, in five near-equal defect groups."""
    return prepare.sample_split(upstream(spark, tables_dir), SEED)


def conform_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upstream row as the sixteen-column UK policy record."""
    return prepare.conform_source(upstream(spark, tables_dir), SEED)


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed records with repeatable defects in the sampled four percent."""
    return prepare.inject_defects(prepare.conform_source(upstream(spark, tables_dir), SEED), SEED)


def prepare_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed, defect-injected source written as CSV; returns the prepared rows."""
    return jobs.prepare_source(upstream(spark, tables_dir), SEED, _run_dir(spark, "prepare_source")).records


# ---- profiling ---------------------------------------------------------------------

def duplicate_policy_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy numbers sent in more than one record, with how many versions."""
    return profile.repeated_keys(extract(spark, tables_dir), "policy_id", POLICY_RECORD_COLUMNS, "record_key")


def latest_record_per_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last received record of each policy number."""
    return profile.latest_per_key(extract(spark, tables_dir), "policy_id", "record_key")


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of identical records, with the number of copies."""
    return profile.collapse_copies(extract(spark, tables_dir), POLICY_RECORD_COLUMNS, "record_key")


def customer_policy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct policies and total cover per policyholder."""
    return profile.holder_concentration(extract(spark, tables_dir), "customer_id", "policy_id", "sum_assured_gbp")


def top_customers_by_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten policyholders with the largest total cover among Gold policies."""
    return profile.top_holders(gold(spark, tables_dir), "customer_id", "sum_assured_gbp", 10)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, empty strings and distinct values per column of the extract."""
    return profile.null_profile(extract(spark, tables_dir))


def unparseable_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose start date text is present but not a valid ISO date."""
    return profile.unparseable_dates(extract(spark, tables_dir), "policy_start_date", ["record_key", "policy_id"])


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and estimated distinct policyholders per product."""
    return approximate.distinct_per_group(extract(spark, tables_dir), "policy_type", "customer_id")


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of duration per product over Gold."""
    return approximate.quantiles_per_group(gold(spark, tables_dir), "policy_type", "policy_duration_years",
                                           [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"])


def approx_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values held by about one percent of records or more, per categorical column."""
    return approximate.frequent_values(extract(spark, tables_dir), [
        "gender", "health_status", "policy_type", "distribution_channel", "policy_status"])


# ---- change feed (batch) -------------------------------------------------------------

STATE_MOMENT = datetime(2024, 10, 1, 0, 0, 0, tzinfo=timezone.utc)


def policy_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed under its declared schema."""
    return read_table(spark, tables_dir, "policy_changes")


def change_feed_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change, with its earliest arrival and number of deliveries."""
    return changes.dedupe_changes(policy_changes(spark, tables_dir))


def policy_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged current table, written in place of the previous one and read back."""
    target = Target(path=_run_dir(spark, "policy_change_merge") + "/current")
    return jobs.merge_into_current(extract(spark, tables_dir), policy_changes(spark, tables_dir), target)


def snapshot_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between two full deliveries of the policy table: the extract's latest records
    and the current table after the change feed. For sources that send no change feed."""
    source = extract(spark, tables_dir)
    return changes.snapshot_changes(changes.start_state(source), changes.merge_feed(source, policy_changes(spark, tables_dir)))


def current_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality status counts of the current book: the extract with the change feed applied,
    each surviving policy graded once (the live book's quality, not the raw feed's)."""
    current = changes.merge_feed(extract(spark, tables_dir), policy_changes(spark, tables_dir))
    return metrics.status_summary(quality.apply_gate(current, lp.POLICY_RULES))


def policy_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The policy table as it stood at the moment: changes after it are cut at the scan."""
    feed = read_table(spark, tables_dir, "policy_changes", stored_filter=lambda stored: stored_at_or_before(
        "changed_at", stored["changed_at"].dataType, STATE_MOMENT))
    return changes.merge_feed(extract(spark, tables_dir), feed, until=STATE_MOMENT)


def policy_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes (from, to) over the change feed."""
    return changes.transition_counts(
        changes.status_transitions(extract(spark, tables_dir), policy_changes(spark, tables_dir)))


def lapse_events_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitions into Lapsed per month of change and product."""
    transitions = changes.status_transitions(extract(spark, tables_dir), policy_changes(spark, tables_dir))
    month = F.trunc(utc_date("changed_at"), "month")
    return changes.lapse_events_by_month(transitions, month)


def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes, late changes and largest lateness per UTC day of change."""
    day = utc_date("changed_at")
    return changes.lateness_report(policy_changes(spark, tables_dir), day)


def most_changed_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty policies changed most often."""
    return changes.most_changed(policy_changes(spark, tables_dir), 20)


# ---- change feed (streaming) ---------------------------------------------------------

def _stream_current(spark: SparkSession, tables_dir: str, with_rates: bool) -> str:
    folder = _run_dir(spark, "policy_change_stream")
    query = streams.start_current_table(changes.start_state(extract(spark, tables_dir)),
                                        stream_table(spark, tables_dir, "policy_changes"),
                                        folder, available_now=True, with_rates=with_rates)
    query.awaitTermination()
    return folder


def policy_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current graded policy table kept by the stream, after the whole feed."""
    folder = _stream_current(spark, tables_dir, with_rates=False)
    streams.fold_changes(spark, folder)
    return streams.read_current(spark, folder)


def streaming_lapse_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapse rates per product maintained by the stream, after the whole feed."""
    return streams.read_rates(spark, _stream_current(spark, tables_dir, with_rates=True))


def streaming_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts per day of change kept by the stream, after the whole feed."""
    folder = _run_dir(spark, "streaming_status_counts")
    streams.start_status_counts(stream_table(spark, tables_dir, "policy_changes"), folder).awaitTermination()
    return spark.read.parquet(f"{folder}/status_counts")


def streaming_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of gender corrections appended by the stream, after the whole feed."""
    folder = _run_dir(spark, "streaming_audit_log")
    streams.start_audit_log(stream_table(spark, tables_dir, "policy_changes"), folder).awaitTermination()
    return spark.read.parquet(f"{folder}/audit")


# ---- lapse model ---------------------------------------------------------------------

def _model_path(spark: SparkSession, tables_dir: str) -> str:
    """Each feed folder has a stored model of its own."""
    feed = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/lapse_model/{feed}"


def lapse_model_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the lapse model on eligible Gold, stores it, and scores the training rows."""
    training = model.training_rows(gold(spark, tables_dir), lp.LAPSE_ELIGIBLE_STATUSES)
    fitted = model.fit(training)
    fitted.write().overwrite().save(_model_path(spark, tables_dir))
    return model.score(fitted, training)


def stored_lapse_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The stored model for this feed folder; one is fitted and stored if there is none."""
    path = _model_path(spark, tables_dir)
    if Target(path=path).exists(spark):
        return PipelineModel.load(path)
    fitted = model.fit(model.training_rows(gold(spark, tables_dir), lp.LAPSE_ELIGIBLE_STATUSES))
    fitted.write().overwrite().save(path)
    return fitted


def lapse_model_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active Gold policies ranked by the stored model's lapse probability (fits one if none)."""
    fitted = stored_lapse_model(spark, tables_dir)
    active = gold(spark, tables_dir).where(F.col("policy_status") == lp.ACTIVE)
    scored = model.score(fitted, active, keep=("record_key", "policy_id", "policy_type"))
    return scored.orderBy(F.desc("lapse_probability"), "record_key")
