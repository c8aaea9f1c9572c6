"""Invariants of the gate, Gold and audit, on the odd tables and on generated records."""

from __future__ import annotations

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordgate.operators import audit, changes, enrich, metrics, quality
from recordgate.plans import life_policy as lp
from recordgate.sources.readers import read_table
from recordgate.sources.schemas import POLICY_EXTRACT
from tests.conftest import tables

RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def check_gate_invariants(extract):
    gated = quality.apply_gate(extract, lp.POLICY_RULES)
    n = extract.count()
    stats = gated.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("dq_reason") == "") != (F.col("dq_status") == "PASS")).alias("reason_mismatch"),
        F.count_if(F.col("dq_status").isNull() | F.col("dq_reason").isNull()).alias("nulls"),
        F.count_if(F.col("dq_status") != "BLOCKED").alias("usable"),
    ).first()
    assert stats.rows == n and stats.reason_mismatch == 0 and stats.nulls == 0
    assert enrich.enrich(gated, lp.AS_OF_DATE).count() == stats.usable
    hits = quality.rule_hit_counts(extract, lp.POLICY_RULES).where(
        F.col("reason") == lp.REASON_GENDER_STANDARDISED).first()["hits"]
    assert audit.gate_audit_log(gated, [lp.GENDER], RUN_TIME).count() == hits
    violations = quality.rule_violations(extract, lp.POLICY_RULES, ["record_key"])
    reasons_counted = metrics.reason_summary(gated).agg(F.sum("count")).first()[0] or 0
    assert violations.count() == reasons_counted


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gate_invariants_on_odd_tables(spark):
    check_gate_invariants(read_table(spark, tables("odd"), "policy_extract"))


def test_results_do_not_depend_on_partitioning(spark):
    extract = read_table(spark, tables("odd"), "policy_extract")
    feed = read_table(spark, tables("odd"), "policy_changes")
    shuffled = extract.repartition(11).orderBy(F.rand(3))
    feed_shuffled = feed.repartition(5).orderBy(F.rand(4))
    assert same(quality.apply_gate(extract, lp.POLICY_RULES), quality.apply_gate(shuffled, lp.POLICY_RULES))
    assert same(changes.merge_feed(extract, feed), changes.merge_feed(shuffled, feed_shuffled))
    assert same(changes.status_transitions(extract, feed), changes.status_transitions(shuffled, feed_shuffled))


GENDERS = st.sampled_from(["Male", "Female", "m", "F", "female", "MALE", " f", "Ｆ", "_RARE_", "", None])
TEXT = st.sampled_from(["Excellent", "Good", "Fair", "good", "Poor", "", None])
STATUS = st.sampled_from(["Active", "Lapsed", "Matured", "Claimed", "lapsed", None])
RECORD = st.tuples(
    st.one_of(st.none(), st.text(alphabet="POL-0123456789ABCDEF", min_size=0, max_size=6)),
    st.one_of(st.none(), st.integers(-10, 200)),
    GENDERS, TEXT,
    st.one_of(st.none(), st.integers(-1000, 1000)),
    st.one_of(st.none(), st.sampled_from(["2020-01-01", "2019-02-30", "01/02/2020", "n/a", "", "2030-12-31"])),
    st.one_of(st.none(), st.integers(0, 12)),
    STATUS,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=0, max_size=30))
def test_gate_invariants_on_generated_records(spark, records):
    rows = []
    for i, (pid, age, gender, health, amount, start, arrears, status) in enumerate(records):
        rows.append((i, pid, "c", age, gender, None, None, None, health, None, "Term Assurance", amount, None,
                     "IFA", start, arrears, status))
    check_gate_invariants(spark.createDataFrame(rows, POLICY_EXTRACT))
