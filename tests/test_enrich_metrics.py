"""Enrichment and metric behaviours with hand-computed values."""

from __future__ import annotations

from datetime import date

import pytest

from recordgate.operators import enrich, metrics, quality
from recordgate.plans import life_policy as lp
from tests.rows import frame, record

AS_OF = date(2025, 1, 1)


def gold_of(spark, *rows):
    return enrich.enrich(quality.apply_gate(frame(spark, *rows), lp.POLICY_RULES), AS_OF)


def test_duration_five_years(spark):
    row = gold_of(spark, record(policy_start_date="2020-01-01")).first()
    assert abs(row.policy_duration_years - 5.0) < 0.05


@pytest.mark.parametrize("text", [None, "01/02/2020", "", "n/a", "2019-02-30", " 2020-01-01", "2020-1-01"])
def test_unparseable_start_gives_null_duration(spark, text):
    assert gold_of(spark, record(policy_start_date=text)).first().policy_duration_years is None


def test_start_after_as_of_is_negative(spark):
    assert gold_of(spark, record(policy_start_date="2025-07-01")).first().policy_duration_years < 0


@pytest.mark.parametrize("status,flag", [("Lapsed", True), ("Active", False), ("lapsed", False), (None, None)])
def test_lapse_flag(spark, status, flag):
    assert gold_of(spark, record(policy_status=status)).first().is_lapsed is flag


def test_blocked_rows_dropped_and_null_status_dropped(spark):
    df = spark.createDataFrame([("PASS",), ("DEGRADED",), ("BLOCKED",), (None,), ("OTHER",)], "dq_status string")
    assert sorted(r.dq_status for r in enrich.filter_usable(df).collect()) == ["DEGRADED", "OTHER", "PASS"]


def test_lapse_rate_by_segment(spark):
    gold = gold_of(spark,
                   record(policy_type="Term Assurance", policy_status="Lapsed"),
                   record(policy_type="Term Assurance", policy_status="Active"),
                   record(policy_type="Term Assurance", policy_status="Matured"),
                   record(policy_type="Whole of Life", policy_status="Active"),
                   record(policy_type="Only Matured", policy_status="Matured"),
                   record(policy_type=None, policy_status="Lapsed"))
    rates = metrics.lapse_rate_by_segment(enrich.eligible(gold), "policy_type").collect()
    got = {r.policy_type: (r.lapsed_count, r.eligible_count, r.lapse_rate) for r in rates}
    assert got == {"Term Assurance": (1, 2, 0.5), "Whole of Life": (0, 1, 0.0), None: (1, 1, 1.0)}
    assert [r.policy_type for r in rates] == [None, "Term Assurance", "Whole of Life"]


def test_rate_rounds_half_away_from_zero(spark):
    rows = [record(policy_status="Lapsed")] * 57 + [record(policy_status="Active")] * (800 - 57)
    rate = metrics.lapse_rate_by_segment(enrich.eligible(gold_of(spark, *rows)), "policy_type").first()
    assert rate.lapse_rate == 0.0713


def test_report_omits_null_segments(spark):
    gold = gold_of(spark, record(distribution_channel=None, policy_status="Lapsed"), record())
    report = metrics.lapse_rate_report(enrich.eligible(gold), ["policy_type", "distribution_channel"]).collect()
    assert {(r.dimension, r.segment) for r in report} == {("policy_type", "Whole of Life"),
                                                          ("distribution_channel", "IFA")}


def test_status_shares_on_empty_input(spark):
    df = spark.createDataFrame([], "dq_status string")
    rows = {r.dq_status: (r["count"], r.total, r.share) for r in metrics.status_shares(df).collect()}
    assert rows == {"PASS": (0, 0, None), "DEGRADED": (0, 0, None), "BLOCKED": (0, 0, None)}


def test_reason_summary_counts_each_reason(spark):
    gated = quality.apply_gate(frame(spark, record(policy_id=None, gender="f"), record(gender="m")),
                               lp.POLICY_RULES)
    counts = {r.reason: r["count"] for r in metrics.reason_summary(gated).collect()}
    assert counts == {lp.REASON_MISSING_ID: 1, lp.REASON_GENDER_STANDARDISED: 2}
    combos = {r.reason_set: r["count"] for r in metrics.reason_combinations(gated).collect()}
    assert combos == {f"{lp.REASON_MISSING_ID};{lp.REASON_GENDER_STANDARDISED}": 1,
                      lp.REASON_GENDER_STANDARDISED: 1}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (None,)], "x double")
    rows = metrics.histogram(df, "x", bins=3).collect()
    assert [(r.bin, r["count"]) for r in rows] == [(1, 1), (2, 1), (3, 1)]
    one = metrics.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in one] == [(1, 2.0, 2.0, 2)]
    assert metrics.histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


def test_cube_flags_tell_rolled_up_from_null_segments(spark):
    gold = gold_of(spark, record(distribution_channel=None), record(policy_status="Lapsed"))
    cube = metrics.lapse_rate_cube(enrich.eligible(gold), "policy_type", "distribution_channel").collect()
    overall = [r for r in cube if not r.by_first and not r.by_second]
    assert len(overall) == 1 and overall[0].eligible_count == 2
    null_pairs = [r for r in cube if r.by_second and r.distribution_channel is None]
    assert len(null_pairs) == 2  # (type, NULL channel) and (NULL channel alone)


def test_value_counts_skip_nulls(spark):
    df = frame(spark, record(policy_status=None), record(), record(distribution_channel=""))
    rows = [(r.column_name, r.value, r["count"]) for r in metrics.value_counts(
        df, ["policy_status", "distribution_channel"]).collect()]
    assert rows == [("policy_status", "Active", 2), ("distribution_channel", "IFA", 2),
                    ("distribution_channel", "", 1)]
