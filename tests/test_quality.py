"""Quality gate behaviours: one rule at a time on an otherwise clean record, and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordgate.operators import quality
from recordgate.plans import life_policy as lp
from tests.rows import frame, record


def grade(spark, **changes):
    rows = quality.apply_gate(frame(spark, record(**changes)), lp.POLICY_RULES).collect()
    assert len(rows) == 1
    return rows[0]


def test_clean_record_passes_with_empty_reason(spark):
    row = grade(spark)
    assert row.dq_status == "PASS"
    assert row.dq_reason == ""


@pytest.mark.parametrize("changes,status,reason", [
    ({"policy_id": None}, "BLOCKED", lp.REASON_MISSING_ID),
    ({"sum_assured_gbp": 0}, "BLOCKED", lp.REASON_NON_POSITIVE_SUM),
    ({"sum_assured_gbp": -5}, "BLOCKED", lp.REASON_NON_POSITIVE_SUM),
    ({"age": 150}, "BLOCKED", lp.REASON_AGE_RANGE),
    ({"gender": "f"}, "DEGRADED", lp.REASON_GENDER_STANDARDISED),
    ({"gender": "_RARE_"}, "DEGRADED", lp.REASON_GENDER_UNRECOGNISED),
    ({"health_status": "_RARE_"}, "DEGRADED", lp.REASON_HEALTH_UNRECOGNISED),
    ({"months_in_arrears": 8}, "DEGRADED", lp.REASON_ACTIVE_IN_ARREARS),
])
def test_single_rule(spark, changes, status, reason):
    row = grade(spark, **changes)
    assert row.dq_status == status
    assert row.dq_reason == reason


def test_gender_f_standardised_to_female(spark):
    assert grade(spark, gender="f").gender_standardised == "Female"


def test_blocked_wins_over_degraded_and_reasons_keep_rule_order(spark):
    row = grade(spark, policy_id=None, gender="f")
    assert row.dq_status == "BLOCKED"
    assert row.dq_reason == f"{lp.REASON_MISSING_ID};{lp.REASON_GENDER_STANDARDISED}"


@pytest.mark.parametrize("age,status", [(-1, "BLOCKED"), (0, "PASS"), (120, "PASS"), (121, "BLOCKED")])
def test_age_bounds_are_inclusive(spark, age, status):
    assert grade(spark, age=age).dq_status == status


@pytest.mark.parametrize("status,arrears,expected", [
    ("Active", 5, "PASS"), ("Active", 6, "DEGRADED"), ("Lapsed", 12, "PASS")])
def test_active_in_arrears(spark, status, arrears, expected):
    assert grade(spark, policy_status=status, months_in_arrears=arrears).dq_status == expected


def test_null_tests_fire_nothing(spark):
    row = grade(spark, age=None, sum_assured_gbp=None, gender=None, health_status=None,
                months_in_arrears=None, policy_status=None)
    # A NULL gender standardises to NULL, which is not in the domain: the test is NULL, so no rule fires.
    assert row.dq_status == "PASS"
    assert row.dq_reason == ""


def test_empty_policy_id_is_not_missing(spark):
    assert grade(spark, policy_id="").dq_status == "PASS"


@pytest.mark.parametrize("raw,std,status", [
    ("MALE", "Male", "DEGRADED"), (" f", " f", "DEGRADED"), ("Female ", "Female ", "DEGRADED"),
    ("Ｆ", "Ｆ", "DEGRADED"), ("male", "Male", "DEGRADED"), ("Male", "Male", "PASS"),
])
def test_gender_spellings(spark, raw, std, status):
    row = grade(spark, gender=raw)
    assert row.gender_standardised == std
    assert row.dq_status == status


@pytest.mark.parametrize("health", ["good", "Poor", "Good "])
def test_health_status_matched_exactly(spark, health):
    row = grade(spark, health_status=health)
    assert row.dq_status == "DEGRADED"
    assert row.health_status == health


def test_gate_keeps_rows_and_columns_and_works_on_seven_columns(spark):
    cols = ["policy_id", "sum_assured_gbp", "age", "gender", "health_status", "policy_status", "months_in_arrears"]
    df = frame(spark, record(gender="f"), record(gender="Male")).select(*cols)
    out = quality.apply_gate(df, lp.POLICY_RULES)
    assert out.columns == cols + ["gender_standardised", "dq_reason", "dq_status"]
    assert sorted((r.gender, r.dq_status) for r in out.collect()) == [("Male", "PASS"), ("f", "DEGRADED")]


def test_standardisation_is_idempotent(spark):
    df = frame(spark, *[record(gender=g) for g in ["m", "F", "female", "MaLe", "x", None]])
    once = quality.standardise(df, [lp.GENDER])
    twice = quality.standardise(once.withColumn("gender", F.col("gender_standardised")), [lp.GENDER])
    assert [r.gender_standardised for r in once.orderBy("record_key").collect()] == \
        [r.gender_standardised for r in twice.orderBy("record_key").collect()]


def test_reason_with_separator_is_rejected():
    with pytest.raises(ValueError):
        quality.Rule("a;b", quality.BLOCKED, lambda: F.lit(True))


def test_violations_join_back_to_reason(spark):
    df = frame(spark, record(policy_id=None, gender="f", age=130), record(), record(health_status=None))
    gated = {r.record_key: r.dq_reason for r in quality.apply_gate(df, lp.POLICY_RULES).collect()}
    hits = quality.rule_violations(df, lp.POLICY_RULES, ["record_key"]).collect()
    joined = {}
    for h in sorted(hits, key=lambda h: (h.record_key, h.position)):
        joined.setdefault(h.record_key, []).append(h.reason)
    assert {k: ";".join(v) for k, v in joined.items()} == {k: v for k, v in gated.items() if v}


def test_hit_counts_on_empty_input_have_null_share(spark):
    df = frame(spark, record()).where(F.lit(False))
    rows = quality.rule_hit_counts(df, lp.POLICY_RULES).collect()
    assert len(rows) == 7
    assert all(r.hits == 0 and r.share is None for r in rows)
