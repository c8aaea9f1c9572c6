"""Audit trail behaviours: change rows, stamping, idempotent appends and search."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from recordgate.operators import audit, quality
from recordgate.plans import life_policy as lp
from recordgate.sources import sinks
from recordgate.sources.sinks import Target
from tests.rows import frame, record

RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
GENDER = audit.Correction("gender", "gender_standardised", lp.GENDER_RULE_TEXT)


def pairs(spark, *values):
    return spark.createDataFrame([(f"P{i}", a, b) for i, (a, b) in enumerate(values)],
                                 "policy_id string, gender string, gender_standardised string")


def test_changed_value_gives_one_row(spark):
    rows = audit.audit_changes(pairs(spark, ("f", "Female")), [GENDER], ["policy_id"]).collect()
    assert [(r.field_name, r.old_value, r.new_value, r.rule_applied) for r in rows] == \
        [("gender", "f", "Female", lp.GENDER_RULE_TEXT)]


@pytest.mark.parametrize("value", ["Female", "_RARE_"])
def test_unchanged_value_gives_no_row(spark, value):
    assert audit.audit_changes(pairs(spark, (value, value)), [GENDER], ["policy_id"]).count() == 0


def test_null_changes_only_with_null_safe_option(spark):
    df = pairs(spark, (None, "Male"), ("m", None))
    assert audit.audit_changes(df, [GENDER], ["policy_id"]).count() == 0
    assert audit.audit_changes(df, [GENDER], ["policy_id"], null_safe=True).count() == 2


def test_no_corrections_gives_empty_log(spark):
    out = audit.audit_changes(pairs(spark, ("f", "Female")), [], ["policy_id"])
    assert out.count() == 0
    assert out.columns == ["policy_id", "field_name", "old_value", "new_value", "rule_applied"]


def test_int_and_string_corrections_together_as_text(spark):
    df = spark.createDataFrame([("P1", 5, 6, "a", "b")], "policy_id string, x int, y int, s string, t string")
    rows = audit.audit_changes(df, [audit.Correction("x", "y", "num"), audit.Correction("s", "t", "txt")],
                               ["policy_id"]).collect()
    assert sorted((r.field_name, r.old_value, r.new_value) for r in rows) == [("s", "a", "b"), ("x", "5", "6")]


def test_gate_to_audit_chain(spark):
    gated = quality.apply_gate(frame(spark, record(gender="f"), record(gender="Male", policy_id=None),
                                     record(gender="m", policy_id=None, age=-1)), lp.POLICY_RULES)
    log = audit.gate_audit_log(gated, [lp.GENDER], RUN_TIME, run_id="r1", key_col="record_key").collect()
    assert len(log) == 2
    assert {r.policy_id for r in log} == {"POL-7C20E91B44D5", None}
    assert len({r.transformation_id for r in log}) == 2
    assert {r.transformed_at for r in log} == {RUN_TIME.replace(tzinfo=None)}


def test_append_is_idempotent_per_run(spark, scratch):
    gated = quality.apply_gate(frame(spark, record(gender="f"), record(gender="M")), lp.POLICY_RULES)
    table = Target(path=f"{scratch}/audit")
    first = sinks.append_new(audit.gate_audit_log(gated, [lp.GENDER], RUN_TIME, "run-a", "record_key"),
                             table, "transformation_id")
    assert first.count() == 2
    again = sinks.append_new(audit.gate_audit_log(gated, [lp.GENDER], RUN_TIME, "run-a", "record_key"),
                             table, "transformation_id")
    assert again.count() == 0
    assert table.read(spark).count() == 2
    other = sinks.append_new(audit.gate_audit_log(gated, [lp.GENDER], RUN_TIME, "run-b", "record_key"),
                             table, "transformation_id")
    assert other.count() == 2
    assert table.read(spark).count() == 4


def test_search_ignores_case_and_skips_null_keys(spark):
    df = spark.createDataFrame([("POL-00000017",), ("pol-0000002",), (None,)], "policy_id string")
    assert audit.search(df, "pol-0000001").count() == 1
    assert audit.search(df, "^POL.*7$").count() == 1
    assert audit.search(df, "").count() == 3
    assert audit.search(df, "pol-000000", literal=True).count() == 2
    assert audit.search(df, ".", literal=True).count() == 0


def test_latest_per_key_breaks_ties_by_identifier(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    df = spark.createDataFrame([
        ("a", "P1", "gender", "f", "Female", "r", t1),
        ("b", "P1", "gender", "F", "Female", "r", t2),
        ("c", "P1", "gender", "m", "Male", "r", t2),
        ("d", None, "gender", "m", "Male", "r", t2),
    ], audit.AUDIT_LOG)
    rows = audit.latest_per_key(df).collect()
    assert [(r.policy_id, r.transformation_id) for r in rows] == [("P1", "c")]
