"""Plan checks: no Python in the hot path, no shuffle in the gate, one scan per audit."""

from __future__ import annotations

from recordgate.plans import book_queries as book
from recordgate.plans import queries as q
from tests.conftest import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_gate_and_gold_have_no_exchange_or_python(spark):
    for df in (q.dq_gate(spark, tables("sf0.001")), q.enrich_gold(spark, tables("sf0.001"))):
        plan = physical(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_multi_field_audit_scans_once(spark):
    plan = physical(q.audit_multi_field(spark, tables("sf0.001")))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_segment_slice_filter_reaches_the_scan(spark):
    plan = formatted(q.gold_segment_slice(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(policy_type), IsNotNull(distribution_channel), " \
           "EqualTo(policy_type,Term Assurance), EqualTo(distribution_channel,IFA)" in plan


def test_no_python_udfs_in_any_batch_query(spark):
    names = ["rule_violations", "rule_hit_counts", "standardisation_report", "dq_reason_summary",
             "lapse_rate_report", "lapse_rate_cube", "latest_record_per_policy", "duplicate_policy_ids",
             "policy_state_as_of", "policy_status_transitions", "late_change_report", "conform_source",
             "column_null_profile", "audit_latest_per_policy"]
    for name in names:
        plan = physical(getattr(q, name)(spark, tables("sf0.001")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_latest_per_policy_uses_partial_aggregation_not_a_window(spark):
    for name in ("latest_record_per_policy", "audit_latest_per_policy", "policy_change_merge"):
        plan = physical(getattr(q, name)(spark, tables("sf0.001")))
        assert "Window" not in plan, name


def test_null_profile_never_holds_the_values_of_all_columns_together(spark):
    assert "Expand" not in physical(q.column_null_profile(spark, tables("sf0.001")))


def test_only_policies_with_corrections_are_followed_through_time(spark):
    assert "LeftSemi" in physical(book.correction_context(spark, tables("sf0.001")))
