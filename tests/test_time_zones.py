"""Time-dependent queries give the same answers whatever the session time zone."""

from __future__ import annotations

import pytest

from recordgate.plans import queries as q
from tests.conftest import tables

QUERIES = [q.audit_daily_counts, q.late_change_report, q.policy_state_as_of, q.lapse_events_by_month,
           q.change_feed_dedupe, q.gate_audit_log, q.most_changed_policies]


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("query", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_same_result_in_another_session_zone(spark, query):
    tables_dir = tables("odd")
    utc = collected(query(spark, tables_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = collected(query(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
