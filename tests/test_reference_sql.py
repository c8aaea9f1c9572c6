"""Every query with an exactly stated result against its DuckDB reference SQL.

Runs on the small scale and on the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from recordgate.plans import queries as q
from recordgate.plans import reference_sql as sql
from tests.conftest import tables
from tests.sql_check import assert_same, duck

# (query, reference SQL, whether row order is part of the result)
CASES = [
    (q.dq_gate, sql.GRADED_POLICIES, False),
    (q.standardise_category, sql.STANDARDISED_GENDER, False),
    (q.rule_violations, sql.RULE_VIOLATION_ROWS, False),
    (q.rule_hit_counts, sql.RULE_HITS, False),
    (q.blocked_quarantine, sql.BLOCKED_RECORDS, False),
    (q.standardisation_report, sql.GENDER_SPELLINGS_REPORT, False),
    (q.dq_status_summary, sql.STATUS_COUNTS, True),
    (q.dq_reason_summary, sql.REASON_COUNTS, True),
    (q.dq_reason_combinations, sql.REASON_SET_COUNTS, True),
    (q.dq_status_shares, sql.STATUS_SHARES, False),
    (q.dq_status_by_segment, sql.STATUS_BY_CHANNEL, False),
    (q.value_counts, sql.STATUS_AND_CHANNEL_VALUES, True),
    (q.enrich_gold, sql.GOLD_POLICIES, False),
    (q.lapse_rate_by_segment, sql.LAPSE_BY_PRODUCT, True),
    (q.lapse_rate_report, sql.LAPSE_BY_DIMENSION, True),
    (q.lapse_rate_cube, sql.LAPSE_CUBE, False),
    (q.lapse_rate_by_start_year, sql.LAPSE_BY_START_YEAR, False),
    (q.lapse_rate_by_age_band, sql.LAPSE_BY_AGE_BAND, False),
    (q.duration_histogram, sql.DURATION_BINS, True),
    (q.gold_segment_slice, sql.GOLD_TERM_IFA, False),
    (q.audit_multi_field, sql.RECODED_AND_CLEANED_CHANGES, False),
    (q.audit_search, sql.AUDIT_SEARCH_POL_0A, False),
    (q.audit_count, sql.AUDIT_ROW_COUNT, False),
    (q.audit_rerun_duplicates, sql.AUDIT_REPEATS, False),
    (q.audit_daily_counts, sql.AUDIT_PER_DAY, False),
    (q.audit_latest_per_policy, sql.AUDIT_LATEST, False),
    (q.audit_change_summary, sql.AUDIT_CORRECTION_COUNTS, True),
    (q.audit_reconcile, sql.AUDIT_RECONCILIATION, False),
    (q.policy_quality_run, sql.GOLD_POLICIES, False),
    (q.ingest_bronze, sql.EXTRACT_ROWS, False),
    (q.gold_clustered_write, sql.GOLD_POLICIES, False),
    (q.csv_export, sql.GOLD_POLICIES, False),
    (q.layer_reconcile, sql.LAYER_COUNTS, False),
    (q.conform_columns, sql.UK_COLUMNS, False),
    (q.recode_values, sql.UK_PRODUCT_NAMES, False),
    (q.clean_identifier, sql.CLEAN_CUSTOMER_IDS, False),
    (q.duplicate_policy_ids, sql.REPEATED_POLICY_IDS, False),
    (q.latest_record_per_policy, sql.LATEST_RECORDS, False),
    (q.exact_duplicate_records, sql.COLLAPSED_COPIES, False),
    (q.customer_policy_counts, sql.CUSTOMER_CONCENTRATION, False),
    (q.top_customers_by_cover, sql.TOP_TEN_CUSTOMERS, True),
    (q.column_null_profile, sql.COLUMN_PROFILE, False),
    (q.unparseable_start_dates, sql.BAD_START_DATES, False),
    (q.change_feed_dedupe, sql.DEDUPED_CHANGES, False),
    (q.policy_change_merge, sql.MERGED_POLICIES, False),
    (q.policy_state_as_of, sql.POLICIES_AT_2024_10_01, False),
    (q.policy_status_transitions, sql.STATUS_TRANSITIONS, False),
    (q.lapse_events_by_month, sql.MONTHLY_LAPSES, False),
    (q.late_change_report, sql.LATENESS_PER_DAY, False),
    (q.most_changed_policies, sql.TOP_TWENTY_CHANGED, True),
    (q.policy_change_stream, sql.GRADED_MERGED, False),
    (q.streaming_lapse_rate, sql.STREAMED_LAPSE_RATES, False),
    (q.streaming_status_counts, sql.STATUS_PER_CHANGE_DAY, False),
    (q.lapse_rate_by_duration_year, sql.LAPSE_BY_POLICY_YEAR, True),
    (q.rule_hits_by_channel, sql.RULE_HITS_PER_CHANNEL, False),
    (q.current_status_summary, sql.CURRENT_STATUS_COUNTS, True),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, reference, ordered):
    tables_dir = tables(folder)
    assert_same(query(spark, tables_dir), duck(tables_dir), reference, ordered=ordered)
