"""Declared schemas of the feeds and of the tables the jobs write.

Columns are bound by name; every field is nullable, as the feeds promise nothing
else except the key columns named in each table's documentation.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The fifteen record columns after policy_id, in feed order.
RECORD_FIELDS: list[tuple[str, object]] = [
    ("customer_id", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("marital_status", StringType()),
    ("number_of_dependents", IntegerType()),
    ("annual_income_gbp", IntegerType()),
    ("health_status", StringType()),
    ("smoking_status", StringType()),
    ("policy_type", StringType()),
    ("sum_assured_gbp", IntegerType()),
    ("monthly_premium_gbp", DoubleType()),
    ("distribution_channel", StringType()),
    ("policy_start_date", StringType()),
    ("months_in_arrears", IntegerType()),
    ("policy_status", StringType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
# policy_id plus the fifteen record columns: what makes two records copies.
POLICY_RECORD_COLUMNS = ["policy_id", *RECORD_COLUMNS]

POLICY_EXTRACT = _schema(("record_key", LongType()), ("policy_id", StringType()), *RECORD_FIELDS)

UPSTREAM_EXTRACT = _schema(
    ("row_key", LongType()),
    ("customer_id", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("marital_status", StringType()),
    ("number_of_dependents", IntegerType()),
    ("annual_income", IntegerType()),
    ("health_status", StringType()),
    ("smoking_status", StringType()),
    ("policy_type", StringType()),
    ("coverage_amount", IntegerType()),
    ("monthly_premium", DoubleType()),
)

POLICY_CHANGES = _schema(
    ("change_seq", LongType()),
    ("policy_id", StringType()),
    ("change_type", StringType()),
    ("changed_at", TimestampType()),
    ("ingested_at", TimestampType()),
    *RECORD_FIELDS,
)

AUDIT_LOG = _schema(
    ("transformation_id", StringType()),
    ("policy_id", StringType()),
    ("field_name", StringType()),
    ("old_value", StringType()),
    ("new_value", StringType()),
    ("rule_applied", StringType()),
    ("transformed_at", TimestampType()),
)
CORRECTION_LOG = AUDIT_LOG

GATE_COLUMNS = _schema(
    ("gender_standardised", StringType()), ("dq_reason", StringType()), ("dq_status", StringType())
)
GOLD_EXTRA = _schema(("policy_duration_years", DoubleType()), ("is_lapsed", BooleanType()))
GOLD = StructType(POLICY_EXTRACT.fields + GATE_COLUMNS.fields + GOLD_EXTRA.fields)

# The sixteen-column conformed record (start date as a real date) with its row key.
CONFORMED_RECORD = _schema(
    ("row_key", LongType()),
    ("policy_id", StringType()),
    *[(n, DateType() if n == "policy_start_date" else t) for n, t in RECORD_FIELDS],
)

TABLE_SCHEMAS = {
    "policy_extract": POLICY_EXTRACT,
    "upstream_extract": UPSTREAM_EXTRACT,
    "policy_changes": POLICY_CHANGES,
    "correction_log": CORRECTION_LOG,
}
