"""Reference SQL (DuckDB dialect) stating what several queries return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare with the Spark results. Rates are rounded with an integer
formula equal to Spark's half-away-from-zero ``round``.
"""

GATE_CTE = """
WITH std AS (
  SELECT *,
    CASE WHEN lower(gender) IN ('m', 'male') THEN 'Male'
         WHEN lower(gender) IN ('f', 'female') THEN 'Female'
         ELSE gender END AS gender_standardised
  FROM policy_extract
), graded AS (
  SELECT *,
    concat_ws(';',
      CASE WHEN policy_id IS NULL THEN 'missing policy_id' END,
      CASE WHEN sum_assured_gbp <= 0 THEN 'sum_assured_gbp is not positive' END,
      CASE WHEN age < 0 OR age > 120 THEN 'age outside plausible human range' END,
      CASE WHEN gender <> gender_standardised AND gender_standardised IN ('Male', 'Female')
           THEN 'gender value standardised' END,
      CASE WHEN gender_standardised NOT IN ('Male', 'Female') THEN 'unrecognised gender category' END,
      CASE WHEN health_status NOT IN ('Excellent', 'Good', 'Fair')
           THEN 'unrecognised health_status category' END,
      CASE WHEN policy_status = 'Active' AND months_in_arrears >= 6
           THEN 'policy_status Active conflicts with months_in_arrears >= 6' END
    ) AS dq_reason,
    CASE
      WHEN coalesce(policy_id IS NULL, false) OR coalesce(sum_assured_gbp <= 0, false)
           OR coalesce(age < 0 OR age > 120, false) THEN 'BLOCKED'
      WHEN coalesce(gender <> gender_standardised AND gender_standardised IN ('Male', 'Female'), false)
           OR coalesce(gender_standardised NOT IN ('Male', 'Female'), false)
           OR coalesce(health_status NOT IN ('Excellent', 'Good', 'Fair'), false)
           OR coalesce(policy_status = 'Active' AND months_in_arrears >= 6, false) THEN 'DEGRADED'
      ELSE 'PASS' END AS dq_status
  FROM std
)
"""

GRADED_POLICIES = GATE_CTE + "SELECT * FROM graded"

# Start date parsed strictly; Gold as graded rows that are not BLOCKED.
GOLD_CTE = GATE_CTE + """
, gold AS (
  SELECT *,
    round(date_diff('day',
      CASE WHEN regexp_full_match(policy_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(policy_start_date, '%Y-%m-%d')::DATE END,
      DATE '2025-01-01') / 365.25, 2) AS policy_duration_years,
    policy_status = 'Lapsed' AS is_lapsed
  FROM graded
  WHERE dq_status <> 'BLOCKED'
), eligible AS (
  SELECT * FROM gold WHERE policy_status IN ('Active', 'Lapsed')
)
"""


def rate4(lapsed: str, eligible: str) -> str:
    """DuckDB expression equal to Spark's round(lapsed / eligible, 4) for counts."""
    return f"((20000 * {lapsed} + {eligible}) // (2 * {eligible})) / 10000::DOUBLE"


GOLD_POLICIES = GOLD_CTE + """
SELECT record_key, policy_id, customer_id, age, gender, marital_status, number_of_dependents,
       annual_income_gbp, health_status, smoking_status, policy_type, sum_assured_gbp,
       monthly_premium_gbp, distribution_channel, policy_start_date, months_in_arrears, policy_status,
       gender_standardised, dq_reason, dq_status, policy_duration_years, is_lapsed
FROM gold
"""

STANDARDISED_GENDER = GATE_CTE + "SELECT record_key, gender, gender_standardised FROM std"

RULES_TABLE = """
rules(position, reason, severity) AS (VALUES
  (1, 'missing policy_id', 'BLOCKED'),
  (2, 'sum_assured_gbp is not positive', 'BLOCKED'),
  (3, 'age outside plausible human range', 'BLOCKED'),
  (4, 'gender value standardised', 'DEGRADED'),
  (5, 'unrecognised gender category', 'DEGRADED'),
  (6, 'unrecognised health_status category', 'DEGRADED'),
  (7, 'policy_status Active conflicts with months_in_arrears >= 6', 'DEGRADED'))
"""

FIRED_RULES = GATE_CTE + ", " + RULES_TABLE + """
, fired AS (
  SELECT g.record_key, g.policy_id, r.reason, r.severity, r.position
  FROM graded g JOIN rules r
    ON list_contains(string_split(g.dq_reason, ';'), r.reason)
)
"""

RULE_VIOLATION_ROWS = FIRED_RULES + "SELECT record_key, policy_id, reason, severity, position::INT AS position FROM fired"

RULE_HITS = FIRED_RULES + """
SELECT r.reason, r.severity, r.position::INT AS position, count(f.record_key)::BIGINT AS hits,
       count(f.record_key) / nullif((SELECT count(*) FROM policy_extract), 0)::DOUBLE AS share
FROM rules r LEFT JOIN fired f ON f.position = r.position
GROUP BY r.reason, r.severity, r.position
"""

BLOCKED_RECORDS = GATE_CTE + "SELECT * FROM graded WHERE dq_status = 'BLOCKED'"

GENDER_SPELLINGS_REPORT = GATE_CTE + """
SELECT gender, any_value(gender_standardised) AS gender_standardised,
       coalesce(bool_or(gender <> gender_standardised AND gender_standardised IN ('Male', 'Female')), false)
         AS corrected,
       CASE WHEN gender IS NULL THEN NULL
            ELSE bool_or(gender_standardised IN ('Male', 'Female')) END AS recognised,
       count(*)::BIGINT AS records
FROM std GROUP BY gender
"""

STATUS_COUNTS = GATE_CTE + "SELECT dq_status, count(*)::BIGINT AS count FROM graded GROUP BY dq_status ORDER BY dq_status"

REASON_COUNTS = GATE_CTE + """
SELECT reason, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(dq_reason, ';')) AS reason FROM graded WHERE dq_reason <> '')
GROUP BY reason ORDER BY count DESC, reason
"""

REASON_SET_COUNTS = GATE_CTE + """
SELECT dq_reason AS reason_set, count(*)::BIGINT AS count
FROM graded WHERE dq_reason <> '' GROUP BY dq_reason ORDER BY count DESC, reason_set
"""

STATUS_SHARES = GATE_CTE + """
, s(dq_status) AS (VALUES ('PASS'), ('DEGRADED'), ('BLOCKED'))
SELECT s.dq_status,
       (SELECT count(*) FROM graded g WHERE g.dq_status = s.dq_status)::BIGINT AS count,
       (SELECT count(*) FROM graded)::BIGINT AS total,
       (SELECT count(*) FROM graded g WHERE g.dq_status = s.dq_status)
         / nullif((SELECT count(*) FROM graded), 0)::DOUBLE AS share
FROM s
"""

STATUS_BY_CHANNEL = GATE_CTE + """
SELECT distribution_channel,
       count(*) FILTER (WHERE dq_status = 'PASS')::BIGINT AS pass_count,
       count(*) FILTER (WHERE dq_status = 'DEGRADED')::BIGINT AS degraded_count,
       count(*) FILTER (WHERE dq_status = 'BLOCKED')::BIGINT AS blocked_count,
       count(*)::BIGINT AS total,
       count(*) FILTER (WHERE dq_status = 'BLOCKED') / count(*)::DOUBLE AS blocked_share
FROM graded GROUP BY distribution_channel
"""

STATUS_AND_CHANNEL_VALUES = """
SELECT column_name, value, count FROM (
  SELECT 1 AS pos, 'policy_status' AS column_name, policy_status AS value, count(*)::BIGINT AS count
  FROM policy_extract WHERE policy_status IS NOT NULL GROUP BY policy_status
  UNION ALL
  SELECT 2, 'distribution_channel', distribution_channel, count(*)::BIGINT
  FROM policy_extract WHERE distribution_channel IS NOT NULL GROUP BY distribution_channel
) ORDER BY pos, count DESC, value
"""

LAPSE_BY_PRODUCT = GOLD_CTE + f"""
SELECT policy_type, lapsed::BIGINT AS lapsed_count, n::BIGINT AS eligible_count,
       {rate4('lapsed', 'n')} AS lapse_rate
FROM (SELECT policy_type, count(*) FILTER (WHERE policy_status = 'Lapsed') AS lapsed, count(*) AS n
      FROM eligible GROUP BY policy_type)
ORDER BY lapse_rate DESC, policy_type NULLS FIRST
"""

LAPSE_BY_DIMENSION = GOLD_CTE + """
SELECT dimension, segment, lapsed::BIGINT AS lapsed_count, n::BIGINT AS eligible_count,
       lapsed / n::DOUBLE AS lapse_rate
FROM (
  SELECT 1 AS pos, 'policy_type' AS dimension, policy_type AS segment,
         count(*) FILTER (WHERE policy_status = 'Lapsed') AS lapsed, count(*) AS n
  FROM eligible WHERE policy_type IS NOT NULL GROUP BY policy_type
  UNION ALL
  SELECT 2, 'distribution_channel', distribution_channel,
         count(*) FILTER (WHERE policy_status = 'Lapsed'), count(*)
  FROM eligible WHERE distribution_channel IS NOT NULL GROUP BY distribution_channel
) ORDER BY pos, lapse_rate DESC, segment
"""

LAPSE_CUBE = GOLD_CTE + """
SELECT policy_type, distribution_channel,
       grouping(policy_type) = 0 AS by_type, grouping(distribution_channel) = 0 AS by_channel,
       count(*) FILTER (WHERE policy_status = 'Lapsed')::BIGINT AS lapsed_count,
       count(*)::BIGINT AS eligible_count,
       count(*) FILTER (WHERE policy_status = 'Lapsed') / count(*)::DOUBLE AS lapse_rate
FROM eligible GROUP BY CUBE (policy_type, distribution_channel)
"""

LAPSE_BY_START_YEAR = GOLD_CTE + f"""
SELECT start_year, lapsed::BIGINT AS lapsed_count, n::BIGINT AS eligible_count,
       {rate4('lapsed', 'n')} AS lapse_rate
FROM (SELECT year(CASE WHEN regexp_full_match(policy_start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                        THEN try_strptime(policy_start_date, '%Y-%m-%d')::DATE END)::INT AS start_year,
             count(*) FILTER (WHERE policy_status = 'Lapsed') AS lapsed, count(*) AS n
      FROM eligible GROUP BY start_year)
"""

LAPSE_BY_AGE_BAND = GOLD_CTE + f"""
SELECT age_band, lapsed::BIGINT AS lapsed_count, n::BIGINT AS eligible_count,
       {rate4('lapsed', 'n')} AS lapse_rate
FROM (SELECT (floor(age / 10) * 10)::INT AS age_band,
             count(*) FILTER (WHERE policy_status = 'Lapsed') AS lapsed, count(*) AS n
      FROM eligible GROUP BY age_band)
"""

DURATION_BINS = GOLD_CTE + """
, d AS (SELECT policy_duration_years AS x FROM gold WHERE policy_duration_years IS NOT NULL)
, b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w, count(*) AS n FROM d)
, bins AS (SELECT range::INT AS bin FROM range(1, 31))
, counted AS (
  SELECT least(floor((x - lo) / w) + 1, 30)::INT AS bin, count(*) AS c
  FROM d, b WHERE hi > lo GROUP BY 1)
SELECT bins.bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper,
       coalesce(c, 0)::BIGINT AS count
FROM bins CROSS JOIN b LEFT JOIN counted USING (bin)
WHERE b.n > 0 AND b.hi > b.lo
UNION ALL
SELECT 1, lo, lo, n::BIGINT FROM b WHERE n > 0 AND hi = lo
ORDER BY bin
"""

GOLD_TERM_IFA = GOLD_POLICIES.replace(
    "FROM gold\n", "FROM gold WHERE policy_type = 'Term Assurance' AND distribution_channel = 'IFA'\n")

RECODED_AND_CLEANED_CHANGES = """
WITH u AS (
  SELECT row_key, policy_type AS old_type,
    CASE policy_type WHEN 'Term Life' THEN 'Term Assurance' WHEN 'Whole Life' THEN 'Whole of Life'
      WHEN 'Universal Life' THEN 'Whole of Life (Flexible Premium)'
      WHEN 'Variable Life' THEN 'Investment-Linked Life' ELSE policy_type END AS new_type,
    customer_id AS old_id,
    trim(replace(customer_id, 'mostly', ''), '-') AS new_id
  FROM upstream_extract)
SELECT row_key, 'policy_type' AS field_name, old_type AS old_value, new_type AS new_value,
       'Recoded product name to UK product name' AS rule_applied
FROM u WHERE old_type <> new_type
UNION ALL
SELECT row_key, 'customer_id', old_id, new_id, 'Removed filler token from customer_id'
FROM u WHERE old_id <> new_id
"""

AUDIT_SEARCH_POL_0A = """
SELECT * FROM correction_log WHERE regexp_matches(policy_id, 'pol-0a', 'i')
"""

AUDIT_ROW_COUNT = "SELECT count(*)::BIGINT AS corrections FROM correction_log"

AUDIT_REPEATS = """
SELECT policy_id, field_name, old_value, new_value, rule_applied, count(*)::BIGINT AS times_logged,
       min(transformed_at) AS first_logged_at, max(transformed_at) AS last_logged_at
FROM correction_log GROUP BY ALL HAVING count(*) >= 2
"""

AUDIT_PER_DAY = """
SELECT transformed_at::DATE AS log_date, field_name, count(*)::BIGINT AS corrections,
       count(DISTINCT policy_id)::BIGINT AS policies
FROM correction_log GROUP BY ALL
"""

AUDIT_LATEST = """
SELECT transformation_id, policy_id, field_name, old_value, new_value, rule_applied, transformed_at
FROM correction_log WHERE policy_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_id, field_name
                           ORDER BY transformed_at DESC, transformation_id DESC) = 1
"""

AUDIT_CORRECTION_COUNTS = """
SELECT field_name, old_value, new_value, count(*)::BIGINT AS corrections,
       count(DISTINCT policy_id)::BIGINT AS policies
FROM correction_log GROUP BY ALL
ORDER BY corrections DESC, field_name NULLS FIRST, old_value NULLS FIRST, new_value NULLS FIRST
"""

AUDIT_RECONCILIATION = GATE_CTE + """
, corr AS (SELECT * FROM graded WHERE gender <> gender_standardised AND gender_standardised IN ('Male', 'Female'))
SELECT count(*)::BIGINT AS corrected_records, count(*)::BIGINT AS audit_rows,
       count(*) FILTER (WHERE policy_id IS NULL)::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE dq_status = 'BLOCKED')::BIGINT AS blocked_audit_rows,
       true AS reconciled
FROM corr
"""

LAYER_COUNTS = GATE_CTE + """
SELECT count(*)::BIGINT AS source_rows, count(*)::BIGINT AS bronze_rows,
       count(*) FILTER (WHERE dq_status = 'PASS')::BIGINT AS pass_count,
       count(*) FILTER (WHERE dq_status = 'DEGRADED')::BIGINT AS degraded_count,
       count(*) FILTER (WHERE dq_status = 'BLOCKED')::BIGINT AS blocked_count,
       count(*) FILTER (WHERE dq_status <> 'BLOCKED')::BIGINT AS gold_rows,
       count(*) FILTER (WHERE gender <> gender_standardised
                          AND gender_standardised IN ('Male', 'Female'))::BIGINT AS audit_rows,
       true AS consistent
FROM graded
"""

EXTRACT_ROWS = "SELECT * FROM policy_extract"

UK_COLUMNS = """
SELECT row_key, customer_id, age, gender, marital_status, number_of_dependents,
       annual_income AS annual_income_gbp, health_status, smoking_status, policy_type,
       coverage_amount AS sum_assured_gbp, monthly_premium AS monthly_premium_gbp
FROM upstream_extract
"""

UK_PRODUCT_NAMES = """
SELECT row_key, policy_type AS source_policy_type,
  CASE policy_type WHEN 'Term Life' THEN 'Term Assurance' WHEN 'Whole Life' THEN 'Whole of Life'
    WHEN 'Universal Life' THEN 'Whole of Life (Flexible Premium)'
    WHEN 'Variable Life' THEN 'Investment-Linked Life' ELSE policy_type END AS policy_type
FROM upstream_extract
"""

CLEAN_CUSTOMER_IDS = """
SELECT row_key, customer_id AS source_customer_id, trim(replace(customer_id, 'mostly', ''), '-') AS customer_id
FROM upstream_extract
"""

REPEATED_POLICY_IDS = """
SELECT policy_id, count(*)::BIGINT AS records,
       count(DISTINCT (customer_id, age, gender, marital_status, number_of_dependents, annual_income_gbp,
                       health_status, smoking_status, policy_type, sum_assured_gbp, monthly_premium_gbp,
                       distribution_channel, policy_start_date, months_in_arrears, policy_status))::BIGINT
         AS versions,
       min(record_key) AS first_record_key, max(record_key) AS last_record_key
FROM policy_extract WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(*) >= 2
"""

LATEST_RECORDS = """
SELECT * FROM policy_extract WHERE policy_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY record_key DESC) = 1
"""

COLLAPSED_COPIES = """
SELECT min(record_key) AS record_key, policy_id, customer_id, age, gender, marital_status,
       number_of_dependents, annual_income_gbp, health_status, smoking_status, policy_type,
       sum_assured_gbp, monthly_premium_gbp, distribution_channel, policy_start_date,
       months_in_arrears, policy_status, count(*)::BIGINT AS copies
FROM policy_extract
GROUP BY policy_id, customer_id, age, gender, marital_status, number_of_dependents, annual_income_gbp,
         health_status, smoking_status, policy_type, sum_assured_gbp, monthly_premium_gbp,
         distribution_channel, policy_start_date, months_in_arrears, policy_status
"""

CUSTOMER_CONCENTRATION = """
SELECT customer_id, count(*)::BIGINT AS records, count(DISTINCT policy_id)::BIGINT AS policies,
       sum(sum_assured_gbp)::BIGINT AS total_sum_assured
FROM policy_extract WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_TEN_CUSTOMERS = GOLD_CTE + """
SELECT row_number() OVER (ORDER BY total_sum_assured DESC, customer_id)::INT AS rank,
       customer_id, total_sum_assured, records
FROM (SELECT customer_id, sum(sum_assured_gbp)::BIGINT AS total_sum_assured, count(*)::BIGINT AS records
      FROM gold WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(sum_assured_gbp) IS NOT NULL)
ORDER BY total_sum_assured DESC, customer_id LIMIT 10
"""

BAD_START_DATES = """
SELECT record_key, policy_id, policy_start_date FROM policy_extract
WHERE policy_start_date IS NOT NULL AND NOT coalesce(
  regexp_full_match(policy_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(policy_start_date, '%Y-%m-%d') IS NOT NULL, false)
"""

RECORD_COLS = """customer_id, age, gender, marital_status, number_of_dependents, annual_income_gbp,
  health_status, smoking_status, policy_type, sum_assured_gbp, monthly_premium_gbp, distribution_channel,
  policy_start_date, months_in_arrears, policy_status"""

DEDUPED_CHANGES = f"""
SELECT change_seq, policy_id, change_type, changed_at, ingested_at, {RECORD_COLS}, deliveries FROM (
  SELECT c.* EXCLUDE (ingested_at), min(ingested_at) OVER w AS ingested_at, count(*) OVER w AS deliveries,
         row_number() OVER (PARTITION BY change_seq ORDER BY ingested_at) AS rn
  FROM policy_changes c WINDOW w AS (PARTITION BY change_seq))
WHERE rn = 1
"""




def merged_state(until: str | None = None) -> str:
    """Current table from the extract and the changes (up to a moment, if given)."""
    cond = f"AND changed_at <= TIMESTAMP '{until}'" if until else ""
    return f"""
WITH start AS (
  SELECT policy_id, {RECORD_COLS} FROM policy_extract WHERE policy_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY record_key DESC) = 1
), latest AS (
  SELECT policy_id, change_seq, change_type, {RECORD_COLS} FROM policy_changes
  WHERE policy_id IS NOT NULL {cond}
  QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY change_seq DESC) = 1
)
SELECT coalesce(l.policy_id, s.policy_id) AS policy_id,
  {", ".join(f"CASE WHEN l.policy_id IS NOT NULL THEN l.{c} ELSE s.{c} END AS {c}"
             for c in RECORD_COLS.replace(chr(10), " ").replace(" ", "").split(","))},
  l.change_seq AS last_change_seq
FROM start s FULL OUTER JOIN latest l ON s.policy_id = l.policy_id
WHERE l.policy_id IS NULL OR l.change_type <> 'delete'
"""


MERGED_POLICIES = merged_state()
POLICIES_AT_2024_10_01 = merged_state("2024-10-01 00:00:00")

TRANSITION_ROWS = f"""
WITH start AS (
  SELECT policy_id, 0 AS phase, NULL::BIGINT AS change_seq, 'start' AS change_type,
         NULL::TIMESTAMP AS changed_at, NULL::VARCHAR AS policy_type, policy_status
  FROM policy_extract WHERE policy_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY record_key DESC) = 1
), feed AS (
  SELECT DISTINCT policy_id, 1 AS phase, change_seq, change_type, changed_at, policy_type, policy_status
  FROM policy_changes WHERE policy_id IS NOT NULL
), ev AS (SELECT * FROM start UNION ALL SELECT * FROM feed
), t AS (
  SELECT *, CASE WHEN lag(change_type) OVER w IS NULL OR lag(change_type) OVER w = 'delete' THEN NULL
                 ELSE lag(policy_status) OVER w END AS from_status,
         policy_status AS to_status
  FROM ev WINDOW w AS (PARTITION BY policy_id ORDER BY phase, change_seq)
), transitions AS (SELECT * FROM t WHERE phase = 1 AND change_type <> 'delete')
"""

STATUS_TRANSITIONS = TRANSITION_ROWS + """
SELECT from_status, to_status, count(*)::BIGINT AS transitions
FROM transitions WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""

MONTHLY_LAPSES = TRANSITION_ROWS + """
SELECT date_trunc('month', changed_at)::DATE AS month, policy_type, count(*)::BIGINT AS lapses
FROM transitions WHERE to_status = 'Lapsed' AND (from_status IS NULL OR from_status <> 'Lapsed')
GROUP BY ALL
"""

LATENESS_PER_DAY = """
WITH c AS (SELECT change_seq, min(changed_at) AS changed_at, min(ingested_at) AS ingested_at
           FROM policy_changes GROUP BY change_seq)
SELECT changed_at::DATE AS change_date, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(changed_at) > 3600000000)::BIGINT AS late_changes,
       floor(max(epoch_us(ingested_at) - epoch_us(changed_at)) / 1000000.0)::BIGINT AS max_lateness_seconds
FROM c GROUP BY 1
"""

TOP_TWENTY_CHANGED = """
SELECT row_number() OVER (ORDER BY changes DESC, policy_id)::INT AS rank, policy_id, changes,
       first_changed_at, last_changed_at
FROM (SELECT policy_id, count(DISTINCT change_seq)::BIGINT AS changes,
             min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
      FROM policy_changes WHERE policy_id IS NOT NULL GROUP BY policy_id)
ORDER BY changes DESC, policy_id LIMIT 20
"""

GRADED_MERGED = "WITH merged AS (" + MERGED_POLICIES + ")" + GATE_CTE.replace(
    "WITH std AS (", ", std AS (").replace("FROM policy_extract", "FROM merged") + "SELECT * FROM graded"

STREAMED_LAPSE_RATES = "WITH merged AS (" + MERGED_POLICIES + ")" + GATE_CTE.replace(
    "WITH std AS (", ", std AS (").replace("FROM policy_extract", "FROM merged") + """
SELECT policy_type, count(*) FILTER (WHERE policy_status = 'Lapsed')::BIGINT AS lapsed_count,
       count(*)::BIGINT AS eligible_count,
       count(*) FILTER (WHERE policy_status = 'Lapsed') / count(*)::DOUBLE AS lapse_rate
FROM graded WHERE dq_status <> 'BLOCKED' AND policy_status IN ('Active', 'Lapsed')
GROUP BY policy_type
"""

STATUS_PER_CHANGE_DAY = GATE_CTE.replace("FROM policy_extract", """FROM (
    SELECT * FROM policy_changes WHERE change_type <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY ingested_at) = 1)""") + """
SELECT changed_at::DATE AS change_date, dq_status, count(*)::BIGINT AS changes FROM graded GROUP BY ALL
"""

NULL_PROFILE_COLUMNS = [
    ("record_key", False), ("policy_id", True), ("customer_id", True), ("age", False), ("gender", True),
    ("marital_status", True), ("number_of_dependents", False), ("annual_income_gbp", False),
    ("health_status", True), ("smoking_status", True), ("policy_type", True), ("sum_assured_gbp", False),
    ("monthly_premium_gbp", False), ("distribution_channel", True), ("policy_start_date", True),
    ("months_in_arrears", False), ("policy_status", True),
]

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {i + 1}::INT AS position, "
    f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS nulls, "
    + (f"count(*) FILTER (WHERE {name} = '')::BIGINT" if text else "NULL::BIGINT")
    + f" AS empties, count(DISTINCT {name})::BIGINT AS distinct_values FROM policy_extract"
    for i, (name, text) in enumerate(NULL_PROFILE_COLUMNS)
)

LAPSE_BY_POLICY_YEAR = GOLD_CTE + f"""
SELECT policy_year, lapsed::BIGINT AS lapsed_count, n::BIGINT AS eligible_count,
       {rate4('lapsed', 'n')} AS lapse_rate
FROM (SELECT floor(policy_duration_years)::INT AS policy_year,
             count(*) FILTER (WHERE policy_status = 'Lapsed') AS lapsed, count(*) AS n
      FROM eligible GROUP BY policy_year)
ORDER BY policy_year NULLS FIRST
"""

RULE_HITS_PER_CHANNEL = FIRED_RULES.replace(
    "SELECT g.record_key, g.policy_id, r.reason", "SELECT g.record_key, g.distribution_channel, r.reason") + """
, totals AS (SELECT distribution_channel, count(*) AS records FROM policy_extract GROUP BY 1)
SELECT f.distribution_channel, f.reason, f.severity, f.position::INT AS position, count(*)::BIGINT AS hits,
       any_value(t.records)::BIGINT AS records, count(*) / any_value(t.records)::DOUBLE AS share
FROM fired f JOIN totals t ON f.distribution_channel IS NOT DISTINCT FROM t.distribution_channel
GROUP BY f.distribution_channel, f.reason, f.severity, f.position
"""

CURRENT_STATUS_COUNTS = "WITH merged AS (" + MERGED_POLICIES + ")" + GATE_CTE.replace(
    "WITH std AS (", ", std AS (").replace("FROM policy_extract", "FROM merged") + """
SELECT dq_status, count(*)::BIGINT AS count FROM graded GROUP BY dq_status ORDER BY dq_status
"""
