"""Reference SQL (DuckDB dialect) for the queries over the policy book's history.

Written the plain way: windows over whole policies, and joins of all pairs and days.
"""

from recordgate.plans.reference_sql import GATE_CTE, RECORD_COLS, TRANSITION_ROWS

EVENTS_CTE = f"""
WITH ev AS (
  SELECT * FROM (SELECT policy_id, NULL::BIGINT AS change_seq, 'start' AS change_type, NULL::TIMESTAMP AS changed_at, {RECORD_COLS}
    FROM policy_extract WHERE policy_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY record_key DESC) = 1)
  UNION ALL
  SELECT DISTINCT policy_id, change_seq, change_type, changed_at, {RECORD_COLS} FROM policy_changes WHERE policy_id IS NOT NULL
)
"""

POLICY_VERSIONS = EVENTS_CTE + f"""
SELECT policy_id, (row_number() OVER (PARTITION BY policy_id ORDER BY change_seq NULLS FIRST))::INT AS version,
       change_seq, valid_from, valid_to, {RECORD_COLS}
FROM (SELECT *, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY policy_id ORDER BY change_seq NULLS FIRST) AS valid_to FROM ev)
WHERE change_type <> 'delete'
"""

# Times in microseconds since 1970; a year has 365.25 days.
RISK_CTE = EVENTS_CTE + GATE_CTE.replace("WITH std AS (", ", std AS (").replace("FROM policy_extract", "FROM ev") + """
, seen AS (
  SELECT *, dq_status <> 'BLOCKED' AND policy_status = 'Active' AS active,
    coalesce(lead(change_type <> 'delete' AND dq_status <> 'BLOCKED' AND policy_status = 'Lapsed') OVER w, false) AS lapses,
    epoch_us(changed_at) AS from_us, epoch_us(lead(changed_at) OVER w) AS to_us,
    CASE WHEN regexp_full_match(policy_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN epoch_us(try_strptime(policy_start_date, '%Y-%m-%d')) END AS born
  FROM graded WINDOW w AS (PARTITION BY policy_id ORDER BY change_seq NULLS FIRST)
), period AS (SELECT epoch_us(TIMESTAMP '2024-07-01') AS p0, epoch_us(TIMESTAMP '2025-01-01') AS p1
), risk AS (
  SELECT policy_id, policy_type, born, greatest(from_us, p0, born) AS a, least(to_us, p1) AS b,
         lapses AND to_us >= p0 AND to_us < p1 AND to_us >= born AS lapsed, to_us
  FROM seen, period WHERE active AND born IS NOT NULL AND change_type <> 'delete'
)
"""

EXPERIENCE_STUDY = RISK_CTE + """
, parts AS (
  SELECT policy_type, y::INT AS policy_year, least(b, born + (y + 1) * 31557600000000) - greatest(a, born + y * 31557600000000) AS us, 0 AS lapse
  FROM risk, range(0, 40) t(y) WHERE a < b AND born + y * 31557600000000 < b AND born + (y + 1) * 31557600000000 > a
  UNION ALL
  SELECT policy_type, ((to_us - born) // 31557600000000)::INT, 0, 1 FROM risk WHERE lapsed
)
SELECT policy_type, policy_year, sum(lapse)::BIGINT AS lapses, sum(us) / 31557600000000.0::DOUBLE AS exposure_years,
       sum(lapse) / nullif(sum(us) / 31557600000000.0::DOUBLE, 0) AS lapse_rate
FROM parts GROUP BY ALL
"""

SURVIVAL_CURVE = RISK_CTE + """
, lapse_days AS (SELECT DISTINCT policy_id, policy_type, (to_us - born) // 86400000000 AS d FROM risk WHERE lapsed
), days AS (SELECT policy_type, d, count(*) AS lapses FROM lapse_days GROUP BY ALL
), exposed AS (
  SELECT days.policy_type, days.d, risk.policy_id FROM days JOIN risk ON days.policy_type IS NOT DISTINCT FROM risk.policy_type
    AND a < b AND (a - born) // 86400000000 <= d AND (b - 1 - born) // 86400000000 >= d
  UNION SELECT policy_type, d, policy_id FROM lapse_days
), counted AS (
  SELECT days.policy_type, days.d, count(*) AS at_risk, any_value(lapses) AS lapses
  FROM days JOIN exposed e ON days.policy_type IS NOT DISTINCT FROM e.policy_type AND days.d = e.d GROUP BY ALL
)
SELECT policy_type, d::INT AS duration_days, at_risk::BIGINT AS at_risk, lapses::BIGINT AS lapses,
       product(1 - lapses / at_risk) OVER (PARTITION BY policy_type ORDER BY d) AS survival
FROM counted
"""

CORRECTIONS_IN_CONTEXT = EVENTS_CTE + f"""
, held AS (
  SELECT l.transformation_id, arg_max(ev, coalesce(ev.change_seq, -1)) AS e
  FROM correction_log l JOIN ev ON ev.policy_id = l.policy_id AND (ev.changed_at IS NULL OR ev.changed_at <= l.transformed_at)
  GROUP BY ALL
)
SELECT l.*, coalesce(e.change_type <> 'delete', false) AS in_book, e.change_seq AS last_change_seq,
  {", ".join(f"e.{c} AS {c}" for c in RECORD_COLS.replace(chr(10), " ").replace(" ", "").split(","))}
FROM correction_log l LEFT JOIN (SELECT * FROM held WHERE e.change_type <> 'delete') USING (transformation_id)
"""

LAPSES_REPLACED = TRANSITION_ROWS.replace("policy_type, policy_status\n  FROM policy_changes", "policy_type, policy_status, customer_id\n  FROM policy_changes").replace(
    "NULL::VARCHAR AS policy_type, policy_status", "NULL::VARCHAR AS policy_type, policy_status, NULL::VARCHAR AS customer_id") + """
, fresh AS (
  SELECT policy_id, change_seq, changed_at, customer_id FROM policy_changes
  WHERE change_type <> 'delete' AND policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policy_extract WHERE policy_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY change_seq) = 1
)
SELECT t.change_seq AS lapse_seq, t.policy_id, t.policy_type, t.customer_id, t.changed_at AS lapsed_at,
       first(n.policy_id ORDER BY n.changed_at, n.change_seq) AS replacement_policy_id, min(n.changed_at) AS replaced_at, count(*)::BIGINT AS replacements
FROM transitions t JOIN fresh n ON n.customer_id = t.customer_id AND n.policy_id <> t.policy_id
  AND n.changed_at > t.changed_at AND n.changed_at <= t.changed_at + INTERVAL 2160 HOURS
WHERE to_status = 'Lapsed' AND (from_status IS NULL OR from_status <> 'Lapsed') GROUP BY ALL
"""

RULES_COMPARED = GATE_CTE + """
, both_sets AS (SELECT *, CASE WHEN age IS NULL OR sum_assured_gbp IS NULL THEN 'BLOCKED' ELSE dq_status END AS proposed FROM graded)
SELECT policy_type, count(*)::BIGINT AS records, count(*) FILTER (WHERE dq_status <> proposed)::BIGINT AS regraded,
  count(*) FILTER (WHERE dq_status = 'BLOCKED')::BIGINT AS current_blocked, count(*) FILTER (WHERE proposed = 'BLOCKED')::BIGINT AS proposed_blocked,
  avg((policy_status = 'Lapsed')::INT) FILTER (WHERE dq_status <> 'BLOCKED' AND policy_status IN ('Active', 'Lapsed')) AS current_lapse_rate,
  avg((policy_status = 'Lapsed')::INT) FILTER (WHERE proposed <> 'BLOCKED' AND policy_status IN ('Active', 'Lapsed')) AS proposed_lapse_rate
FROM both_sets GROUP BY policy_type
"""

CHANGE_BURSTS = """
WITH c AS (
  SELECT DISTINCT change_seq, policy_id, changed_at FROM policy_changes
  WHERE policy_id IS NOT NULL AND ingested_at <= changed_at + INTERVAL 48 HOURS
), s AS (
  SELECT *, coalesce(changed_at - lag(changed_at) OVER w >= INTERVAL 24 HOURS, true)::INT AS begins
  FROM c WINDOW w AS (PARTITION BY policy_id ORDER BY changed_at, change_seq)
), r AS (SELECT *, sum(begins) OVER (PARTITION BY policy_id ORDER BY changed_at, change_seq) AS run FROM s)
SELECT policy_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*)::BIGINT AS changes
FROM r GROUP BY policy_id, run HAVING count(*) >= 3
"""
