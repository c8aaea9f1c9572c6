"""Histories, lapse experience and summaries against reference SQL and plain computations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordgate.operators import history, model, summaries
from recordgate.operators.running import Running, with_running
from recordgate.plans import book_queries as q
from recordgate.plans import history_sql as sql
from recordgate.plans import queries
from tests.conftest import tables
from tests.sql_check import assert_same, duck

CASES = [
    (q.policy_history, sql.POLICY_VERSIONS),
    (q.lapse_experience_study, sql.EXPERIENCE_STUDY),
    (q.lapse_survival_curve, sql.SURVIVAL_CURVE),
    (q.correction_context, sql.CORRECTIONS_IN_CONTEXT),
    (q.replacement_policies, sql.LAPSES_REPLACED),
    (q.rule_change_rehearsal, sql.RULES_COMPARED),
    (q.change_bursts, sql.CHANGE_BURSTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, reference):
    assert_same(query(spark, tables(folder)), duck(tables(folder)), reference)


def test_running_values_of_a_busy_key_do_not_depend_on_the_slices(spark):
    rng = random.Random(11)
    rows = [("busy" if k % 3 else f"k{rng.randrange(40)}", k, rng.choice([None, rng.randrange(100)])) for k in range(600)]
    expected = {}
    for key, k, _ in rows:
        mine = [r for r in rows if r[0] == key]
        upto, after = ([v for _, j, v in mine if v is not None and keep(j)] for keep in (lambda j: j <= k, lambda j: j > k))
        expected[k] = (sum(upto) if upto else None, max(upto, default=None), min(after, default=None))
    df = spark.createDataFrame(rows, "key string, at int, v int")
    values = {"total": Running(F.col("v"), "sum"), "most": Running(F.col("v"), "max"), "least_after": Running(F.col("v"), "min", after=True)}
    for width in (1, 50, 1000):
        found = with_running(df, "key", ["at"], F.floor(F.col("at") / width), values).collect()
        assert {r["at"]: (r.total, r.most, r.least_after) for r in found} == expected


def test_histories_of_busy_policies_do_not_depend_on_the_slices(spark):
    source, feed = queries.extract(spark, tables("odd")), queries.policy_changes(spark, tables("odd"))
    events = history.policy_events(source, feed)
    whole, cut = history.policy_versions(events), history.policy_versions(events, slice_width=40)
    assert whole.exceptAll(cut).isEmpty() and cut.exceptAll(whole).isEmpty()
    log = queries.correction_log(spark, tables("odd"))
    whole, cut = (history.records_at(log, "transformed_at", source, feed, rows) for rows in (10**6, 100))
    assert whole.exceptAll(cut).isEmpty() and cut.exceptAll(whole).isEmpty()


def test_open_versions_are_the_current_policies(spark):
    record = [f"{c}" for c in queries.changes.RECORD_COLUMNS]
    current = q.policy_history(spark, tables("odd")).where("valid_to is null").select("policy_id", *record, F.col("change_seq").alias("last_change_seq"))
    merged = queries.policy_change_merge(spark, tables("odd"))
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_auc_is_close_to_the_share_of_ordered_pairs(spark):
    rng = np.random.default_rng(2)
    p = np.round(rng.random(3000) ** 3, 3) * 0.98 + 0.01
    lapsed = rng.random(3000) < p
    rows = [("a", float(x), bool(y)) for x, y in zip(p, lapsed)] + [(None, 0.3, False), ("one", 0.5, True)]
    found = {r.g: r for r in model.monitor(spark.createDataFrame(rows, "g string, lapse_probability double, is_lapsed boolean"), "g").collect()}
    up, down = p[lapsed][:, None], p[~lapsed][None]
    assert abs(found["a"].auc - ((up > down).mean() + (up == down).mean() / 2)) < 1e-6
    assert (found["a"].policies, found["a"].lapsed_count) == (3000, lapsed.sum()) and abs(found["a"].mean_probability - p.mean()) < 1e-12
    assert found[None].auc is None and found["one"].auc is None and found["one"].lapse_rate == 1


def test_monitor_covers_every_changed_policy_at_risk(spark):
    found = {r.policy_type: r for r in q.lapse_model_monitor(spark, tables("sf0.01")).collect()}
    expected = duck(tables("sf0.01")).sql(queries_sql() + """
        SELECT policy_type, count(*), count(*) FILTER (WHERE policy_status = 'Lapsed') FROM graded
        WHERE last_change_seq IS NOT NULL AND dq_status <> 'BLOCKED' AND policy_status IN ('Active', 'Lapsed') GROUP BY 1""").fetchall()
    assert {k: (r.policies, r.lapsed_count) for k, r in found.items()} == {k: (n, m) for k, n, m in expected}
    assert all(0 < r.mean_probability < 1 and (r.auc is None or 0 <= r.auc <= 1) for r in found.values())


def queries_sql() -> str:
    from recordgate.plans import reference_sql
    return reference_sql.GRADED_MERGED.removesuffix("SELECT * FROM graded")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holder_overlap_is_close_to_exact_counts(spark, folder):
    con = duck(tables(folder))
    con.execute("CREATE VIEW h AS SELECT DISTINCT policy_type AS t, customer_id AS c FROM policy_extract WHERE policy_type IS NOT NULL")
    exact = {(a, b): rest for a, b, *rest in con.sql("""
        SELECT x.t, y.t, (SELECT count(c) FROM h WHERE t = x.t), (SELECT count(c) FROM h WHERE t = y.t),
               (SELECT count(DISTINCT c) FROM h WHERE t IN (x.t, y.t)), (SELECT count(*) FROM h a JOIN h b USING (c) WHERE a.t = x.t AND b.t = y.t)
        FROM (SELECT DISTINCT t FROM h) x, (SELECT DISTINCT t FROM h) y WHERE x.t < y.t""").fetchall()}
    found = {(r.type_a, r.type_b): list(r)[2:] for r in q.holder_overlap(spark, tables(folder)).collect()}
    assert found == exact  # these tables have fewer holders than a summary counts exactly


def test_large_holder_summaries_stay_within_the_stated_error(spark):
    rows = spark.range(900_000).select(F.when(F.col("id") < 600_000, "a").otherwise("b").alias("policy_type"),
                                       (F.col("id") % 700_000).cast("string").alias("customer_id"))
    (found,) = summaries.holder_overlap(summaries.holder_summaries(rows)).collect()
    for estimate, exact in zip(found[2:], (600_000, 300_000, 700_000, 200_000)):
        assert abs(estimate - exact) <= 0.01 * 700_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_drift_is_close_to_exact_distances(spark, folder):
    found = {(r.delivery_date, r.column_name): r for r in q.delivery_drift(spark, tables(folder)).collect()}
    rows = duck(tables(folder)).sql("SELECT DISTINCT ON (change_seq) ingested_at::DATE AS day, * FROM policy_changes ORDER BY change_seq, ingested_at").df()
    rows = rows[rows.change_type != "delete"]
    days = sorted(rows.day.unique())
    assert len(found) == 6 * len(days)
    for column in q.DELIVERED_NUMBERS:
        for day in days[::9]:
            new, old = (rows[of][column] for of in (rows.day == day, rows.day < day))
            r = found[day.date(), column]
            assert (r.records, r.missing) == (len(new), new.isna().sum())
            a, b = np.sort(new.dropna().astype(float)), np.sort(old.dropna().astype(float))
            if not len(a) or not len(b):
                assert r.distance is None
                continue
            x = np.concatenate([a, b])
            exact = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
            assert abs(r.distance - exact) <= 0.01
