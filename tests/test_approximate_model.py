"""Approximate profiles within their stated error, and lapse-model calibration."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordgate.operators import approximate, model
from recordgate.plans import queries as q
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, folder):
    extract = q.extract(spark, tables(folder))
    got = {r.policy_type: (r.records, r.distinct_customers)
           for r in approximate.distinct_per_group(extract, "policy_type", "customer_id").collect()}
    exact = {r.policy_type: (r.records, r.d) for r in extract.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("customer_id").alias("d")).collect()}
    assert set(got) == set(exact)
    for key, (records, d) in exact.items():
        assert got[key][0] == records
        if d < 100:
            assert got[key][1] == d
        else:
            assert abs(got[key][1] - d) <= 0.05 * d


def test_quantiles_within_rank_error(spark):
    gold = q.gold(spark, tables("sf0.01"))
    res = approximate.quantiles_per_group(gold, "policy_type", "policy_duration_years",
                                          [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]).collect()
    for r in res:
        values = sorted(x.v for x in gold.where(F.col("policy_type").eqNullSafe(r.policy_type))
                        .select(F.col("policy_duration_years").alias("v")).where("v IS NOT NULL").collect())
        n = len(values)
        assert r.durations == n
        for frac, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = r[name]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo <= hi, "returned value must occur in the group"
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_frequent_values_bounds(spark):
    extract = q.extract(spark, tables("odd"))
    cols = ["gender", "health_status", "policy_type", "distribution_channel", "policy_status"]
    got = {(r.column_name, r.value): r.approx_count for r in approximate.frequent_values(extract, cols).collect()}
    n = extract.count()
    for c in cols:
        for r in extract.where(F.col(c).isNotNull()).groupBy(c).count().collect():
            share = r["count"] / n
            key = (c, r[c])
            if share >= 0.01:
                assert key in got and abs(got[key] - r["count"]) <= 0.001 * n
            if share < 0.009:
                assert key not in got


def test_lapse_model_is_calibrated_and_repeatable(spark):
    scored = q.lapse_model_train(spark, tables("sf0.01"))
    rows = scored.join(q.gold(spark, tables("sf0.01")).select("record_key", "policy_type"), "record_key")
    stats = rows.agg(F.avg("lapse_probability").alias("p"), F.avg(F.col("is_lapsed").cast("double")).alias("y"),
                     F.min("lapse_probability").alias("lo"), F.max("lapse_probability").alias("hi"),
                     F.count(F.lit(1)).alias("n")).first()
    training = model.training_rows(q.gold(spark, tables("sf0.01")))
    assert stats.n == training.count()
    assert abs(stats.p - stats.y) <= 0.005
    assert 0 < stats.lo and stats.hi < 1
    for r in rows.groupBy("policy_type").agg(
            F.count(F.lit(1)).alias("n"), F.avg("lapse_probability").alias("p"),
            F.avg(F.col("is_lapsed").cast("double")).alias("y")).where("n >= 1000").collect():
        assert abs(r.p - r.y) <= 0.01, r.policy_type
    again = q.lapse_model_train(spark, tables("sf0.01"))
    diff = scored.join(again.withColumnRenamed("lapse_probability", "p2"), ["record_key", "is_lapsed"]).where(
        F.abs(F.col("lapse_probability") - F.col("p2")) > 1e-9)
    assert diff.count() == 0
    ranked = q.lapse_model_score(spark, tables("sf0.01")).collect()
    assert len(ranked) == q.gold(spark, tables("sf0.01")).where("policy_status = 'Active'").count()
    assert ranked == sorted(ranked, key=lambda r: (-r.lapse_probability, r.record_key))
    q.lapse_model_train(spark, tables("odd"))
    assert q.lapse_model_score(spark, tables("sf0.01")).collect() == ranked


def test_health_notes_are_one_category(spark):
    gold = q.gold(spark, tables("sf0.01"))
    labels = gold.select(model._category("health_status")).distinct().collect()
    assert {r[0] for r in labels} == {"=Excellent", "=Good", "=Fair", "other", "NULL"}
