"""Source preparation: exact sample sizes, repeatable draws and the stated error bounds."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from recordgate.operators import prepare
from recordgate.plans import life_policy as lp
from recordgate.sources.readers import read_table
from tests.conftest import tables

SEED = 42


@pytest.fixture(scope="module")
def upstream(spark):
    return read_table(spark, tables("sf0.1"), "upstream_extract")


def shares_within(counts: dict, weights: dict, n: int) -> None:
    for value, w in weights.items():
        share = counts.get(value, 0) / n
        assert abs(share - w) <= 5 * math.sqrt(w * (1 - w) / n), (value, share, w)
    assert set(counts) <= set(weights)


def test_clean_identifier_examples(spark):
    df = spark.createDataFrame([("-a-mostly-X--",), ("mostly-abc",), ("abc-mostly",), ("plain",), (None,),
                                ("mosmostlytly",)], "customer_id string")
    got = [r.c for r in df.select(prepare.clean_customer_id(F.col("customer_id")).alias("c")).collect()]
    assert got == ["a--X", "abc", "abc", "plain", None, "mostly"]


def test_recode_exact_match(spark):
    df = spark.createDataFrame([("Term Life",), ("Term Life ",), ("Endowment",), (None,), ("Variable Life",)],
                               "policy_type string")
    got = [r.p for r in df.select(prepare.recode_product(F.col("policy_type")).alias("p")).collect()]
    assert got == ["Term Assurance", "Term Life ", "Endowment", None, "Investment-Linked Life"]


def test_surrogate_key_shape_unique_and_repeatable(spark, upstream):
    ids = upstream.select("row_key", prepare.surrogate_policy_id(SEED, 16).alias("policy_id"))
    again = upstream.repartition(7).select("row_key", prepare.surrogate_policy_id(SEED, 16).alias("policy_id"))
    assert ids.where(~F.col("policy_id").rlike("^POL-[0-9A-F]{16}$")).count() == 0
    assert ids.select("policy_id").distinct().count() == ids.count()
    assert ids.exceptAll(again).count() == 0
    other = upstream.select("row_key", prepare.surrogate_policy_id(SEED + 1, 16).alias("policy_id"))
    assert ids.join(other, ["row_key", "policy_id"]).count() == 0


def test_weighted_assign_within_bounds(spark, upstream):
    drawn = upstream.select(prepare.draw_channel(SEED).alias("c"), prepare.draw_arrears(SEED).alias("a"),
                            "policy_type")
    n = drawn.count()
    shares_within({r.c: r["count"] for r in drawn.groupBy("c").count().collect()}, lp.CHANNEL_WEIGHTS, n)
    shares_within({r.a: r["count"] for r in drawn.groupBy("a").count().collect()}, lp.ARREARS_WEIGHTS, n)
    for row in drawn.groupBy("policy_type").count().where("count >= 10000").collect():
        part = drawn.where(F.col("policy_type").eqNullSafe(row.policy_type))
        shares_within({r.c: r["count"] for r in part.groupBy("c").count().collect()},
                      lp.CHANNEL_WEIGHTS, row["count"])


def test_date_assign_uniform(spark, upstream):
    d = upstream.select(prepare.draw_start_date(SEED).alias("d"))
    n = d.count()
    stats = d.agg(F.min("d").alias("lo"), F.max("d").alias("hi"),
                  F.avg(F.date_diff("d", F.lit(date(2000, 1, 1)))).alias("mean"),
                  F.count_if(F.col("d").isNull()).alias("nulls")).first()
    assert stats.lo >= date(2000, 1, 1) and stats.hi <= date(2024, 6, 30) and stats.nulls == 0
    assert abs(stats.mean - 4473.5) <= 5 * 2583 / math.sqrt(n)
    for r in d.groupBy(F.year("d").alias("y")).count().collect():
        first = max(date(r.y, 1, 1), date(2000, 1, 1))
        last = min(date(r.y, 12, 31), date(2024, 6, 30))
        p = ((last - first).days + 1) / 8948
        assert abs(r["count"] / n - p) <= 5 * math.sqrt(p * (1 - p) / n), r.y


def test_derive_status_rules(spark, upstream):
    rows = upstream.select(prepare.draw_start_date(SEED).alias("s"), prepare.draw_arrears(SEED).alias("a"),
                           "row_key")
    rows = rows.withColumn("status", prepare.derive_status(SEED, F.col("s"), F.col("a")))
    years = F.date_diff(F.lit(date(2025, 1, 1)), F.col("s")) / 365.25
    assert rows.where((F.col("a") >= 6) != (F.col("status") == "Lapsed")).count() == 0
    assert rows.where((years < 20) & (F.col("status") == "Matured")).count() == 0
    old = rows.where((F.col("a") < 6) & (years >= 20))
    m = old.count()
    matured = old.where(F.col("status") == "Matured").count()
    assert abs(matured / m - 0.3) <= 5 * math.sqrt(0.3 * 0.7 / m)
    rest = rows.where((F.col("a") < 6) & (F.col("status") != "Matured"))
    k = rest.count()
    claimed = rest.where(F.col("status") == "Claimed").count()
    assert abs(claimed / k - 0.03) <= 5 * math.sqrt(0.03 * 0.97 / k)


@pytest.mark.parametrize("n", [0, 1, 24, 25, 26, 137, 5000])
def test_sample_split_exact_sizes(spark, n):
    df = spark.range(n).select(F.col("id").alias("row_key"))
    out = prepare.sample_split(df, SEED)
    m = int(n * 0.04)
    sizes = {r.defect_group: r["count"] for r in out.groupBy("defect_group").count().collect()}
    expected = {g: m // 5 + (1 if g <= m % 5 else 0) for g in range(1, 6)}
    assert sizes == {g: c for g, c in expected.items() if c > 0}
    assert out.select("row_key").distinct().count() == m


def test_sample_split_independent_of_partitioning(spark, upstream):
    a = prepare.sample_split(upstream, SEED)
    b = prepare.sample_split(upstream.repartition(13).orderBy(F.rand()), SEED)
    assert a.count() == int(upstream.count() * 0.04)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_inject_defects_changes_only_sampled_rows(spark, upstream):
    conformed = prepare.conform_source(upstream, SEED)
    defected = prepare.inject_defects(conformed, SEED)
    groups = prepare.sample_split(upstream, SEED)
    assert defected.count() == conformed.count()
    assert defected.columns == conformed.columns
    changed = defected.exceptAll(conformed).select("row_key")
    assert changed.join(groups, "row_key", "left_anti").count() == 0
    joined = defected.join(groups, "row_key")
    g = {r.defect_group: r for r in joined.groupBy("defect_group").agg(
        F.count_if(F.col("sum_assured_gbp") > 0).alias("positive"),
        F.count_if(F.col("policy_id").isNotNull()).alias("ids"),
        F.count_if(~F.col("age").isin(-5, 0, 130, 150)).alias("ages"),
        F.count_if((F.col("months_in_arrears") != 8) | (F.col("policy_status") != "Active")).alias("conflict"),
    ).collect()}
    assert g[1].positive == 0 and g[2].ids == 0 and g[3].ages == 0 and g[5].conflict == 0
    variants = joined.where("defect_group = 4").groupBy("gender").count().collect()
    assert {r.gender for r in variants} <= {"female", "F", "f", "male", "M", "m", "_RARE_"}


def test_conform_source_repeatable(spark, upstream):
    a = prepare.conform_source(upstream, SEED)
    b = prepare.conform_source(upstream.repartition(5), SEED)
    assert a.exceptAll(b).count() == 0
    assert a.where(F.col("policy_start_date").isNull() | F.col("distribution_channel").isNull()).count() == 0
