"""Source preparation: conform an upstream extract and inject repeatable test defects.

Every drawn value is a keyed hash of ``(seed, salt, row key)`` (see
``recordgate.functions.keyed``), so results do not depend on partitioning or row
order. All steps are projections except the exact sample, which needs row counts
per hash bucket (see ``sample_split``).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordgate.functions.columns import exact_lookup, strip_token
from recordgate.functions.keyed import keyed_hex, keyed_pick, keyed_uniform, weighted_choice
from recordgate.plans import life_policy as lp

KEY = "row_key"


def _u(seed: int, salt: str, key: str = KEY) -> Column:
    return keyed_uniform(seed, salt, F.col(key))


# ---- conforming --------------------------------------------------------------------

def conform_columns(upstream: DataFrame, renames: Mapping[str, str] = lp.UK_MONEY_COLUMNS) -> DataFrame:
    """The columns the policy record needs, money columns renamed; values unchanged."""
    return upstream.select(
        KEY, "customer_id", "age", "gender", "marital_status", "number_of_dependents",
        F.col("annual_income").alias(renames["annual_income"]),
        "health_status", "smoking_status", "policy_type",
        F.col("coverage_amount").alias(renames["coverage_amount"]),
        F.col("monthly_premium").alias(renames["monthly_premium"]),
    )


def recode_product(c: Column, recodes: Mapping[str, str] = lp.PRODUCT_RECODES) -> Column:
    """Source product name to UK name, by exact match; unknown names unchanged."""
    return exact_lookup(c, recodes)


def clean_customer_id(c: Column) -> Column:
    """Remove the filler token everywhere, then hyphens at both ends; NULL stays NULL."""
    return strip_token(c, lp.CUSTOMER_ID_FILLER, lp.CUSTOMER_ID_EDGE)


def surrogate_policy_id(seed: int, width: int = lp.POLICY_ID_WIDTH, key: str = KEY) -> Column:
    """``POL-`` plus ``width`` upper-case hex digits, a function of seed and row key only."""
    return F.concat(F.lit(lp.POLICY_ID_PREFIX), keyed_hex(seed, "policy_id", F.col(key), width))


def draw_channel(seed: int, key: str = KEY) -> Column:
    return weighted_choice(_u(seed, "channel", key), list(lp.CHANNEL_WEIGHTS),
                           list(lp.CHANNEL_WEIGHTS.values()))


def draw_arrears(seed: int, key: str = KEY) -> Column:
    return weighted_choice(_u(seed, "arrears", key), list(lp.ARREARS_WEIGHTS),
                           list(lp.ARREARS_WEIGHTS.values())).cast("int")


def draw_start_date(seed: int, first: date = lp.START_DATE_FIRST, last: date = lp.START_DATE_LAST,
                    key: str = KEY) -> Column:
    """A date drawn uniformly from ``first`` to ``last``, both included."""
    days = (last - first).days + 1
    offset = F.least(F.floor(_u(seed, "start_date", key) * F.lit(days)).cast("int"), F.lit(days - 1))
    return F.date_add(F.lit(first), offset)


def derive_status(seed: int, start: Column, arrears: Column, key: str = KEY) -> Column:
    """First match wins: Lapsed in arrears; Matured (by chance) when old enough; Claimed; Active."""
    years = F.date_diff(F.lit(lp.STATUS_AS_OF), start) / F.lit(365.25)
    return (
        F.when(arrears >= lp.LAPSE_ARREARS_MONTHS, F.lit("Lapsed"))
        .when((years >= lp.MATURITY_YEARS) & (_u(seed, "matured", key) < lp.MATURED_CHANCE),
              F.lit("Matured"))
        .when(_u(seed, "claimed", key) < lp.CLAIMED_CHANCE, F.lit("Claimed"))
        .otherwise(F.lit("Active"))
    )


def conform_source(upstream: DataFrame, seed: int) -> DataFrame:
    """Each upstream row as the sixteen-column UK policy record, with its row key."""
    base = conform_columns(upstream)
    drawn = base.withColumns({
        "policy_id": surrogate_policy_id(seed),
        "customer_id": clean_customer_id(F.col("customer_id")),
        "policy_type": recode_product(F.col("policy_type")),
        "distribution_channel": draw_channel(seed),
        "months_in_arrears": draw_arrears(seed),
        "policy_start_date": draw_start_date(seed),
    })
    with_status = drawn.withColumn(
        "policy_status", derive_status(seed, F.col("policy_start_date"), F.col("months_in_arrears")))
    return with_status.select(
        KEY, "policy_id", "customer_id", "age", "gender", "marital_status", "number_of_dependents",
        "annual_income_gbp", "health_status", "smoking_status", "policy_type", "sum_assured_gbp",
        "monthly_premium_gbp", "distribution_channel", "policy_start_date", "months_in_arrears",
        "policy_status",
    )


# ---- exact repeatable sample --------------------------------------------------------

MAX_BUCKETS = 1 << 20


def _bucket_count(n: int) -> int:
    """Hash buckets for the sample: about 250,000 rows per bucket, from 1,024 to 2^20.

    The offsets table holds one row per bucket below the sample's cut, so it stays
    under 2^20 rows whatever the input size.
    """
    target = max(1024, n // 250_000)
    return min(MAX_BUCKETS, 1 << (target - 1).bit_length())


def group_of_rank(rank: Column, m: int, groups: int) -> Column:
    """Group (1..groups) of a 0-based rank among ``m`` chosen rows; earlier groups take the remainder."""
    q, rem = divmod(m, groups)
    big = (q + 1) * rem
    if q == 0:
        return (rank + 1).cast("int")
    return F.when(rank < big, F.floor(rank / (q + 1)) + 1).otherwise(
        F.floor((rank - big) / q) + rem + 1).cast("int")


def _ranked_sample(df: DataFrame, seed: int, share: float, key: str) -> tuple[DataFrame, DataFrame, int]:
    """Split ``df`` into rows that may be sampled, ranked, and rows that cannot be.

    Rows are ordered by a keyed draw (ties broken by key); the ``m = floor(share * n)``
    lowest are chosen, so every row is equally likely. Instead of a global sort, rows
    are counted per hash bucket (one row per bucket, at most a few thousand), running
    totals pick the buckets that hold ranks below ``m``, and only rows of those
    buckets are shuffled and ranked, bucket by bucket. Returns (candidates with a
    global 0-based ``_rank``, all other rows, m).
    """
    n = df.count()
    m = int(n * share)
    buckets = _bucket_count(n)
    drawn = df.withColumn("_u", _u(seed, "sample", key)).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * buckets).cast("int"), F.lit(buckets - 1)))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        drawn.groupBy("_bucket").count()
        .withColumn("_offset", F.coalesce(F.sum("count").over(running), F.lit(0)))
        .where(F.col("_offset") < m)
        .select("_bucket", "_offset")
    )
    candidates = drawn.join(F.broadcast(offsets), "_bucket")
    others = drawn.join(F.broadcast(offsets), "_bucket", "left_anti")
    within = Window.partitionBy("_bucket").orderBy("_u", key)
    ranked = candidates.withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1)
    return ranked, others, m


def sample_split(df: DataFrame, seed: int, share: float = lp.DEFECT_SHARE,
                 groups: int = lp.DEFECT_GROUPS, key: str = KEY) -> DataFrame:
    """Exactly ``floor(share * n)`` rows, repeatably, in ``groups`` near-equal groups.

    Group sizes: each gets ``m // groups`` and the first ``m % groups`` one more.
    Returns ``key`` and ``defect_group``.
    """
    ranked, _, m = _ranked_sample(df.select(key), seed, share, key)
    return ranked.where(F.col("_rank") < m).select(
        key, group_of_rank(F.col("_rank"), m, groups).alias("defect_group"))


def inject_defects(conformed: DataFrame, seed: int, share: float = lp.DEFECT_SHARE,
                   key: str = KEY) -> DataFrame:
    """Give the sampled rows one of five defects; other rows, row count and schema unchanged.

    1: sum assured becomes minus its absolute value or 0; 2: policy_id NULL;
    3: age an outlier; 4: gender a variant spelling; 5: Active with 8 months in arrears.
    Only the candidate buckets (about ``share`` of the rows) are shuffled; the other
    rows pass through without a join.
    """
    ranked, others, m = _ranked_sample(conformed, seed, share, key)
    grouped = ranked.withColumn(
        "defect_group", F.when(F.col("_rank") < m, group_of_rank(F.col("_rank"), m, lp.DEFECT_GROUPS)))
    rows = grouped.select(*conformed.columns, "defect_group").unionByName(
        others.select(*conformed.columns, F.lit(None).cast("int").alias("defect_group")))
    g = F.col("defect_group")
    u = _u(seed, "defect_choice", key)
    female = keyed_pick(u, lp.FEMALE_VARIANTS)
    male = keyed_pick(u, lp.MALE_VARIANTS)
    return rows.withColumns({
        "sum_assured_gbp": F.when(g == 1, F.when(u < 0.5, -F.abs(F.col("sum_assured_gbp")))
                                  .otherwise(F.lit(0))).otherwise(F.col("sum_assured_gbp")),
        "policy_id": F.when(g == 2, F.lit(None).cast("string")).otherwise(F.col("policy_id")),
        "age": F.when(g == 3, keyed_pick(u, lp.OUTLIER_AGES)).otherwise(F.col("age")).cast("int"),
        "gender": F.when((g == 4) & (F.col("gender") == "Female"), female)
                   .when((g == 4) & (F.col("gender") == "Male"), male)
                   .otherwise(F.col("gender")),
        "months_in_arrears": F.when(g == 5, F.lit(lp.CONFLICT_ARREARS)).otherwise(
            F.col("months_in_arrears")).cast("int"),
        "policy_status": F.when(g == 5, F.lit("Active")).otherwise(F.col("policy_status")),
    }).select(*conformed.columns)
