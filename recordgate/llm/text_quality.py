"""Quality rules for documents: text statistics and robust multivariate outliers.

All of it is DataFrame expressions. Word statistics are array expressions inside one
row, so no text is shuffled. Outliers are judged per language and source by a
minimum-covariance-determinant estimate: means and covariances are taken repeatedly from the
rows nearest to the last estimate, so that bad documents don't shape the norm that they
are measured by.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordgate.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\f\r"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Statistics that form a document's vector, each with the least standard deviation it is given.
#: Logarithms and roots bring skewed counts near a bell shape.
#: Symbols have a small one: where a group's texts hold none, two in a hundred characters are too many.
FEATURES: dict[str, tuple[str, float]] = {
    "length": ("ln(n_words)", 1.0),
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.02),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
    "lines": ("sqrt(n_dup_lines / n_lines)", 0.1),
}
CORE_SHARE = 0.75
STEPS = 3
#: Rows that the overall norm counts as, beside a group's own; it carries groups of few rows.
PRIOR_ROWS = 30
#: Squared distance from which a document is rejected. Far beyond what a normal vector of five
#: statistics reaches, since sound texts vary more than that.
CUTOFF = 50.0


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _bind(placed, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(starts, none, lambda a, x: F.struct(
            x.alias("last"), (a["total"] + F.least(F.lit(WINDOW), x - a["last"])).alias("total")))["total"]

    def counted(windows: Column) -> Column:
        whole = F.slice(windows, 1, F.size(windows) - (WINDOW - 1))
        return _bind(whole, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    def joined(hashes: Column, span: int) -> Column:
        """Hashes of windows twice as long, from those of ``span`` words."""
        if span == WINDOW:
            return counted(hashes)
        longer = F.zip_with(hashes, F.slice(hashes, span + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        return _bind(longer, lambda h: joined(h, 2 * span))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_bind(hashes, lambda h: joined(h, 1))).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts in place of ``text``."""
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return (docs.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>"))
                            .otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+")))
            .withColumn("lines", lines)
            .select(*(c for c in docs.columns if c != "text"),
                    F.size("words").cast("bigint").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                    F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                    F.size("lines").cast("bigint").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                    _repeated_words(F.col("words")).alias("n_repeat_words")))


def _distance(rows: DataFrame) -> Column:
    """Squared Mahalanobis distance from the norm (``mean``, ``inverse`` covariances) beside each row."""
    away = [F.col(x) - F.col("mean")[i] for i, x in enumerate(FEATURES)]
    n = len(away)
    return sum(a * sum(F.col("inverse")[i][j] * away[j] for j in range(n)) for i, a in enumerate(away))


def _inverse(matrix: Column) -> Column:
    """Inverse of a positive definite matrix (array of rows) by Gauss-Jordan elimination."""
    n = len(FEATURES)
    unit = F.array(*(F.array(*(F.lit(float(i == j)) for j in range(n))) for i in range(n)))
    wide = F.transform(matrix, lambda row, i: F.concat(row, F.get(unit, i)))

    def eliminate(m: Column, k: Column) -> Column:
        lead = F.transform(F.get(m, k), lambda x: x / F.get(F.get(m, k), k))
        return _bind(lead, lambda p: F.transform(m, lambda row, i: F.when(i == k, p).otherwise(
            F.zip_with(row, p, lambda x, y: x - F.get(row, k) * y))))

    done = F.aggregate(F.array(*(F.lit(k) for k in range(n))), wide, eliminate)
    return F.transform(done, lambda row: F.slice(row, n + 1, n))


def _estimate(core: DataFrame, overall: DataFrame) -> DataFrame:
    """Mean and inverse covariances of each group's core rows, drawn towards the overall norm."""
    names, n = list(FEATURES), len(FEATURES)
    sums = core.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"v_{i}_{j}") for i in range(n) for j in range(i + 1)))
    own = F.col("rows") / (F.col("rows") + PRIOR_ROWS)

    def covariance(i: int, j: int) -> Column:
        shared = own * F.col(f"v_{max(i, j)}_{min(i, j)}")
        if i != j:
            return shared
        return F.greatest(shared / CORE_SHARE + (1 - own) * F.col("spread")[i] ** 2, F.lit(FEATURES[names[i]][1] ** 2))

    return sums.join(F.broadcast(overall)).select(  # one row
        "lang", "source",
        F.array(*(own * F.col(f"m_{i}") + (1 - own) * F.col("middle")[i] for i in range(n))).alias("mean"),
        _inverse(F.array(*(F.array(*(covariance(i, j) for j in range(n))) for i in range(n)))).alias("inverse"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Text statistics and a verdict per document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. A document fails the
    base rules with fewer than 20 words, or with over 30 per cent of its words in
    repeated eight-word windows (``base_failed``). Others are rejected when their statistics
    lie too far from those of their language and source (``distance``). ``kept`` is true for the rest.

    NULL and empty texts have no words and fail. NULL languages and sources form groups of
    their own, and groups of few documents are judged mainly by the norm of the whole table.
    Repeated rows are judged alike. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stats = (stats.withColumn("base_failed", failed)
             .withColumns({k: F.when(~F.col("base_failed"), F.expr(x)) for k, (x, _) in FEATURES.items()})
             .checkpoint())
    sound = stats.where("not base_failed").select("lang", "source", *FEATURES)
    quartiles = sound.agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in FEATURES))
    overall = quartiles.select(
        F.array(*(F.col(x)[1] for x in FEATURES)).alias("middle"),
        F.array(*(F.greatest((F.col(x)[2] - F.col(x)[0]) / 1.349, F.lit(least))
                  for x, (_, least) in FEATURES.items())).alias("spread")).checkpoint()
    n = len(FEATURES)
    norms = sound.select("lang", "source").distinct().join(F.broadcast(overall)).select(
        "lang", "source", F.col("middle").alias("mean"),
        F.array(*(F.array(*(1 / F.col("spread")[i] ** 2 if i == j else F.lit(0.0) for j in range(n)))
                  for i in range(n))).alias("inverse"))

    def beside(rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        right = other.withColumnsRenamed({"lang": "norm_lang", "source": "norm_source"})
        return rows.join(right, F.col("lang").eqNullSafe(F.col("norm_lang"))
                         & F.col("source").eqNullSafe(F.col("norm_source")), how).drop("norm_lang", "norm_source")

    for _ in range(STEPS):
        near = beside(sound, norms)
        near = near.withColumn("distance", _distance(near)).drop("mean", "inverse")
        cuts = near.groupBy("lang", "source").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
        norms = _estimate(beside(near, cuts).where("distance <= cut"), overall).checkpoint()
    judged = beside(stats, norms, "left")
    distance = F.when(~F.col("base_failed"), _distance(judged))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         distance.alias("distance"),
                         (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= CUTOFF)).alias("kept"))
