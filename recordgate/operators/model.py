"""Lapse-probability model: a Spark ML pipeline fitted on Gold policies at risk of lapsing.

Features are the policyholder and product attributes and the policy duration, never
the status, arrears, reasons or keys. The fit is deterministic: the same rows give
the same model and scores. Categorical columns are indexed with an extra
bucket for NULL and unseen values and one-hot encoded; numeric columns are imputed
with their mean and get a NULL indicator, so no row is dropped. The classifier is an
unregularised logistic regression with intercept: at its optimum the mean predicted
probability equals the observed lapse share overall and within every one-hot
category (the score equations), which makes the scores calibrated per product.
Training is distributed (tree aggregation of gradients); nothing is collected.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordgate.plans import life_policy as lp

CATEGORICAL_FEATURES = (
    "gender_standardised", "marital_status", "health_status", "smoking_status",
    "policy_type", "distribution_channel",
)
NUMERIC_FEATURES = (
    "age", "number_of_dependents", "annual_income_gbp", "sum_assured_gbp",
    "monthly_premium_gbp", "policy_duration_years",
)
LABEL = "is_lapsed"
#: Values told apart in columns that may hold free text; all others count as one.
KNOWN_VALUES = {"gender_standardised": lp.GENDER_DOMAIN, "health_status": lp.VALID_HEALTH_STATUSES}


def _category(column: str) -> Column:
    """A category's label: never empty, and its own for NULL."""
    label = F.concat(F.lit("="), F.col(column))
    if column in KNOWN_VALUES:
        label = F.when(F.col(column).isin(*KNOWN_VALUES[column]), label).when(F.col(column).isNotNull(), "other")
    return F.coalesce(label, F.lit("NULL"))


def _prepared(df: DataFrame) -> DataFrame:
    cols = {f"_num_{c}": F.col(c).cast("double") for c in NUMERIC_FEATURES}
    cols.update({f"_isnull_{c}": F.col(c).isNull().cast("double") for c in NUMERIC_FEATURES})
    cols.update({f"_cat_{c}": _category(c) for c in CATEGORICAL_FEATURES})
    return df.withColumns(cols)


def lapse_pipeline(max_iter: int = 100) -> Pipeline:
    nums = [f"_num_{c}" for c in NUMERIC_FEATURES]
    imputed = [f"_imp_{c}" for c in NUMERIC_FEATURES]
    cats = [f"_cat_{c}" for c in CATEGORICAL_FEATURES]
    idx = [f"_idx_{c}" for c in CATEGORICAL_FEATURES]
    ohe = [f"_ohe_{c}" for c in CATEGORICAL_FEATURES]
    stages = [
        Imputer(inputCols=nums, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=imputed + [f"_isnull_{c}" for c in NUMERIC_FEATURES] + ohe,
                        outputCol="_features", handleInvalid="keep"),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                           probabilityCol="_probability", rawPredictionCol="_raw",
                           maxIter=max_iter, regParam=0.0, tol=1e-6, standardization=True,
                           fitIntercept=True),
    ]
    return Pipeline(stages=stages)


def training_rows(gold: DataFrame, eligible_statuses=("Active", "Lapsed")) -> DataFrame:
    return gold.where(F.col("policy_status").isin(*eligible_statuses))


def fit(training: DataFrame) -> PipelineModel:
    """Fit the pipeline. The prepared feature columns are persisted (memory, then disk)
    for the duration of the fit, so the feature stages and the optimiser's passes read
    them once instead of recomputing the training rows from the source each time."""
    prepared = _prepared(training).withColumn("_label", F.col(LABEL).cast("double"))
    feature_columns = [c for c in prepared.columns if c.startswith(("_num_", "_isnull_", "_cat_"))]
    rows = prepared.select(*feature_columns, "_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return lapse_pipeline().fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ("record_key", "is_lapsed")) -> DataFrame:
    """``keep`` columns and ``lapse_probability`` for each row."""
    scored = model.transform(_prepared(rows))
    return scored.select(*keep, vector_to_array("_probability")[1].alias("lapse_probability"))


# Steps per unit of log-odds in which probabilities are compared: at most some hundred thousand in all.
_LOG_ODDS_STEPS = 10_000


def monitor(scored: DataFrame, group: str, label: str = LABEL) -> DataFrame:
    """How the model does per group: policies, lapses, mean probability and AUC.

    Lapsed and other policies are counted per small step of log-odds, and the steps' counts added up in
    order, so no task sorts the policies. Policies in one step count as equal, which moves
    the AUC by less than half the share of such pairs. It is NULL for a group with one kind of policy only.
    """
    p = F.least(F.greatest(F.col("lapse_probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    steps = scored.groupBy(group, F.floor(F.log(p / (1 - p)) * _LOG_ODDS_STEPS).alias("_step")).agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col(label)).alias("_lapsed"), F.sum("lapse_probability").alias("_sum"))
    below = Window.partitionBy(group).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    others = F.col("_all") - F.col("_lapsed")
    won = F.col("_lapsed").cast("double") * (F.coalesce(F.sum(others).over(below), F.lit(0)) + others / 2)
    lapsed, policies = F.sum("_lapsed"), F.sum("_all")
    return steps.withColumn("_won", won).groupBy(group).agg(
        policies.alias("policies"), lapsed.alias("lapsed_count"), (lapsed / policies).alias("lapse_rate"),
        (F.sum("_sum") / policies).alias("mean_probability"),
        F.try_divide(F.sum("_won"), lapsed.cast("double") * (policies - lapsed)).alias("auc"))
