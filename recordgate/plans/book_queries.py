"""Query entry points over the history of the policy book and its deliveries.

As in ``recordgate.plans.queries``, each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.functions.columns import utc_date
from recordgate.operators import changes, enrich, experience, history, metrics, model, quality, summaries
from recordgate.plans import life_policy as lp
from recordgate.plans import queries as q
from recordgate.session import new_run_dir
from recordgate.sources import sinks
from recordgate.sources.readers import stream_table
from recordgate.sources.sinks import Target
from recordgate.streaming import bursts

STUDY_PERIOD = (datetime(2024, 7, 1, tzinfo=timezone.utc), datetime(2025, 1, 1, tzinfo=timezone.utc))
DELIVERED_NUMBERS = ("age", "number_of_dependents", "annual_income_gbp", "sum_assured_gbp", "monthly_premium_gbp", "months_in_arrears")


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table of its own and read back."""
    target = Target(path=f"{new_run_dir(spark, name)}/{name}")
    sinks.overwrite(rows, target)
    return target.read(spark)


def policy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every policy with the time it held, stored as a table."""
    events = history.policy_events(q.extract(spark, tables_dir), q.policy_changes(spark, tables_dir))
    return _stored(spark, history.policy_versions(events), "policy_history")


def _risk_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience.risk_versions(q.extract(spark, tables_dir), q.policy_changes(spark, tables_dir), lp.POLICY_RULES,
                                    STUDY_PERIOD, lp.ACTIVE, lp.LAPSED)


def lapse_experience_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses per year at risk, per product and policy year, in the second half of 2024."""
    return experience.experience_study(_risk_versions(spark, tables_dir))


def lapse_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of policies not lapsed by days since their start, per product, in the second half of 2024."""
    return experience.survival_curve(_risk_versions(spark, tables_dir))


def correction_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged correction beside the policy's record as it stood at that moment."""
    return history.records_at(q.correction_log(spark, tables_dir), "transformed_at", q.extract(spark, tables_dir),
                              q.policy_changes(spark, tables_dir))


def replacement_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses that the same holder followed with a new policy within 90 days."""
    source, feed = q.extract(spark, tables_dir), q.policy_changes(spark, tables_dir)
    lapses = changes.lapse_events(changes.status_transitions(source, feed, keep=["customer_id"]), lp.LAPSED)
    return history.replaced_lapses(lapses, history.new_policies(source, feed), feed)


def lapse_model_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lapse model, measured per product on policies that changed after training."""
    merged = changes.merge_feed(q.extract(spark, tables_dir), q.policy_changes(spark, tables_dir)).where("last_change_seq is not null")
    gold = enrich.enrich(quality.apply_gate(merged, lp.POLICY_RULES), q.AS_OF)
    changed = model.training_rows(gold, lp.LAPSE_ELIGIBLE_STATUSES)
    return model.monitor(model.score(q.stored_lapse_model(spark, tables_dir), changed, keep=("policy_type", model.LABEL)), "policy_type")


def holder_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated policyholders that two products share, for every pair of products, from one stored summary each."""
    return summaries.holder_overlap(_stored(spark, summaries.holder_summaries(q.extract(spark, tables_dir)), "holder_summaries"))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each day's delivered values from all earlier deliveries, from one stored summary per day and column."""
    delivered = changes.dedupe_changes(q.policy_changes(spark, tables_dir)).where(F.col("change_type") != changes.DELETE)
    found = summaries.delivery_summaries(delivered, utc_date("ingested_at"), DELIVERED_NUMBERS)
    return summaries.delivery_drift(_stored(spark, found, "delivery_summaries"))


#: Rules under discussion: block records without an age or a sum assured, which the present rules let pass.
PROPOSED_RULES = quality.RuleSet(standardisers=lp.POLICY_RULES.standardisers, rules=(
    *lp.RULES,
    quality.Rule("missing age", quality.BLOCKED, lambda: F.col("age").isNull()),
    quality.Rule("missing sum_assured_gbp", quality.BLOCKED, lambda: F.col("sum_assured_gbp").isNull()),
))


def rule_change_rehearsal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the proposed rules would do to grades and lapse rates, per product."""
    return metrics.compare_rules(q.extract(spark, tables_dir), lp.POLICY_RULES, PROPOSED_RULES, "policy_type",
                                 lp.LAPSED, lp.LAPSE_ELIGIBLE_STATUSES)


def change_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies changed three times or more with less than a day between changes, after the whole feed has streamed in."""
    folder = new_run_dir(spark, "change_bursts")
    bursts.start_burst_log(stream_table(spark, tables_dir, "policy_changes"), folder).awaitTermination()
    return bursts.read_bursts(spark, folder)
