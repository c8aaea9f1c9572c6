"""Declarative quality gate.

A ``Rule`` is a violation predicate with a severity and a reason text; a
``Standardiser`` maps recoverable spellings of a category onto standard values.
``apply_gate`` adds the standardised columns, the reasons of all fired rules and
the worst severity as one projection: no shuffle, every row and column kept.

A rule fires only when its predicate is TRUE. A predicate that evaluates to NULL
(for example ``age < 0`` on a NULL age) fires nothing, so rules are written as
violations and never as a negated "is valid" test.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordgate.functions.columns import case_folded_lookup, exact_lookup

BLOCKED = "BLOCKED"
DEGRADED = "DEGRADED"
PASS = "PASS"
STATUSES = (PASS, DEGRADED, BLOCKED)
REASON_SEPARATOR = ";"


@dataclass(frozen=True)
class Rule:
    """A quality rule: ``violation()`` builds the predicate that is TRUE when the rule fires."""

    reason: str
    severity: str
    violation: Callable[[], Column]

    def __post_init__(self) -> None:
        if self.severity not in (BLOCKED, DEGRADED):
            raise ValueError(f"severity must be {BLOCKED} or {DEGRADED}: {self.severity!r}")
        if REASON_SEPARATOR in self.reason:
            raise ValueError(f"a reason may not contain {REASON_SEPARATOR!r}: {self.reason!r}")


@dataclass(frozen=True)
class Standardiser:
    """Maps spellings of ``source`` onto standard values in ``target``.

    ``mapping`` keys are matched exactly, or against the lower-cased value when
    ``ignore_case`` is set (keys must then be lower case). Unmapped values pass
    through unchanged. ``domain`` lists the recognised standard values and
    ``description`` is the rule text written to the audit log for each correction.
    """

    source: str
    target: str
    mapping: Mapping[str, str]
    domain: tuple[str, ...]
    description: str
    ignore_case: bool = True

    def expression(self) -> Column:
        if self.ignore_case:
            return case_folded_lookup(self.source, self.mapping)
        return exact_lookup(self.source, self.mapping)

    def corrected(self, source: Column | None = None, target: Column | None = None) -> Column:
        """TRUE when the value was changed into a recognised standard value."""
        s = F.col(self.source) if source is None else source
        t = F.col(self.target) if target is None else target
        return (s != t) & t.isin(*self.domain)

    def unrecognised(self, target: Column | None = None) -> Column:
        t = F.col(self.target) if target is None else target
        return ~t.isin(*self.domain)


@dataclass(frozen=True)
class RuleSet:
    """Standardisers applied first, then rules evaluated in order."""

    rules: Sequence[Rule]
    standardisers: Sequence[Standardiser] = field(default_factory=tuple)

    def positions(self) -> list[tuple[int, Rule]]:
        return list(enumerate(self.rules, start=1))


def _any(predicates: Sequence[Column]) -> Column:
    if not predicates:
        return F.lit(False)
    return reduce(lambda a, b: a | b, (F.coalesce(p, F.lit(False)) for p in predicates))


def standardise(df: DataFrame, standardisers: Sequence[Standardiser]) -> DataFrame:
    """Add each standardiser's target column."""
    if not standardisers:
        return df
    return df.withColumns({s.target: s.expression() for s in standardisers})


def reason_column(rules: Sequence[Rule]) -> Column:
    """Reasons of all fired rules in rule order, joined by ';'; the empty string if none fired."""
    fired = [F.when(r.violation(), F.lit(r.reason)) for r in rules]
    return F.concat_ws(REASON_SEPARATOR, *fired) if fired else F.lit("")


def status_column(rules: Sequence[Rule]) -> Column:
    """BLOCKED if a blocking rule fired, else DEGRADED if any other fired, else PASS."""
    blocked = _any([r.violation() for r in rules if r.severity == BLOCKED])
    degraded = _any([r.violation() for r in rules if r.severity == DEGRADED])
    return F.when(blocked, F.lit(BLOCKED)).when(degraded, F.lit(DEGRADED)).otherwise(F.lit(PASS))


def apply_gate(df: DataFrame, rule_set: RuleSet, reason_col: str = "dq_reason",
               status_col: str = "dq_status") -> DataFrame:
    """Grade every row: standardised columns, ``dq_reason`` and ``dq_status`` appended.

    Keeps every row and input column. The gate is a narrow projection, so it runs
    in the scan's stage and also accepts a streaming DataFrame.
    """
    df = standardise(df, rule_set.standardisers)
    return df.withColumns({
        reason_col: reason_column(rule_set.rules),
        status_col: status_column(rule_set.rules),
    })


def rule_violations(df: DataFrame, rule_set: RuleSet, keep: Sequence[str]) -> DataFrame:
    """One row per record and fired rule: ``keep`` columns, reason, severity, position."""
    df = standardise(df, rule_set.standardisers)
    hits = F.array(*[
        F.when(rule.violation(), F.struct(
            F.lit(rule.reason).alias("reason"),
            F.lit(rule.severity).alias("severity"),
            F.lit(pos).alias("position"),
        ))
        for pos, rule in rule_set.positions()
    ])
    return (
        df.select(*keep, F.explode(hits).alias("hit"))
        .where(F.col("hit").isNotNull())
        .select(*keep, "hit.reason", "hit.severity", "hit.position")
    )


def rule_hit_counts(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Exactly one row per rule: reason, severity, position, hits and share of all rows.

    One scan with a single global aggregation; the share is NULL on empty input.
    """
    df = standardise(df, rule_set.standardisers)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.coalesce(rule.violation(), F.lit(False))).alias(f"_hit{pos}")
        for pos, rule in rule_set.positions()
    ]
    totals = df.agg(*aggs)
    per_rule = F.array(*[
        F.struct(
            F.lit(rule.reason).alias("reason"),
            F.lit(rule.severity).alias("severity"),
            F.lit(pos).alias("position"),
            F.col(f"_hit{pos}").alias("hits"),
        )
        for pos, rule in rule_set.positions()
    ])
    return (
        totals.select("_rows", F.inline(per_rule))
        .select("reason", "severity", "position", "hits",
                F.try_divide(F.col("hits"), F.col("_rows")).cast("double").alias("share"))
    )


def quarantine(gated: DataFrame, status_col: str = "dq_status") -> DataFrame:
    """The BLOCKED rows of a graded frame, with every column and reason, for review."""
    return gated.where(F.col(status_col) == BLOCKED)


def standardisation_report(df: DataFrame, standardiser: Standardiser) -> DataFrame:
    """Per distinct raw value: its standard form, whether corrected or recognised, and count.

    Values are grouped exactly (case, spaces and Unicode significant; NULL is one
    group). The mapping is evaluated once per distinct value after the aggregation.
    """
    src = standardiser.source
    counts = df.groupBy(src).agg(F.count(F.lit(1)).alias("records"))
    std = standardiser.expression()
    return (
        counts.withColumn(standardiser.target, std)
        .select(
            src,
            standardiser.target,
            F.coalesce(standardiser.corrected(), F.lit(False)).alias("corrected"),
            F.when(F.col(src).isNotNull(), ~standardiser.unrecognised()).alias("recognised"),
            "records",
        )
    )
