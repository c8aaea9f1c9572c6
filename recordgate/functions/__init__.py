"""Column expressions shared by the operators; all are Spark built-ins."""

from recordgate.functions.columns import (
    case_folded_lookup,
    exact_lookup,
    stored_at_or_before,
    strict_iso_date,
    strip_token,
    utc_date,
    utc_timestamp,
)
from recordgate.functions.keyed import (
    keyed_hash,
    keyed_hex,
    keyed_pick,
    keyed_uniform,
    weighted_choice,
)

__all__ = [
    "case_folded_lookup",
    "exact_lookup",
    "keyed_hash",
    "keyed_hex",
    "keyed_pick",
    "keyed_uniform",
    "stored_at_or_before",
    "strict_iso_date",
    "strip_token",
    "utc_date",
    "utc_timestamp",
    "weighted_choice",
]
