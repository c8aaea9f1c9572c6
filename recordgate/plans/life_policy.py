"""Preset for a life-insurance policy book: rules, standardisers and constants.

The texts below are output data (reasons, audit rule text, product names) and
must stay exactly as written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from recordgate.operators.quality import BLOCKED, DEGRADED, Rule, RuleSet, Standardiser

# As-of date of the batch run: durations are measured to this day.
AS_OF_DATE = date(2025, 1, 1)

# Gender spellings (lower-cased) and the standard value each maps to.
GENDER_SPELLINGS = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}
GENDER_DOMAIN = ("Male", "Female")
GENDER_RULE_TEXT = "Standardised gender casing/abbreviation to Male/Female"

# Accepted health_status values, matched exactly.
VALID_HEALTH_STATUSES = ("Excellent", "Good", "Fair")

# Statuses of policies still exposed to lapsing; lapse rates count only these.
LAPSE_ELIGIBLE_STATUSES = ("Active", "Lapsed")
LAPSED = "Lapsed"
ACTIVE = "Active"

# Arrears from which an Active policy is contradictory.
ARREARS_CONFLICT_MONTHS = 6

# Reason texts, in the order they are reported.
REASON_MISSING_ID = "missing policy_id"
REASON_NON_POSITIVE_SUM = "sum_assured_gbp is not positive"
REASON_AGE_RANGE = "age outside plausible human range"
REASON_GENDER_STANDARDISED = "gender value standardised"
REASON_GENDER_UNRECOGNISED = "unrecognised gender category"
REASON_HEALTH_UNRECOGNISED = "unrecognised health_status category"
REASON_ACTIVE_IN_ARREARS = "policy_status Active conflicts with months_in_arrears >= 6"

MIN_AGE, MAX_AGE = 0, 120

GENDER = Standardiser(
    source="gender",
    target="gender_standardised",
    mapping=GENDER_SPELLINGS,
    domain=GENDER_DOMAIN,
    description=GENDER_RULE_TEXT,
)

RULES = (
    Rule(REASON_MISSING_ID, BLOCKED, lambda: F.col("policy_id").isNull()),
    Rule(REASON_NON_POSITIVE_SUM, BLOCKED, lambda: F.col("sum_assured_gbp") <= 0),
    Rule(REASON_AGE_RANGE, BLOCKED,
         lambda: (F.col("age") < MIN_AGE) | (F.col("age") > MAX_AGE)),
    Rule(REASON_GENDER_STANDARDISED, DEGRADED, lambda: GENDER.corrected()),
    Rule(REASON_GENDER_UNRECOGNISED, DEGRADED, lambda: GENDER.unrecognised()),
    Rule(REASON_HEALTH_UNRECOGNISED, DEGRADED,
         lambda: ~F.col("health_status").isin(*VALID_HEALTH_STATUSES)),
    Rule(REASON_ACTIVE_IN_ARREARS, DEGRADED,
         lambda: (F.col("policy_status") == ACTIVE)
         & (F.col("months_in_arrears") >= ARREARS_CONFLICT_MONTHS)),
)

POLICY_RULES = RuleSet(rules=RULES, standardisers=(GENDER,))

# Source product names and their UK names (exact match).
PRODUCT_RECODES = {
    "Term Life": "Term Assurance",
    "Whole Life": "Whole of Life",
    "Universal Life": "Whole of Life (Flexible Premium)",
    "Variable Life": "Investment-Linked Life",
}
PRODUCT_RECODE_TEXT = "Recoded product name to UK product name"

# Filler token removed from upstream customer ids, and the edge character trimmed after.
CUSTOMER_ID_FILLER = "mostly"
CUSTOMER_ID_EDGE = "-"
CUSTOMER_ID_CLEAN_TEXT = "Removed filler token from customer_id"

# Upstream columns renamed to their UK names, values unchanged.
UK_MONEY_COLUMNS = {
    "annual_income": "annual_income_gbp",
    "coverage_amount": "sum_assured_gbp",
    "monthly_premium": "monthly_premium_gbp",
}

# Channel and arrears weights for drawn fields.
CHANNEL_WEIGHTS = {"Direct": 0.35, "IFA": 0.30, "Bancassurance": 0.20, "Online": 0.15}
ARREARS_WEIGHTS = {0: 0.80, 1: 0.08, 2: 0.05, 3: 0.03, 6: 0.02, 9: 0.01, 12: 0.01}

# Start dates are drawn uniformly from this range, both ends included.
START_DATE_FIRST = date(2000, 1, 1)
START_DATE_LAST = date(2024, 6, 30)

# Status derivation: arrears from which a policy is Lapsed, age of policy (years, at
# STATUS_AS_OF) from which it may be Matured, and the chances of Matured and Claimed.
STATUS_AS_OF = date(2025, 1, 1)
LAPSE_ARREARS_MONTHS = 6
MATURITY_YEARS = 20.0
MATURED_CHANCE = 0.3
CLAIMED_CHANCE = 0.03

# Defect injection: share of rows sampled and the five defect kinds' values.
DEFECT_SHARE = 0.04
DEFECT_GROUPS = 5
OUTLIER_AGES = (-5, 0, 130, 150)
FEMALE_VARIANTS = ("female", "F", "f")
MALE_VARIANTS = ("male", "M", "m")
CONFLICT_ARREARS = 8

# Width of drawn policy numbers (hex digits after 'POL-').
POLICY_ID_PREFIX = "POL-"
POLICY_ID_WIDTH = 16
