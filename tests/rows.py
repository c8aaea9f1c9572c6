"""Small policy records built in the tests, with an explicit all-nullable schema.

The clean record and its identifiers are made up for the tests.
"""

from __future__ import annotations

from recordgate.sources.schemas import POLICY_EXTRACT

CLEAN = {
    "record_key": 1,
    "policy_id": "POL-7C20E91B44D5",
    "customer_id": "9f41-holder",
    "age": 53,
    "gender": "Male",
    "marital_status": "Widowed",
    "number_of_dependents": 3,
    "annual_income_gbp": 38400,
    "health_status": "Fair",
    "smoking_status": "Smoker",
    "policy_type": "Whole of Life",
    "sum_assured_gbp": 117000,
    "monthly_premium_gbp": 71.35,
    "distribution_channel": "IFA",
    "policy_start_date": "2009-10-23",
    "months_in_arrears": 0,
    "policy_status": "Active",
}


def record(**changes) -> dict:
    row = dict(CLEAN)
    row.update(changes)
    return row


def frame(spark, *rows: dict):
    keyed = []
    for i, r in enumerate(rows, start=1):
        r = dict(r)
        r.setdefault("record_key", i)
        if r["record_key"] == 1 and i != 1:
            r["record_key"] = i
        keyed.append(tuple(r[f.name] for f in POLICY_EXTRACT.fields))
    return spark.createDataFrame(keyed, POLICY_EXTRACT)
