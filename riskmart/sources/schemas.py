"""Declared schemas of the delivered and stored tables, so that no read has to infer one."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskmart import catalog
from riskmart.functions.cleaning import FINANCIAL_RULES

_TYPES = {
    "string": StringType(),
    "date": DateType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


def schema_of(*parts: Mapping[str, str]) -> StructType:
    """A schema from mappings of column name to type name."""
    return StructType(
        [
            StructField(name, _TYPES[kind])
            for part in parts
            for name, kind in part.items()
        ]
    )


def all_of(kind: str, names: Iterable[str]) -> dict[str, str]:
    """Columns that share one type."""
    return dict.fromkeys(names, kind)


CUSTOMER_MONTH = {"customer_id": "string", "snapshot_date": "date"}
LEDGER_NUMBERS = {
    **all_of("int", ("tenure", "installment_num")),
    **all_of("float", ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")),
}

# Columns of the delivered extracts, in delivery order. Fields that arrive dirty are read as text.
_RAW = {
    catalog.LEDGER: all_of(
        "string",
        ("loan_id", "customer_id", "loan_start_date", *LEDGER_NUMBERS, "snapshot_date"),
    ),
    catalog.ATTRIBUTES: all_of(
        "string", ("customer_id", "name", "age", "ssn", "occupation", "snapshot_date")
    ),
    catalog.FINANCIALS: all_of(
        "string",
        (
            "customer_id",
            "annual_income",
            "monthly_inhand_salary",
            "num_bank_accounts",
            "num_credit_card",
            "interest_rate",
            "num_of_loan",
            "type_of_loan",
            "delay_from_due_date",
            "num_of_delayed_payment",
            "changed_credit_limit",
            "num_credit_inquiries",
            "credit_mix",
            "outstanding_debt",
            "credit_utilization_ratio",
            "credit_history_age",
            "payment_of_min_amount",
            "total_emi_per_month",
            "amount_invested_monthly",
            "payment_behaviour",
            "monthly_balance",
            "snapshot_date",
        ),
    ),
    catalog.CLICKSTREAM: {**CUSTOMER_MONTH, **all_of("int", catalog.CLICK_MEASURES)},
}
RAW = {dataset: schema_of(columns) for dataset, columns in _RAW.items()}
BRONZE = {
    dataset: schema_of({**columns, "snapshot_date": "date"})
    for dataset, columns in _RAW.items()
}
REJECTS = schema_of({"file": "string", "line": "string", "file_hash": "bigint"})
LINE_COUNTS = schema_of(all_of("bigint", ("n_monthly", "n_off_grid", "n_rejected")))

PERSONAL = all_of("string", ("name", "ssn"))
SILVER = {
    catalog.LEDGER: schema_of(
        {"loan_id": "string", "customer_id": "string", "loan_start_date": "date"},
        LEDGER_NUMBERS,
        {"snapshot_date": "date"},
        {
            "mob": "int",
            "installments_missed": "int",
            "first_missed_date": "date",
            "dpd": "int",
        },
    ),
    catalog.ATTRIBUTES: schema_of(
        CUSTOMER_MONTH, PERSONAL, all_of("int", ("age", *catalog.OCCUPATION_FLAGS))
    ),
    catalog.FINANCIALS: schema_of(
        CUSTOMER_MONTH,
        {name: rule.kind for name, rule in FINANCIAL_RULES.items()},
        all_of("int", ("credit_history_months", *catalog.CREDIT_FILE_FLAGS)),
    ),
    catalog.CLICKSTREAM: RAW[catalog.CLICKSTREAM],
}

_FEATURES = {**catalog.NUMERIC_TYPES, **all_of("int", catalog.FLAGS)}
_LABEL = {"label": "int"}
FEATURE_STORE = schema_of(CUSTOMER_MONTH, PERSONAL, _FEATURES)
COMBINED_STORE = schema_of(CUSTOMER_MONTH, PERSONAL, _FEATURES, _LABEL)
LABEL_STORE = schema_of(
    {
        "customer_id": "string",
        "loan_id": "string",
        "label": "int",
        "snapshot_date": "date",
        "label_def": "string",
    }
)
LABELLED_FEATURES = schema_of(CUSTOMER_MONTH, _FEATURES, _LABEL)
MONITORING_SET = schema_of(
    {"snapshot_date": "date"},
    {name: _FEATURES[name] for name in catalog.KEPT_FEATURES},
    _LABEL,
)

LOAN_LABELS = schema_of(
    {
        "loan_id": "string",
        "snapshot_date": "date",
        "label": "int",
        "n_rows": "bigint",
        "label_def": "string",
    }
)
CUSTOMER_PROFILES = schema_of(
    CUSTOMER_MONTH,
    {"first_seen": "date"},
    all_of("string", ("name", "age", "ssn", "occupation")),
)
CLICK_TOTALS = schema_of(
    {"customer_id": "string", "n_click_rows": "bigint"},
    all_of(
        "bigint",
        (
            f"{total}_{measure}"
            for measure in catalog.CLICK_MEASURES
            for total in ("sum", "n")
        ),
    ),
    all_of("double", catalog.CLICK_MEANS),
)
_APPLICATION = {
    "age": "int",
    "annual_income": "float",
    "outstanding_debt": "float",
    "interest_rate": "int",
}
APPLICATION_PARTS = schema_of(CUSTOMER_MONTH, _APPLICATION, {"dataset": "string"})
APPLICATIONS = schema_of(CUSTOMER_MONTH, _APPLICATION, {"batch_id": "bigint"})

_SCORE = {"model_name": "string", "model_predictions": "double"}
SCORES = schema_of(CUSTOMER_MONTH, _SCORE)
PREDICTIONS = schema_of(CUSTOMER_MONTH, _SCORE, {"data_type": "string"})
TREATMENT_PARAMETERS = all_of(
    "double", ("fill_value", "cap_low", "cap_high", "log_shift", "center", "spread")
)
TREATMENTS = schema_of(
    {"feature": "string", "treatment_group": "string"}, TREATMENT_PARAMETERS
)
CAPS_AND_LOGS = schema_of(
    {"feature": "string"}, all_of("double", ("cap_low", "cap_high", "log_shift"))
)
SCORECARDS = schema_of(
    {"model_name": "string", "feature": "string"},
    TREATMENT_PARAMETERS,
    {"weight": "double"},
)
SCORE_DRIFT = schema_of(
    {"model_name": "string", "snapshot_date": "date", "n_rows": "bigint"},
    {"mean_score": "double", "psi": "double", "drifted": "boolean"},
)

_SPLITS = ("train", "test", "oot")
RANKING_METRICS = ("auc", "gini", "f1", "precision_10", "lift_10")
MODEL_REGISTRY = schema_of(
    {
        "model_version": "string",
        "model_type": "string",
        "created_at": "timestamp",
        "model_date": "date",
    },
    all_of(
        "date", (f"{split}_{edge}" for split in _SPLITS for edge in ("start", "end"))
    ),
    all_of("bigint", (f"n_{split}" for split in _SPLITS)),
    all_of(
        "double",
        (
            f"{measure}_{split}"
            for measure in ("rate", *RANKING_METRICS)
            for split in _SPLITS
        ),
    ),
    {
        "reloaded_auc_oot": "double",
        "cross_validated_auc": "double",
        "best_params": "string",
    },
)
