"""Dataset, category and feature names shared across all layers."""

LEDGER = "loan_ledger"
ATTRIBUTES = "customer_attributes"
FINANCIALS = "customer_financials"
CLICKSTREAM = "clickstream"
EXTRACTS = (LEDGER, ATTRIBUTES, FINANCIALS, CLICKSTREAM)

# Categories encoded as flag columns. Saved models reference features by name, so the spelling must not change.
OCCUPATIONS = (
    "developer",
    "scientist",
    "engineer",
    "teacher",
    "manager",
    "enterpreneur",
    "mechanic",
    "musician",
    "architect",
    "writer",
    "accountant",
    "journalist",
    "lawyer",
    "doctor",
    "media_manager",
)
CREDIT_MIXES = ("Good", "Standard")
MINIMUM_PAYMENT_ANSWERS = ("Yes", "No", "NM")
PAYMENT_BEHAVIOURS = tuple(
    f"{spending}_spent_{size}_value_payments"
    for spending in ("High", "Low")
    for size in ("Large", "Medium", "Small")
)
UNSPECIFIED_LOAN = "not_specified"
NAMED_LOAN_TYPES = (
    "debt_consolidation_loan",
    "personal_loan",
    "payday_loan",
    "mortgage_loan",
    "credit_builder_loan",
    "auto_loan",
    "home_equity_loan",
    "student_loan",
)
LOAN_TYPES = (UNSPECIFIED_LOAN, *NAMED_LOAN_TYPES)


def flag_column_name(prefix: str, category: str) -> str:
    """Return the flag column name for a prefix and category."""
    return f"{prefix}_{category.lower()}"


def _flag_column_names(prefix: str, *categories: str) -> tuple[str, ...]:
    return tuple(flag_column_name(prefix, category) for category in categories)


OCCUPATION_FLAGS = _flag_column_names("occupation", *OCCUPATIONS, "unknown")
CREDIT_FILE_FLAGS = (
    *_flag_column_names("credit_mix", "none", *CREDIT_MIXES),
    *_flag_column_names("payment_of_min_amount", *MINIMUM_PAYMENT_ANSWERS, "none"),
    *_flag_column_names("payment_behaviour", *PAYMENT_BEHAVIOURS, "none"),
    *_flag_column_names("loan", *LOAN_TYPES),
)
BUCKET_FLAGS = (
    *_flag_column_names("credit_history_bucket", "short", "medium", "long", "none"),
    *_flag_column_names("credit_inquiries_bucket", "low", "medium", "high", "none"),
)
FLAGS = (*OCCUPATION_FLAGS, *CREDIT_FILE_FLAGS, *BUCKET_FLAGS)

CLICK_METRICS = tuple(f"fe_{i}" for i in range(1, 21))
CLICK_MEANS = tuple(f"avg_{metric}" for metric in CLICK_METRICS)

# Numeric features and their data types, in gold table column order.
NUMERIC_TYPES = {
    "age": "int",
    "annual_income": "float",
    "monthly_inhand_salary": "float",
    "num_bank_accounts": "int",
    "num_credit_card": "int",
    "interest_rate": "int",
    "num_of_loan": "int",
    "delay_from_due_date": "int",
    "num_of_delayed_payment": "int",
    "changed_credit_limit": "float",
    "outstanding_debt": "float",
    "credit_utilization_ratio": "float",
    "total_emi_per_month": "float",
    "amount_invested_monthly": "float",
    "monthly_balance": "float",
    "disposable_income": "float",
    "dti": "float",
    "num_active_loans": "int",
    **dict.fromkeys(CLICK_MEANS, "double"),
}
NUMERIC = tuple(NUMERIC_TYPES)
DISCRETE = (
    "num_bank_accounts",
    "num_credit_card",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_active_loans",
)
CONTINUOUS = tuple(name for name in NUMERIC if name not in DISCRETE + CLICK_MEANS)
FEATURES = (*NUMERIC, *FLAGS)

# Highly collinear features, excluded from both modelling and monitoring.
COLLINEAR = (
    "monthly_inhand_salary",
    "num_active_loans",
    "credit_history_bucket_medium",
    "credit_inquiries_bucket_medium",
)
SELECTED_NUMERIC = tuple(name for name in NUMERIC if name not in COLLINEAR)
SELECTED_FLAGS = tuple(name for name in FLAGS if name not in COLLINEAR)
SELECTED_FEATURES = (*SELECTED_NUMERIC, *SELECTED_FLAGS)
MONITORED_COLUMNS = (*SELECTED_FEATURES, "label")

# Numeric model inputs grouped by preprocessing strategy; high, medium and low indicate how heavy-tailed they are.
# annual_income is monitored but belongs to no group, so it is not a model input.
TREATMENT_GROUPS = {
    "high": (
        "outstanding_debt",
        "total_emi_per_month",
        "amount_invested_monthly",
        "monthly_balance",
        "dti",
    ),
    "medium": ("disposable_income",),
    "low": ("age", "interest_rate", "changed_credit_limit", "credit_utilization_ratio"),
    "count": (
        "num_of_loan",
        "num_credit_card",
        "num_of_delayed_payment",
        "num_bank_accounts",
        "delay_from_due_date",
    ),
    "click": CLICK_MEANS,
}
TREATMENT_GROUP_BY_FEATURE = {
    feature: group
    for group, features in TREATMENT_GROUPS.items()
    for feature in features
}
TREATED_FEATURES = tuple(name for name in NUMERIC if name in TREATMENT_GROUP_BY_FEATURE)
MODEL_INPUTS = (*TREATED_FEATURES, *SELECTED_FLAGS)
