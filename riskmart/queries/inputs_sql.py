"""Shared DuckDB SQL for the ``*_sql`` modules: cleaned extracts and common date filters.

The SQL reads the source tables through views of the same names and expresses results with simple
row-level and pairwise logic. ``*_CTE`` constants are common table expressions for :func:`query`.
"""

from __future__ import annotations

from collections.abc import Iterable

from riskmart import catalog


def query(*parts: str) -> str:
    """Build a statement from CTEs followed by a final ``SELECT``, deduplicating the CTEs."""
    *ctes, select = parts
    return f"WITH {', '.join(dict.fromkeys(ctes))} {select}" if ctes else select


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def day(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` string as a date, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


def _parse_number_sql(expr: str, sql_type: str) -> str:
    pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS {sql_type})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_int_sql(expr: str) -> str:
    """Return SQL that parses a string as an integer, or null if invalid."""
    return f"try_cast(trunc({_parse_number_sql(expr, 'DOUBLE')}) AS INTEGER)"


def parse_float_sql(expr: str) -> str:
    """Return SQL that parses a string as a 32-bit float, or null if invalid."""
    return _parse_number_sql(expr, "FLOAT")


def flag(condition: str) -> str:
    """Return SQL that evaluates to 1 when the condition is true and 0 otherwise."""
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def monthly_snapshots_sql(table: str) -> str:
    """Return SQL that filters a raw table to snapshots dated the first of a month."""
    typed_sql = f"SELECT * REPLACE ({day('snapshot_date::VARCHAR')} AS snapshot_date) FROM {table}"
    return f"(SELECT * FROM ({typed_sql}) WHERE day(snapshot_date) = 1)"


def cells(table: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Return SQL that unpivots ``columns`` into ``feature`` and ``value``, retaining ``id_columns``."""
    columns = list(columns)
    names = expand_template("'@'", columns)
    values = expand_template("@::DOUBLE", columns)
    select_prefix = f"{id_columns}, " if id_columns else ""
    return f"(SELECT {select_prefix}unnest([{names}]) AS feature, unnest([{values}]) AS value FROM {table})"


def active_flags(flags: Iterable[str]) -> str:
    """Return SQL for a sorted, comma-separated list of the flags set to 1."""
    names = expand_template("CASE WHEN @ = 1 THEN '@' END", sorted(flags))
    return f"concat_ws(',', {names}) AS active_flags"


def psi_term_sql(p: str, q: str) -> str:
    """Return SQL for one bin's population stability index (PSI) term, given its two proportions."""
    p, q = (f"CASE WHEN {share} = 0 THEN 0.0001 ELSE {share} END" for share in (p, q))
    return f"(({p}) - ({q})) * ln(({p}) / ({q}))"


def ledger_cte(table: str, cte_name: str) -> str:
    """Build a CTE that casts a raw ledger table's columns and adds days past due."""
    amounts = expand_template(
        f"coalesce({parse_float_sql('@')}, 0) AS @",
        ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"),
    )
    return f"""{cte_name} AS (
        SELECT *, CASE WHEN overdue_amt > 0 THEN (snapshot_date - first_missed_date)::INTEGER ELSE 0 END AS dpd
        FROM (
            SELECT *, installment_num AS mob,
                CASE WHEN due_amt = 0 THEN 0 ELSE ceil(overdue_amt::DOUBLE / due_amt::DOUBLE)::INTEGER END
                    AS installments_missed,
                CASE WHEN installments_missed > 0 THEN (snapshot_date - to_months(installments_missed))::DATE END
                    AS first_missed_date
            FROM (
                SELECT loan_id, customer_id, {day('loan_start_date')} AS loan_start_date,
                    {expand_template(f"coalesce({parse_int_sql('@')}, 0) AS @", ("tenure", "installment_num"))}, {amounts}, snapshot_date
                FROM {monthly_snapshots_sql(table)})))"""


def _null_if_above_sql(expr: str, limit: int) -> str:
    return f"CASE WHEN {expr} <= {limit} THEN ({expr})::INTEGER END"


def _strip_underscores_sql(column: str) -> str:
    return f"replace({column}, '_', '')"


def _parse_abs_int_sql(expr: str) -> str:
    return f"abs(({parse_int_sql(expr)})::BIGINT)"


def _parse_credit_history_sql(unit: str) -> str:
    return rf"coalesce(try_cast(regexp_extract(credit_history_age, '([0-9]+)[\s\v]+{unit}', 1) AS INTEGER), 0)"


CLEANED_AGE = _null_if_above_sql(_parse_abs_int_sql(_strip_underscores_sql("age")), 120)
CLEANED_NUMBERS = {
    "annual_income": parse_float_sql(_strip_underscores_sql("annual_income")),
    "monthly_inhand_salary": parse_float_sql("monthly_inhand_salary"),
    "num_bank_accounts": _null_if_above_sql(
        _parse_abs_int_sql("num_bank_accounts"), 15
    ),
    "num_credit_card": _null_if_above_sql(parse_int_sql("num_credit_card"), 15),
    "interest_rate": _null_if_above_sql(parse_int_sql("interest_rate"), 40),
    "num_of_loan": _null_if_above_sql(
        _parse_abs_int_sql(_strip_underscores_sql("num_of_loan")), 15
    ),
    "delay_from_due_date": f"try_cast({_parse_abs_int_sql('delay_from_due_date')} AS INTEGER)",
    "num_of_delayed_payment": (
        f"CASE WHEN regexp_full_match({_strip_underscores_sql('num_of_delayed_payment')}, '[0-9]+') "
        f"THEN {_null_if_above_sql(parse_int_sql(_strip_underscores_sql('num_of_delayed_payment')), 50)} END"
    ),
    "changed_credit_limit": f"abs({parse_float_sql('changed_credit_limit')})",
    "outstanding_debt": parse_float_sql(_strip_underscores_sql("outstanding_debt")),
    "credit_utilization_ratio": parse_float_sql("credit_utilization_ratio"),
    "total_emi_per_month": (
        f"CASE WHEN {parse_float_sql('total_emi_per_month')} > 1000 THEN 1000 ELSE {parse_float_sql('total_emi_per_month')} END"
    ),
    "amount_invested_monthly": parse_float_sql("amount_invested_monthly"),
    "monthly_balance": parse_float_sql("monthly_balance"),
    "num_credit_inquiries": _null_if_above_sql(
        parse_int_sql("num_credit_inquiries"), 30
    ),
}
_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]+"
LOAN_ITEMS = (
    "list_filter(list_transform(regexp_split_to_array(lower(coalesce(type_of_loan, '')), ',|and'), "
    f"lambda item: regexp_replace(item, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')), lambda item: item <> '')"
)

LEDGER_CTE = ledger_cte("loan_ledger", "ledger")
IS_BAD = flag("dpd >= 30")

_OCCUPATION_FLAG = flag(
    "trim(lower(replace(occupation, '_', ' ')), ' ') = replace('@', '_', ' ')"
)
ATTRIBUTES_CTE = rf"""attributes AS (
    SELECT customer_id, snapshot_date, trim(regexp_replace(name, '[^A-Za-z\s\v-]', '', 'g'), ' ') AS name,
        CASE WHEN regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') THEN ssn END AS ssn,
        {CLEANED_AGE} AS age, {expand_template(f"{_OCCUPATION_FLAG} AS occupation_@", catalog.OCCUPATIONS)},
        {flag("occupation IS NULL OR regexp_full_match(occupation, '_+')")} AS occupation_unknown
    FROM {monthly_snapshots_sql('customer_attributes')})"""


def _one_hot_sql(column: str, values: Iterable[str]) -> str:
    return ", ".join(
        f"{flag(f'{column} = {value!r}')} AS {column}_{value.lower()}"
        for value in values
    )


_LOAN_FLAG = flag(
    "list_contains(list_transform(items, lambda item: translate(item, ' -', '__')), '@')"
)
FINANCIALS_CTE = f"""financials AS (
    SELECT customer_id, snapshot_date, {", ".join(f"{expr} AS {name}" for name, expr in CLEANED_NUMBERS.items())},
        12 * {_parse_credit_history_sql('Years')} + {_parse_credit_history_sql('Months')} AS credit_history_months,
        {flag("credit_mix IS NULL OR credit_mix = '_'")} AS credit_mix_none,
        {_one_hot_sql('credit_mix', catalog.CREDIT_MIXES)},
        {_one_hot_sql('payment_of_min_amount', catalog.MINIMUM_PAYMENT_ANSWERS)},
        {flag('payment_of_min_amount IS NULL')} AS payment_of_min_amount_none,
        {_one_hot_sql('payment_behaviour', catalog.PAYMENT_BEHAVIOURS)}, 0 AS payment_behaviour_none,
        {expand_template(f"{_LOAN_FLAG} AS loan_@", catalog.LOAN_TYPES)}
    FROM (SELECT *, {LOAN_ITEMS} AS items FROM {monthly_snapshots_sql('customer_financials')}))"""

CLICKS_CTE = f"clicks AS {monthly_snapshots_sql('clickstream')}"

IS_TRAIN = "snapshot_date BETWEEN DATE '2023-04-01' AND DATE '2024-01-01'"
IS_OOT = "snapshot_date BETWEEN DATE '2024-04-01' AND DATE '2024-05-31'"
IS_MODELLED = "snapshot_date BETWEEN DATE '2023-04-01' AND DATE '2024-05-31'"
IS_CURRENT = "snapshot_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"
SPLIT_EXPR = (
    f"CASE WHEN {IS_TRAIN} THEN 'train' WHEN {IS_OOT} THEN 'oot' ELSE 'test' END"
)
TRAIN_CTE = f"train AS (SELECT * FROM feature_archive WHERE {IS_TRAIN})"
RUNS_CTE = """runs AS (
    SELECT unnest(generate_series(DATE '2024-03-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS run_date)"""


def skewness(table: str) -> str:
    """Return SQL for population skewness and excess kurtosis per feature of an unpivoted table (null if constant)."""
    return f"""(
        SELECT feature, count(value) AS n_values,
            CASE WHEN min(value) < max(value) THEN avg(offset_ ** 3) / avg(offset_ ** 2) ** 1.5 END AS skewness,
            CASE WHEN min(value) < max(value) THEN avg(offset_ ** 4) / avg(offset_ ** 2) ** 2 - 3 END AS kurtosis
        FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS offset_ FROM {table}) GROUP BY feature)"""
