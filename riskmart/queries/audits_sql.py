"""DuckDB reference SQL for the queries in :mod:`riskmart.queries.audits`."""

from riskmart import catalog
from riskmart.queries.inputs_sql import (
    CLEANED_AGE,
    CLEANED_NUMBERS,
    CLICKS_CTE,
    IS_BAD,
    LEDGER_CTE,
    LOAN_ITEMS,
    day,
    expand_template,
    monthly_snapshots_sql,
    query,
    parse_float_sql,
    parse_int_sql,
)

_UNION_ALL = " UNION ALL "

SOURCE_ROW_AUDIT = expand_template(
    f"""SELECT '@' AS dataset, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE @))::INTEGER AS n_columns,
        count(DISTINCT customer_id) AS n_customers, count(*) - count(customer_id) AS n_null_customer,
        min(dated) AS first_date, max(dated) AS last_date,
        (count(DISTINCT dated) FILTER (day(dated) = 1))::INTEGER AS n_months,
        count(*) - count(dated) AS n_undated, count(*) FILTER (day(dated) <> 1) AS n_mid_month
    FROM (SELECT customer_id, {day('snapshot_date::VARCHAR')} AS dated FROM @)""",
    catalog.EXTRACTS,
    _UNION_ALL,
)


def _duplicate_rows_sql(table: str) -> str:
    entity_key, period_key = (
        ("loan_id", "installment_num")
        if table == catalog.LEDGER
        else ("customer_id", "snapshot_date")
    )
    return f"""
        SELECT '{table}' AS dataset, (SELECT count(*) FROM {table}) AS n_rows,
            (SELECT count(*) FROM {table}) - (SELECT count(*)
                FROM (SELECT DISTINCT * FROM {table})) AS n_duplicate_rows,
            count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (variants > 1) AS n_conflicting_keys,
            coalesce(max(n), 0) AS max_rows_per_key
        FROM (SELECT count(*) AS n, count(DISTINCT whole_row) AS variants FROM {table} whole_row
            WHERE {entity_key} IS NOT NULL AND {period_key} IS NOT NULL GROUP BY {entity_key}, {period_key})"""


DUPLICATE_ROWS = _UNION_ALL.join(map(_duplicate_rows_sql, catalog.EXTRACTS))


def _cleaning_audit_sql(table: str, column: str, cleaned_expr: str) -> str:
    parsed_expr = (
        parse_float_sql(column)
        if catalog.NUMERIC_TYPES.get(column) == "float"
        else parse_int_sql(column)
    )
    return f"""
        SELECT '{column}' AS column_name, snapshot_date, count(*) AS n_rows, count(*) - count(raw) AS n_missing,
            count(raw) - count(cleaned) AS n_discarded,
            count(cleaned) FILTER (cleaned IS DISTINCT FROM direct) AS n_repaired,
            count(*) FILTER (cleaned = direct) AS n_kept
        FROM (SELECT snapshot_date, {column} AS raw, {cleaned_expr} AS cleaned, {parsed_expr} AS direct FROM {monthly_snapshots_sql(table)})
        GROUP BY snapshot_date"""


CLEANING_AUDIT = _UNION_ALL.join(
    [
        _cleaning_audit_sql(catalog.ATTRIBUTES, "age", CLEANED_AGE),
        *(
            _cleaning_audit_sql(catalog.FINANCIALS, column, cleaned_expr)
            for column, cleaned_expr in CLEANED_NUMBERS.items()
        ),
    ]
)

LOAN_TYPE_VOCABULARY = f"""
    SELECT snapshot_date, loan_type, count(DISTINCT row_id) AS n_rows, count(*) AS n_mentions,
        translate(loan_type, ' -', '__') IN ({expand_template("'@'", catalog.LOAN_TYPES)}) AS known
    FROM (SELECT row_id, snapshot_date, unnest({LOAN_ITEMS}) AS loan_type
        FROM (SELECT row_number() OVER () AS row_id, * FROM {monthly_snapshots_sql('customer_financials')}))
    GROUP BY snapshot_date, loan_type"""

_APPLICATIONS_CTE = f"applications AS (SELECT DISTINCT customer_id, snapshot_date FROM {monthly_snapshots_sql('customer_attributes')})"
APPLICATION_FUNNEL = query(
    LEDGER_CTE,
    _APPLICATIONS_CTE,
    f"""matched AS (
        SELECT snapshot_date,
            EXISTS (SELECT 1 FROM {monthly_snapshots_sql('customer_financials')} f
                WHERE f.customer_id = a.customer_id AND f.snapshot_date = a.snapshot_date) AS filed,
            EXISTS (SELECT 1 FROM ledger l WHERE l.customer_id = a.customer_id AND mob = 6
                AND l.snapshot_date = a.snapshot_date + INTERVAL 6 MONTH) AS labelled
        FROM applications a)""",
    """SELECT snapshot_date, count(*) AS n_applications, count(*) FILTER (filed) AS n_with_credit_file,
        count(*) FILTER (filed AND labelled) AS n_labelled, n_labelled / n_applications AS labelled_share
    FROM matched GROUP BY snapshot_date""",
)
CLICK_LEAKAGE_AUDIT = query(
    LEDGER_CTE,
    CLICKS_CTE,
    _APPLICATIONS_CTE,
    """averaged AS (
        SELECT customer_id, max(c.snapshot_date) AS latest FROM clicks c JOIN ledger l USING (customer_id)
        WHERE mob = 0 AND c.snapshot_date < l.snapshot_date GROUP BY customer_id)""",
    """SELECT snapshot_date, count(*) AS n_applications, count(latest) AS n_with_activity,
        count(*) FILTER (latest >= snapshot_date) AS n_leaking, n_leaking / n_applications AS leaking_share
    FROM applications LEFT JOIN averaged USING (customer_id) GROUP BY snapshot_date""",
)

_IS_COMPLETED = "loan_start_date < DATE '2024-01-01'"
BAD_RATE_BY_MOB = query(
    LEDGER_CTE,
    f"""SELECT mob, count(*) AS n_rows, sum({IS_BAD})::BIGINT AS n_bad, avg({IS_BAD}) AS bad_rate
    FROM ledger WHERE {_IS_COMPLETED} GROUP BY mob""",
)
MATURED_BAD_LOANS = query(
    LEDGER_CTE,
    f"""SELECT loan_id, customer_id, loan_start_date, snapshot_date, overdue_amt, dpd, {IS_BAD} AS dpd_flag
    FROM ledger WHERE {_IS_COMPLETED} AND mob = 10""",
)
VINTAGE_BAD_RATES = query(
    LEDGER_CTE,
    """dated AS (
        SELECT *, date_trunc('month', loan_start_date)::DATE AS vintage
        FROM ledger WHERE loan_start_date IS NOT NULL)""",
    """SELECT vintage, mob, count(DISTINCT loan_id) AS n_loans, count(DISTINCT loan_id) FILTER (dpd >= 30) AS n_bad,
        count(DISTINCT loan_id) FILTER (first_bad <= mob) AS n_ever_bad, n_bad / n_loans AS bad_rate,
        n_ever_bad / n_loans AS ever_bad_rate
    FROM dated LEFT JOIN (SELECT vintage, loan_id, min(mob) AS first_bad FROM dated WHERE dpd >= 30 GROUP BY ALL)
        USING (vintage, loan_id)
    GROUP BY vintage, mob""",
)
LABEL_DEFINITION_GRID = query(
    LEDGER_CTE,
    "grid AS (SELECT months::INTEGER AS mob_cutoff, unnest([30, 60, 90]) AS dpd_cutoff FROM range(1, 10) r(months))",
    """states AS (
        SELECT *, loan_id IN (SELECT loan_id FROM ledger WHERE mob = 10 AND dpd >= 30) AS mature_bad FROM ledger)""",
    """SELECT mob_cutoff, dpd_cutoff, dpd_cutoff || 'dpd_' || mob_cutoff || 'mob' AS label_def,
        count(DISTINCT loan_id) AS n_loans, count(DISTINCT loan_id) FILTER (dpd >= dpd_cutoff) AS n_bad,
        n_bad / nullif(n_loans, 0) AS bad_rate, count(DISTINCT loan_id) FILTER (mature_bad) AS n_mature_bad,
        count(DISTINCT loan_id) FILTER (mature_bad AND dpd >= dpd_cutoff) AS n_caught
    FROM grid LEFT JOIN states ON mob = mob_cutoff GROUP BY mob_cutoff, dpd_cutoff""",
)

DELINQUENCY_ROLL_RATES = query(
    LEDGER_CTE,
    """states AS (
        SELECT loan_id, snapshot_date, max(CASE WHEN overdue_amt > 0 AND due_amt > 0
            THEN least(ceil(overdue_amt::DOUBLE / due_amt::DOUBLE), 10000) ELSE 0 END)::INTEGER AS missed
        FROM ledger GROUP BY ALL)""",
    """moves AS (
        SELECT a.snapshot_date, a.missed AS from_missed, b.missed AS to_missed, count(*) AS n_loans
        FROM states a JOIN states b ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
        GROUP BY ALL)""",
    """SELECT *, (sum(n_loans) OVER (PARTITION BY snapshot_date, from_missed))::BIGINT AS n_from,
        n_loans / n_from AS roll_rate FROM moves""",
)
