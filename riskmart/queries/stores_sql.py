"""DuckDB SQL equivalents of the queries in :mod:`riskmart.queries.stores`."""

from riskmart import catalog
from riskmart.queries.inputs_sql import (
    ATTRIBUTES_CTE,
    CLICKS_CTE,
    FINANCIALS_CTE,
    IS_BAD,
    LEDGER_CTE,
    LOAN_ITEMS,
    active_flags,
    expand_template,
    flag,
    ledger_cte,
    monthly_snapshots_sql,
    query,
)

SILVER_LEDGER = query(LEDGER_CTE, "SELECT * FROM ledger")
SILVER_ATTRIBUTES = query(ATTRIBUTES_CTE, "SELECT * FROM attributes")
SILVER_FINANCIALS = query(FINANCIALS_CTE, "SELECT * FROM financials")
SILVER_CLICKSTREAM = query(CLICKS_CTE, "SELECT * FROM clicks")

_DERIVED_CTE = f"""derived AS (
    SELECT *, monthly_inhand_salary - total_emi_per_month AS disposable_income,
        total_emi_per_month / nullif(monthly_inhand_salary, 0) AS dti,
        {expand_template('loan_@', catalog.NAMED_LOAN_TYPES, ' + ')} AS num_active_loans,
        {flag('credit_history_months < 12')} AS credit_history_bucket_short,
        {flag('credit_history_months BETWEEN 12 AND 35')} AS credit_history_bucket_medium,
        {flag('credit_history_months >= 36')} AS credit_history_bucket_long, 0 AS credit_history_bucket_none,
        {flag('num_credit_inquiries < 6')} AS credit_inquiries_bucket_low,
        {flag('num_credit_inquiries BETWEEN 6 AND 10')} AS credit_inquiries_bucket_medium,
        {flag('num_credit_inquiries >= 11')} AS credit_inquiries_bucket_high,
        {flag('num_credit_inquiries IS NULL')} AS credit_inquiries_bucket_none
    FROM financials)"""
FINANCIAL_FEATURES = query(
    FINANCIALS_CTE,
    _DERIVED_CTE,
    f"""SELECT customer_id, snapshot_date, disposable_income, dti, num_active_loans, {expand_template('@', catalog.BUCKET_FLAGS)}
    FROM derived""",
)

_CLICK_MEAN_AGGS = expand_template("avg(@) AS avg_@", catalog.CLICK_METRICS)
PRELOAN_CTE = f"""preloan AS (
    SELECT customer_id, count(*) AS n_pairs, {_CLICK_MEAN_AGGS}
    FROM clicks JOIN (SELECT DISTINCT customer_id, snapshot_date AS loan_date FROM ledger
        WHERE mob = 0) USING (customer_id)
    WHERE snapshot_date < loan_date GROUP BY customer_id)"""
PRELOAN_CLICK_FEATURES = query(
    LEDGER_CTE, CLICKS_CTE, PRELOAN_CTE, "SELECT * EXCLUDE (n_pairs) FROM preloan"
)
POINT_IN_TIME_CLICK_FEATURES = query(
    CLICKS_CTE,
    f"""SELECT a.customer_id, a.snapshot_date, count(c.snapshot_date) AS n_click_rows, {_CLICK_MEAN_AGGS}
    FROM (SELECT DISTINCT customer_id, snapshot_date FROM {monthly_snapshots_sql('customer_attributes')}) a
    LEFT JOIN clicks c ON c.customer_id = a.customer_id AND c.snapshot_date < a.snapshot_date GROUP BY ALL""",
)

VALID_FEATURE_MONTHS = f"""
    SELECT snapshot_date AS feature_month, (snapshot_date + INTERVAL 6 MONTH)::DATE AS label_month,
        CASE WHEN snapshot_date > DATE '2024-09-01' THEN 'after_run_date'
            WHEN snapshot_date + INTERVAL 6 MONTH > DATE '2024-12-31' THEN 'beyond_dataset'
            WHEN snapshot_date + INTERVAL 6 MONTH NOT IN (SELECT snapshot_date
                FROM {monthly_snapshots_sql('loan_ledger')}) THEN 'no_ledger'
            ELSE 'valid' END AS status
    FROM (SELECT snapshot_date FROM {monthly_snapshots_sql('customer_attributes')} INTERSECT SELECT snapshot_date
        FROM {monthly_snapshots_sql('customer_financials')})"""

_LABELS_CTE = f"""row_labels AS (
    SELECT customer_id, loan_id, {IS_BAD} AS label, snapshot_date, '30dpd_6mob' AS label_def FROM ledger
    WHERE mob = 6)"""
_FEATURES_CTE = """features AS (
    SELECT * FROM attributes JOIN derived USING (customer_id, snapshot_date) LEFT JOIN preloan USING (customer_id)
    WHERE snapshot_date <= DATE '2024-06-01' AND snapshot_date + INTERVAL 6 MONTH <= DATE '2024-12-31'
        AND snapshot_date + INTERVAL 6 MONTH IN (SELECT snapshot_date FROM ledger))"""
_COMBINED_CTE = """combined AS (
    SELECT f.*, l.label FROM features f
    JOIN row_labels l ON l.customer_id = f.customer_id AND l.snapshot_date = f.snapshot_date + INTERVAL 6 MONTH)"""
GOLD_CTES = (
    LEDGER_CTE,
    ATTRIBUTES_CTE,
    FINANCIALS_CTE,
    CLICKS_CTE,
    _DERIVED_CTE,
    PRELOAN_CTE,
    _LABELS_CTE,
    _FEATURES_CTE,
    _COMBINED_CTE,
)

_STORED_COLUMNS = (
    f"customer_id, snapshot_date, name, ssn, {expand_template('@', catalog.NUMERIC)}"
)
LABEL_STORE = query(LEDGER_CTE, _LABELS_CTE, "SELECT * FROM row_labels")
FEATURE_STORE = query(
    *GOLD_CTES, f"SELECT {_STORED_COLUMNS}, {active_flags(catalog.FLAGS)} FROM features"
)
COMBINED_STORE = query(
    *GOLD_CTES,
    f"SELECT {_STORED_COLUMNS}, label, {active_flags(catalog.FLAGS)} FROM combined",
)

_RESEND_CTE = ledger_cte("ledger_resend", "resend")
_RELOADED_CTE = """reloaded AS (
    SELECT *, false AS reloaded FROM ledger WHERE snapshot_date NOT IN (SELECT snapshot_date FROM resend)
    UNION ALL SELECT *, true FROM resend)"""
LEDGER_MONTH_RELOAD = query(
    LEDGER_CTE,
    _RESEND_CTE,
    _RELOADED_CTE,
    f"""SELECT snapshot_date, reloaded, count(*) AS n_rows, count(DISTINCT loan_id) AS n_loans,
        sum(overdue_amt::DOUBLE) AS overdue_total, sum({IS_BAD})::BIGINT AS n_bad FROM reloaded GROUP BY ALL""",
)
LABEL_STORE_REFRESH = query(
    LEDGER_CTE,
    _RESEND_CTE,
    _RELOADED_CTE,
    f"""SELECT loan_id, snapshot_date,
        CASE WHEN old_label IS NULL THEN 'inserted' WHEN new_label IS NULL THEN 'deleted' ELSE 'updated' END AS change,
        old_label, new_label
    FROM (SELECT loan_id, snapshot_date, max({IS_BAD}) AS old_label FROM ledger WHERE mob = 6 GROUP BY ALL)
    FULL JOIN (SELECT loan_id, snapshot_date, max({IS_BAD}) AS new_label FROM reloaded WHERE mob = 6 GROUP BY ALL)
        USING (loan_id, snapshot_date)
    WHERE old_label IS DISTINCT FROM new_label""",
)

MONTHLY_SCHEMA_MERGE = query(
    f"""lists AS (
        SELECT snapshot_date, list_distinct(list_transform(
            {LOAN_ITEMS}, lambda item: 'loan_' || regexp_replace(item, '[^a-z0-9]', '_', 'g'))) AS names
        FROM {monthly_snapshots_sql('customer_financials')})""",
    """ones AS (
        SELECT *, count(*) AS n FROM (SELECT snapshot_date, unnest(names) AS column_name FROM lists) GROUP BY ALL)""",
    """SELECT snapshot_date, column_name, coalesce(n, 0) AS n_ones, coalesce(n_rows - n, 0) AS n_zeros,
        CASE WHEN n IS NULL THEN n_rows ELSE 0 END AS n_nulls
    FROM (SELECT snapshot_date, count(*) AS n_rows, unnest((SELECT list(DISTINCT column_name) FROM ones)) AS column_name
        FROM lists GROUP BY snapshot_date)
    LEFT JOIN ones USING (snapshot_date, column_name)""",
)
