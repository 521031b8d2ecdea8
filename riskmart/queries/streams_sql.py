"""DuckDB SQL that reproduces the final output of the queries in :mod:`riskmart.queries.streams`."""

from riskmart.queries.inputs_sql import (
    ATTRIBUTES_CTE,
    CLICKS_CTE,
    FINANCIALS_CTE,
    IS_BAD,
    LEDGER_CTE,
    psi_term_sql,
    query,
)
from riskmart.queries.scores_sql import scorecard_predictions_sql
from riskmart.queries.stores_sql import PRELOAN_CTE

STREAM_LEDGER_LABELS = query(
    LEDGER_CTE,
    f"""SELECT loan_id, snapshot_date, max({IS_BAD}) AS label, count(*) AS n_rows, '30dpd_6mob' AS label_def
    FROM ledger WHERE mob = 6 GROUP BY loan_id, snapshot_date""",
)
STREAM_PRELOAN_CLICKS = query(
    LEDGER_CTE, CLICKS_CTE, PRELOAN_CTE, "SELECT * FROM preloan"
)
STREAM_APPLICATION_JOIN = query(
    ATTRIBUTES_CTE,
    FINANCIALS_CTE,
    """SELECT customer_id, snapshot_date, age, annual_income, outstanding_debt, interest_rate
    FROM attributes JOIN financials USING (customer_id, snapshot_date)""",
)
STREAM_SCORING = f"SELECT * FROM {scorecard_predictions_sql('feature_archive', 'scorecard_2024_06_01')}"
STREAM_PREDICTION_DRIFT = query(
    """placed AS (
        SELECT *, unnest(range(10)) AS bin, least(9, floor(10 * model_predictions)) AS own_bin FROM model_scores)""",
    """expected AS (
        SELECT model_name, bin, avg((bin = own_bin)::INTEGER) AS p
        FROM placed WHERE data_type = 'training' GROUP BY ALL)""",
    """observed AS (
        SELECT model_name, snapshot_date, bin, count(*) AS n_rows, avg(model_predictions) AS mean_score,
            avg((bin = own_bin)::INTEGER) AS q
        FROM placed WHERE data_type = 'current' GROUP BY ALL)""",
    f"""SELECT model_name, snapshot_date, max(n_rows) AS n_rows, max(mean_score) AS mean_score,
        sum({psi_term_sql('p', 'q')}) AS psi,
        coalesce(psi >= 0.2, false) AS drifted
    FROM observed LEFT JOIN expected USING (model_name, bin) GROUP BY model_name, snapshot_date""",
)
