"""DuckDB SQL equivalents of the queries in :mod:`riskmart.queries.scores`."""

from riskmart import catalog
from riskmart.queries.inputs_sql import IS_MODELLED, IS_OOT, SPLIT_EXPR, cells, query
from riskmart.queries.stores_sql import GOLD_CTES


def scorecard_predictions_sql(table: str, model_name: str | None = None) -> str:
    """Build a subquery that scores each row of ``table`` with the named scorecard, or all scorecards by default."""
    model_filter = f"model_name = '{model_name}'" if model_name else "true"
    numbered_rows = (
        f"(SELECT row_number() OVER () AS row_id, 1 AS intercept, * FROM {table})"
    )
    return f"""(
        SELECT customer_id, snapshot_date, model_name,
            1 / (1 + exp(-coalesce(sum(term ORDER BY feature), 0))) AS model_predictions
        FROM (
            SELECT *, coalesce(value, fill_value) AS filled,
                CASE WHEN filled < cap_low THEN cap_low ELSE filled END AS raised,
                CASE WHEN raised > cap_high THEN cap_high ELSE raised END AS capped,
                CASE WHEN log_shift IS NULL THEN capped
                    WHEN capped + log_shift > 0 THEN ln(capped + log_shift) END AS logged,
                (logged - coalesce(center, 0)) / nullif(coalesce(spread, 1), 0) * weight AS term
            FROM {cells(numbered_rows, ('intercept', *catalog.MODEL_INPUTS), 'row_id, customer_id, snapshot_date')}
            JOIN model_bank USING (feature) WHERE {model_filter})
        GROUP BY row_id, customer_id, snapshot_date, model_name)"""


INFERENCE_BACKFILL = f"""
    SELECT *, 'current' AS data_type FROM {scorecard_predictions_sql('feature_archive', 'scorecard_2024_03_01')}
    WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-01'"""
SCORE_FROM_EXTRACTS = query(
    *GOLD_CTES,
    f"SELECT * FROM {scorecard_predictions_sql('features', 'scorecard_2024_06_01')}",
)

_LABELLED_CTE = f"""labelled AS (
    SELECT model_name, snapshot_date, {SPLIT_EXPR} AS split, model_predictions AS score, label FROM model_scores
    LEFT JOIN (SELECT customer_id, snapshot_date, max(label) AS label FROM feature_archive
        GROUP BY ALL) USING (customer_id, snapshot_date))"""


def _ranked_cte(partition_by: str, condition: str) -> str:
    return f"""ranked AS (
        SELECT *, count(*) OVER (PARTITION BY {partition_by}) AS n,
            row_number() OVER (PARTITION BY {partition_by} ORDER BY score) - 1 AS position,
            rank() OVER (PARTITION BY {partition_by} ORDER BY score) + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2
                AS mid_rank
        FROM labelled WHERE label IS NOT NULL AND {condition})"""


_AUC = "(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"
_EVALUATION_CTES = (
    _LABELLED_CTE,
    _ranked_cte("model_name, split", IS_MODELLED),
    f"""evaluated AS (
        SELECT model_name, split, count(*) AS n_rows, sum(label)::BIGINT AS n_bad, {_AUC} AS auc, 2 * auc - 1 AS gini,
            coalesce(2 * count(*) FILTER (score > 0.5 AND label = 1) / nullif(count(*) FILTER (score > 0.5) + n_bad, 0),
                0) AS f1,
            avg(label) FILTER (score >= cut) AS precision_10, precision_10 / nullif(avg(label), 0) AS lift_10
        FROM ranked JOIN (SELECT model_name, split, score AS cut FROM ranked
            WHERE position = ceil(9 * (n - 1) / 10)) USING (model_name, split)
        GROUP BY model_name, split)""",
    """aucs AS (
        SELECT model_name, max(auc) FILTER (split = 'train') AS auc_train, max(auc) FILTER (split = 'test') AS auc_test,
            max(auc) FILTER (split = 'oot') AS auc_oot FROM evaluated GROUP BY model_name)""",
)
MODEL_EVALUATION = query(*_EVALUATION_CTES, "SELECT * FROM evaluated")
_STABILITY = """SELECT *, 100 * (auc_train - auc_test) / nullif(auc_train, 0) AS train_test_drop_pct,
        100 * (auc_test - auc_oot) / nullif(auc_test, 0) AS test_oot_drop_pct,
        100 * (auc_train - auc_oot) / nullif(auc_train, 0) AS train_oot_drop_pct,
        CASE WHEN train_test_drop_pct > 5 THEN 'overfit' WHEN train_test_drop_pct < 1 THEN 'good'
            WHEN train_test_drop_pct IS NOT NULL THEN 'fair' END AS generalisation,
        CASE WHEN test_oot_drop_pct > 10 THEN 'degraded' WHEN test_oot_drop_pct < 5 THEN 'stable'
            WHEN test_oot_drop_pct IS NOT NULL THEN 'fair' END AS time_stability,
        auc_train - auc_test > 0.05 AS overfit_gap, auc_test - auc_oot > 0.1 AS temporal_gap, auc_oot < 0.65 AS weak_oot
    FROM aucs"""
AUC_STABILITY = query(*_EVALUATION_CTES, _STABILITY)
STORED_MODEL_BACKTEST = query(
    *GOLD_CTES,
    f"predicted AS (SELECT *, row_number() OVER () AS prediction FROM {scorecard_predictions_sql('features')} WHERE {IS_MODELLED})",
    f"""labelled AS (
        SELECT *, {SPLIT_EXPR} AS split, model_predictions AS score FROM predicted
        LEFT JOIN (SELECT customer_id, (snapshot_date - INTERVAL 6 MONTH)::DATE AS snapshot_date, label FROM row_labels)
            USING (customer_id, snapshot_date))""",
    *_EVALUATION_CTES[1:],
    f"""SELECT model_name, split, n_scored, n_unlabelled, coalesce(n_rows, 0) AS n_rows, coalesce(n_bad, 0) AS n_bad,
        auc, gini, f1, precision_10, lift_10, generalisation, time_stability
    FROM (SELECT model_name, split, count(DISTINCT prediction) AS n_scored, count(*) - count(label) AS n_unlabelled
        FROM labelled GROUP BY ALL)
    LEFT JOIN evaluated USING (model_name, split) LEFT JOIN ({_STABILITY}) USING (model_name)""",
)
SCORE_CALIBRATION = query(
    _LABELLED_CTE,
    f"""SELECT model_name, split, least(9, floor(10 * score))::INTEGER AS band, count(*) AS n_rows,
        sum(label)::BIGINT AS n_bad, avg(score) AS mean_score, avg(label) AS default_rate,
        CASE WHEN abs(mean_score - default_rate) < 1e-9 THEN 0 ELSE mean_score - default_rate END AS gap
    FROM labelled WHERE label IS NOT NULL AND {IS_MODELLED} GROUP BY 1, 2, 3""",
)
MODEL_COMPARISON = query(
    *_EVALUATION_CTES,
    """SELECT model_name, metric, train_value, oot_value, train_value - oot_value AS degradation, stability, recommended
    FROM (
        SELECT model_name, unnest(['auc', 'gini']) AS metric, unnest([auc_train, 2 * auc_train - 1]) AS train_value,
            unnest([auc_oot, 2 * auc_oot - 1]) AS oot_value,
            CASE WHEN auc_train - auc_oot < 0.05 THEN 'EXCELLENT' WHEN auc_train - auc_oot < 0.1 THEN 'GOOD'
                ELSE 'POOR' END AS stability,
            row_number() OVER (ORDER BY auc_oot DESC, model_name) = 1 AS recommended
        FROM aucs WHERE auc_train IS NOT NULL AND auc_oot IS NOT NULL)""",
)
TOP_PERCENT_LIFT = query(
    _LABELLED_CTE,
    _ranked_cte("model_name", IS_OOT),
    """cuts AS (
        SELECT model_name, top_pct, score AS min_score
        FROM (SELECT *, unnest([1, 5, 10, 20, 30, 50]) AS top_pct FROM ranked)
        WHERE position = ceil((100 - top_pct) * (n - 1) / 100))""",
    """SELECT model_name, top_pct, min_score, count(*) FILTER (score >= min_score) AS n_selected,
        count(*) FILTER (score >= min_score AND label = 1) AS n_bad, n_bad / n_selected AS top_precision,
        top_precision / nullif(avg(label), 0) AS lift, n_bad / nullif(sum(label), 0) AS captured_share
    FROM ranked JOIN cuts USING (model_name) GROUP BY model_name, top_pct, min_score""",
)
MONTHLY_MODEL_PERFORMANCE = query(
    _LABELLED_CTE,
    _ranked_cte("model_name, snapshot_date", "true"),
    f"""SELECT *, 2 * auc - 1 AS gini
    FROM (SELECT model_name, snapshot_date, count(*) AS n_scored, count(label) AS n_labelled FROM labelled GROUP BY ALL)
    LEFT JOIN (SELECT model_name, snapshot_date, avg(label) AS default_rate, avg(score) AS mean_score, {_AUC} AS auc
        FROM ranked GROUP BY model_name, snapshot_date) USING (model_name, snapshot_date)""",
)
