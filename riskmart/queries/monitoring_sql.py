"""DuckDB SQL equivalents of the :mod:`riskmart.queries.monitoring` queries."""

from riskmart import catalog
from riskmart.queries.exploration_sql import duplicate_columns_sql
from riskmart.queries.inputs_sql import (
    IS_CURRENT,
    IS_TRAIN,
    RUNS_CTE,
    cells,
    expand_template,
    psi_term_sql,
    query,
)

_IS_CATEGORICAL = (
    f"""feature IN ({expand_template("'@'", (*catalog.SELECTED_FLAGS, 'label'))})"""
)
_IN_REFERENCE = "FILTER (dataset = 'reference')"
_IN_CURRENT = "FILTER (dataset = 'current')"
_HAS_BOTH_DATASETS = "(SELECT count(DISTINCT dataset) = 2 FROM sets)"


def _binned(table: str, group_by: str, is_categorical: str = "false") -> str:
    return f"""(
        SELECT *, min(value) OVER w AS low, max(value) OVER w AS high, (ceil(log2(count(*) OVER w)) + 1)::INTEGER AS k,
            CASE WHEN {is_categorical} THEN value WHEN low = high THEN 0
                ELSE least(k - 1, floor(k * (value - low) / (high - low))) END AS bin
        FROM {table} WHERE value IS NOT NULL WINDOW w AS (PARTITION BY {group_by}))"""


def _psi_sql(table: str, group_by: str, is_categorical: str = "false") -> str:
    return f"""(
        SELECT {group_by}, sum({psi_term_sql('p', 'q')}) AS psi FROM (
            SELECT *, in_reference / nullif(sum(in_reference) OVER w, 0) AS p,
                in_current / nullif(sum(in_current) OVER w, 0) AS q
            FROM (SELECT {group_by}, bin, count(*) {_IN_REFERENCE} AS in_reference, count(*) {_IN_CURRENT} AS in_current
                FROM {_binned(table, group_by, is_categorical)} GROUP BY ALL)
            WINDOW w AS (PARTITION BY {group_by}))
        GROUP BY {group_by})"""


def _histogram_sql(table: str, group_by: str) -> str:
    return f"""(
        WITH binned AS {_binned(table, group_by)}
        SELECT {group_by}, bin, low + bin * (high - low) / k AS bin_low, low + (bin + 1) * (high - low) / k AS bin_high,
            count(*) {_IN_REFERENCE} AS n_reference, count(*) {_IN_CURRENT} AS n_current
        FROM (SELECT *, unnest(range(k))::INTEGER AS bin FROM (SELECT DISTINCT {group_by}, low, high, k FROM binned))
        LEFT JOIN (SELECT {group_by}, bin::INTEGER AS bin, dataset FROM binned) USING ({group_by}, bin)
        GROUP BY {group_by}, bin, low, high, k)"""


_ALL_COLUMNS = expand_template("@", catalog.MONITORED_COLUMNS)
_DATASET_CTES = (
    f"""sets AS (
        SELECT CASE WHEN {IS_TRAIN} THEN 'reference' ELSE 'current' END AS dataset, * FROM feature_archive
        WHERE {IS_TRAIN} OR {IS_CURRENT})""",
    f"long AS {cells('sets', catalog.MONITORED_COLUMNS, 'dataset, label')}",
    """described AS (
        SELECT dataset, feature, count(value) AS n_values, count(*) - count(value) AS n_missing,
            count(DISTINCT value) AS n_distinct,
            CASE WHEN n_distinct = 1 THEN min(value) ELSE avg(value) END AS mean, stddev_samp(value) AS std,
            min(value) AS min_value,
            quantile_cont(value, 0.05) AS q05, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
            quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.95) AS q95, max(value) AS max_value
        FROM long GROUP BY dataset, feature)""",
    f"""drift AS (
        SELECT feature AS column_name, count(value) {_IN_REFERENCE} AS n_reference,
            count(value) {_IN_CURRENT} AS n_current,
            psi, coalesce(psi >= 0.3, false) AS drifted
        FROM long LEFT JOIN {_psi_sql('long', 'feature', _IS_CATEGORICAL)} USING (feature) WHERE {_HAS_BOTH_DATASETS}
        GROUP BY feature, psi)""",
    f"""wholes AS (
        SELECT dataset, count(snapshot_date) AS n_rows, 82 AS n_columns,
            (SELECT coalesce(sum(n_missing), 0) FROM described d
                WHERE d.dataset = s.dataset)::BIGINT AS n_missing_cells,
            count(snapshot_date) FILTER ({expand_template('@ IS NULL', catalog.MONITORED_COLUMNS, ' OR ')}) AS n_rows_with_missing,
            (SELECT count(*) FROM described d
                WHERE d.dataset = s.dataset AND n_missing > 0)::INTEGER AS n_columns_with_missing,
            (SELECT sum(n_missing) / sum(n_missing + n_values) FROM described d
                WHERE d.dataset = s.dataset) AS missing_cell_share,
            (SELECT count(*) FROM described d
                WHERE d.dataset = s.dataset AND n_distinct <= 1)::INTEGER AS n_constant_columns,
            count(snapshot_date) - count(DISTINCT ({_ALL_COLUMNS})) FILTER (snapshot_date IS NOT NULL)
                AS n_duplicate_rows,
            min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
        FROM (VALUES ('reference'), ('current')) s(dataset) LEFT JOIN sets USING (dataset) GROUP BY dataset)""",
)
_SCORE_CTES = (
    """scores AS (
        SELECT model_name, customer_id, CASE data_type WHEN 'training' THEN 'reference' ELSE 'current' END AS dataset,
            model_predictions AS value
        FROM model_scores WHERE data_type = 'training' OR snapshot_date = DATE '2024-06-01')""",
    f"""score_drift AS (
        SELECT model_name, dataset, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers, avg(value) AS mean,
            stddev_samp(value) AS std, quantile_cont(value, 0.05) AS q05, quantile_cont(value, 0.95) AS q95, psi,
            psi >= 0.3 AS drifted
        FROM scores JOIN {_psi_sql('scores', 'model_name')} USING (model_name) WHERE psi IS NOT NULL
        GROUP BY model_name, dataset, psi)""",
)

COLUMN_SUMMARIES = query(
    *_DATASET_CTES, "SELECT * RENAME (feature AS column_name) FROM described"
)
DATASET_SUMMARY = query(*_DATASET_CTES, "SELECT * FROM wholes")
MISSING_VALUE_REPORT = query(
    *_DATASET_CTES,
    """SELECT dataset, feature AS column_name, n_missing, n_missing / (n_missing + n_values) AS missing_share
    FROM described""",
)
MONTHLY_DRIFT_REPORT = query(
    *_DATASET_CTES,
    "SELECT *, avg(drifted::INTEGER) OVER () AS drifted_share FROM drift",
)
COLUMN_DISTRIBUTIONS = query(
    *_DATASET_CTES,
    f"""SELECT feature AS column_name, bin_low, bin_high, n_reference, n_current
    FROM {_histogram_sql('long', 'feature')} WHERE NOT {_IS_CATEGORICAL} AND {_HAS_BOTH_DATASETS}
    UNION ALL SELECT feature, value, value, count(*) {_IN_REFERENCE}, count(*) {_IN_CURRENT}
    FROM long WHERE {_IS_CATEGORICAL} AND {_HAS_BOTH_DATASETS} GROUP BY feature, value""",
)
LABEL_DRIFT_REPORT = query(
    *_DATASET_CTES,
    """SELECT dataset, count(*) FILTER (label = 0) AS n_good, count(*) FILTER (label = 1) AS n_bad,
        avg(label) AS default_rate,
        quantile_cont(label::DOUBLE, 0.25) AS q25, quantile_cont(label::DOUBLE, 0.5) AS q50,
        quantile_cont(label::DOUBLE, 0.75) AS q75,
        psi, psi >= 0.1 AS drifted
    FROM sets JOIN drift ON column_name = 'label' GROUP BY dataset, psi""",
)
PREDICTION_DRIFT_REPORT = query(*_SCORE_CTES, "SELECT * FROM score_drift")
PREDICTION_DISTRIBUTION = query(
    *_SCORE_CTES, f"SELECT * FROM {_histogram_sql('scores', 'model_name')}"
)

ROLLING_DRIFT_HISTORY = query(
    RUNS_CTE,
    """members AS (
        SELECT run_date, CASE WHEN snapshot_date = run_date THEN 'current' ELSE 'reference' END AS dataset,
            feature_archive.*
        FROM runs JOIN feature_archive
            ON snapshot_date = run_date OR snapshot_date BETWEEN run_date - INTERVAL 14 MONTH
                AND run_date - INTERVAL 5 MONTH)""",
    f"long AS {cells('members', catalog.MONITORED_COLUMNS, 'run_date, dataset')}",
    f"""SELECT run_date, feature AS column_name, psi, coalesce(psi >= 0.3, false) AS drifted
    FROM (SELECT run_date, feature FROM long GROUP BY ALL HAVING count(DISTINCT dataset) = 2)
    LEFT JOIN {_psi_sql('long', 'run_date, feature', _IS_CATEGORICAL)} USING (run_date, feature)""",
)

_WITHIN_TOLERANCE = "abs(c - r) <= 0.1 * abs(r) * (1 + 1e-12)"
_INCREASE_WITHIN_TOLERANCE = "c <= 1.1 * r * (1 + 1e-12)"


def _comparison_check_sql(
    check_name: str,
    column: str,
    metric: str,
    table: str,
    condition: str,
    extra_aggregates: str = "",
) -> str:
    """Return SQL for a check that compares a metric's current value (``c``) with its reference value (``r``)."""
    return f"""
        SELECT '{check_name}' AS test, column_name, r AS reference_value, c AS current_value,
            coalesce({condition}, false) AS passed FROM (
            SELECT {column} AS column_name, (max({metric}) {_IN_REFERENCE})::DOUBLE AS r,
                (max({metric}) {_IN_CURRENT})::DOUBLE AS c {extra_aggregates}
            FROM {table} GROUP BY column_name HAVING count(DISTINCT dataset) = 2)"""


def _dataset_check_sql(
    check_name: str, metric: str, condition: str, table: str = "wholes"
) -> str:
    return _comparison_check_sql(
        check_name,
        "'*'",
        metric,
        f"(SELECT * FROM {table} WHERE {_HAS_BOTH_DATASETS})",
        condition,
    )


def _threshold_check_sql(
    check_name: str, column: str, metric: str, condition: str, from_clause: str
) -> str:
    return f"""
        SELECT '{check_name}' AS test, column_name, NULL::DOUBLE AS reference_value, c AS current_value, {condition} AS passed
        FROM (SELECT {column} AS column_name, ({metric})::DOUBLE AS c {from_clause})"""


def _union_checks(*checks: str) -> str:
    return " UNION ALL ".join(checks)


_CONSTANT_COLUMNS_CHECK = _dataset_check_sql(
    "constant_columns", "n_constant_columns", "c <= r"
)
_SHAPE_CHECKS = _union_checks(
    _dataset_check_sql("column_count", "n_columns", "c = r"),
    _dataset_check_sql("row_count", "n_rows", _WITHIN_TOLERANCE),
    _CONSTANT_COLUMNS_CHECK,
)
_MISSING_VALUE_CHECKS = _union_checks(
    _comparison_check_sql(
        "missing_share",
        "feature",
        "n_missing / (n_missing + n_values)",
        "described",
        _INCREASE_WITHIN_TOLERANCE,
    ),
    _dataset_check_sql(
        "missing_cell_share", "missing_cell_share", _INCREASE_WITHIN_TOLERANCE
    ),
)
_MISSING_ROW_SHARE_CHECK = _dataset_check_sql(
    "missing_row_share", "n_rows_with_missing / n_rows", _INCREASE_WITHIN_TOLERANCE
)
_CURRENT_CELLS = f"""FROM long c JOIN (SELECT feature, min_value, max_value FROM described
    WHERE dataset = 'reference') USING (feature)
    LEFT JOIN (SELECT DISTINCT feature, value, true AS listed FROM long
        WHERE dataset = 'reference') USING (feature, value)
    WHERE dataset = 'current'"""
_VALUE_CHECKS = _union_checks(
    _threshold_check_sql(
        "out_of_range_share",
        "feature",
        "count(value) FILTER (min_value IS NULL OR value < min_value OR value > max_value) / count(*)",
        "c = 0",
        f"{_CURRENT_CELLS} AND NOT {_IS_CATEGORICAL} GROUP BY feature",
    ),
    _threshold_check_sql(
        "out_of_list_share",
        "feature",
        "count(value) FILTER (listed IS NULL) / count(*)",
        "c = 0",
        f"{_CURRENT_CELLS} AND {_IS_CATEGORICAL} GROUP BY feature",
    ),
    _comparison_check_sql(
        "mean_in_2_sigma",
        "feature",
        "mean",
        f"(SELECT * FROM described WHERE NOT {_IS_CATEGORICAL})",
        "abs(c - r) <= 2 * sigma",
        f", max(std) {_IN_REFERENCE} AS sigma",
    ),
)
_LABEL_MEAN_CHECK = _comparison_check_sql(
    "label_mean",
    "feature",
    "mean",
    "(SELECT * FROM described WHERE feature = 'label')",
    _WITHIN_TOLERANCE,
)
_MONITORED_SCORES = "(SELECT * FROM score_drift WHERE model_name = 'legacy_boost')"
_SCORE_DRIFT_CHECK = _threshold_check_sql(
    "prediction_drift",
    "'model_predictions'",
    "psi",
    "c < 0.2",
    f"FROM {_MONITORED_SCORES} WHERE dataset = 'current'",
)
_MOST_COMMON_SHARE = """(
    SELECT dataset, feature, max(n) / sum(n_rows) AS share
    FROM (SELECT dataset, feature, count(value) AS n, count(*) AS n_rows FROM long GROUP BY dataset, feature, value)
    GROUP BY ALL)"""
_DUPLICATE_COLUMN_COUNTS = f"""(
    SELECT dataset, count(feature_a) AS n FROM wholes
    LEFT JOIN {duplicate_columns_sql('sets', catalog.MONITORED_COLUMNS, 'dataset')} USING (dataset) GROUP BY ALL)"""
_CORRELATIONS = """(
    SELECT dataset, feature, CASE WHEN min(value) < max(value) AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1
        THEN corr(value, label) END AS correlation FROM long WHERE feature <> 'label' GROUP BY dataset, feature)"""

_SUITES = {
    "data_drift_tests": _union_checks(
        _threshold_check_sql(
            "column_drift",
            "column_name",
            "psi",
            "coalesce(c < 0.3, true)",
            "FROM drift",
        ),
        _threshold_check_sql(
            "drifted_share",
            "'*'",
            "avg(drifted::INTEGER)",
            "c < 0.3",
            "FROM drift HAVING count(*) > 0",
        ),
        _SHAPE_CHECKS,
    ),
    "data_quality_tests": _union_checks(
        _MISSING_VALUE_CHECKS,
        _MISSING_ROW_SHARE_CHECK,
        _comparison_check_sql(
            "most_common_share",
            "feature",
            "share",
            _MOST_COMMON_SHARE,
            _WITHIN_TOLERANCE,
        ),
        _dataset_check_sql(
            "duplicate_row_share",
            "n_duplicate_rows / n_rows",
            _INCREASE_WITHIN_TOLERANCE,
        ),
        _CONSTANT_COLUMNS_CHECK,
        _dataset_check_sql(
            "duplicate_columns", "n", "c <= r", _DUPLICATE_COLUMN_COUNTS
        ),
    ),
    "target_drift_tests": _union_checks(
        _threshold_check_sql(
            "label_drift",
            "column_name",
            "psi",
            "c < 0.2",
            "FROM drift WHERE column_name = 'label'",
        ),
        _LABEL_MEAN_CHECK,
        _comparison_check_sql(
            "target_correlation",
            "feature",
            "correlation",
            _CORRELATIONS,
            "coalesce(abs(c - r) <= 0.25, true)",
        ),
    ),
    "prediction_drift_tests": _union_checks(
        _SCORE_DRIFT_CHECK,
        *(
            _comparison_check_sql(
                check_name,
                "'model_predictions'",
                metric,
                _MONITORED_SCORES,
                _WITHIN_TOLERANCE,
            )
            for check_name, metric in (
                ("mean", "mean"),
                ("std", "std"),
                ("quantile_05", "q05"),
                ("quantile_95", "q95"),
            )
        ),
    ),
    "data_stability_tests": _union_checks(
        _VALUE_CHECKS, _MISSING_VALUE_CHECKS, _MISSING_ROW_SHARE_CHECK, _SHAPE_CHECKS
    ),
    "performance_tests": _union_checks(
        f"SELECT * FROM ({_union_checks(_VALUE_CHECKS, _MISSING_VALUE_CHECKS, _SCORE_DRIFT_CHECK)}) WHERE column_name <> 'label' AND {_HAS_BOTH_DATASETS}",
        _LABEL_MEAN_CHECK,
    ),
}
DATA_DRIFT_TESTS = query(*_DATASET_CTES, _SUITES["data_drift_tests"])
DATA_QUALITY_TESTS = query(*_DATASET_CTES, _SUITES["data_quality_tests"])
TARGET_DRIFT_TESTS = query(*_DATASET_CTES, _SUITES["target_drift_tests"])
PREDICTION_DRIFT_TESTS = query(*_SCORE_CTES, _SUITES["prediction_drift_tests"])
DATA_STABILITY_TESTS = query(*_DATASET_CTES, _SUITES["data_stability_tests"])
PERFORMANCE_TESTS = query(*_DATASET_CTES, *_SCORE_CTES, _SUITES["performance_tests"])
MONITORING_RUN = query(
    *_DATASET_CTES,
    *_SCORE_CTES,
    f"""SELECT suite, count(*)::INTEGER AS n_tests, (count(*) FILTER (passed))::INTEGER AS n_passed,
        n_tests - n_passed AS n_failed,
        coalesce(array_to_string(list_sort(list(test || ':' || column_name) FILTER (NOT passed))[1:3], ','),
            '') AS first_failures
    FROM ({_union_checks(*(f"SELECT '{suite_name}' AS suite, * FROM ({suite_sql})" for suite_name, suite_sql in _SUITES.items()))})
    GROUP BY suite""",
)

PREDICTION_SUMMARY = query(
    """scores AS (
        SELECT model_name, CASE WHEN data_type = 'training' THEN 'reference' ELSE 'current' END AS dataset,
            customer_id, model_predictions AS x, count(*) OVER (PARTITION BY model_name, data_type, x) AS ties
        FROM model_scores WHERE data_type = 'training' OR snapshot_date = DATE '2024-06-01'
        QUALIFY count(DISTINCT data_type) OVER (PARTITION BY model_name) = 2)""",
    """SELECT model_name, dataset, count(*) AS n_rows, count(DISTINCT x) AS n_distinct, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value,
        first(x ORDER BY ties DESC, x) AS most_common, max(ties) / count(*) AS most_common_share,
        2 * count(*) - count(x) - count(customer_id) AS n_missing_cells,
        count(*) FILTER (x IS NULL OR customer_id IS NULL) AS n_rows_with_missing,
        (count(DISTINCT x) <= 1)::INTEGER + (count(DISTINCT customer_id) <= 1)::INTEGER AS n_constant_columns,
        count(*) - count(DISTINCT (customer_id, x)) AS n_duplicate_rows
    FROM scores GROUP BY model_name, dataset""",
)
