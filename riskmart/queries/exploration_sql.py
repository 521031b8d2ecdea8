"""DuckDB reference SQL for the queries in :mod:`riskmart.queries.exploration`."""

from riskmart import catalog
from riskmart.queries.inputs_sql import (
    IS_OOT,
    IS_TRAIN,
    LEDGER_CTE,
    TRAIN_CTE,
    cells,
    expand_template,
    query,
    skewness,
)
from riskmart.queries.modelling_sql import FITTED_CTES, fills


def _non_null_cte(columns: tuple[str, ...]) -> str:
    return f"known AS (SELECT * FROM {cells('train', columns)} WHERE value IS NOT NULL)"


def duplicate_columns_sql(table: str, columns: tuple[str, ...], group_key: str) -> str:
    """Build a subquery that finds the column pairs with identical values in each ``group_key`` group."""
    numbered_sql = f"(SELECT row_number() OVER () AS row_id, * FROM {table})"
    return f"""(
        WITH contents AS MATERIALIZED (
            SELECT {group_key}, feature, list(value ORDER BY row_id) AS content
            FROM {cells(numbered_sql, columns, f'{group_key}, row_id')} GROUP BY ALL)
        SELECT a.{group_key}, a.feature AS feature_a, b.feature AS feature_b FROM contents a
        JOIN contents b ON a.{group_key} = b.{group_key} AND a.content IS NOT DISTINCT FROM b.content AND a.feature < b.feature)"""


DUPLICATE_COLUMNS = f"SELECT * FROM {duplicate_columns_sql('feature_archive', catalog.FEATURES, 'snapshot_date')}"

_FEATURE_NAMES_CTE = f"""names AS (SELECT unnest([{expand_template("'@'", catalog.FEATURES)}]) AS feature)"""
MISSING_VALUE_COUNTS = query(
    TRAIN_CTE,
    _FEATURE_NAMES_CTE,
    f"""SELECT feature, count(label) - count(value) AS n_missing, n_missing / nullif(count(label), 0) AS missing_share,
        (row_number() OVER (ORDER BY count(label) - count(value) DESC, feature))::INTEGER AS ordinal
    FROM names LEFT JOIN {cells('train', catalog.FEATURES, 'label')} USING (feature) GROUP BY feature""",
)

_IQR_BOUNDS_CTE = """fenced AS (
    SELECT *, value < lower_bound OR value > upper_bound AS outside FROM known JOIN (
        SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM known
            GROUP BY feature) USING (feature))"""
_OUTLIER_COUNT_AGGS = "count(*) AS n_values, count(*) FILTER (outside) AS n_outliers, 100 * n_outliers / n_values AS outlier_pct"
_OUTLIER_MIN_MAX_AGGS = "min(value) FILTER (outside) AS min_outlier, max(value) FILTER (outside) AS max_outlier"

IQR_OUTLIERS = query(
    TRAIN_CTE,
    _non_null_cte(catalog.NUMERIC),
    _IQR_BOUNDS_CTE,
    f"""SELECT feature, {_OUTLIER_COUNT_AGGS}, 100 * n_outliers / (SELECT count(*) FROM train) AS pct_of_rows, lower_bound,
        upper_bound,
        {_OUTLIER_MIN_MAX_AGGS}, CASE WHEN outlier_pct > 5 THEN 'cap_or_transform' WHEN outlier_pct > 1 THEN 'investigate'
            ELSE 'ok' END AS advice
    FROM fenced GROUP BY feature, lower_bound, upper_bound""",
)
CLICK_FEATURE_SHAPE = query(
    TRAIN_CTE,
    _non_null_cte(catalog.CLICK_MEANS),
    _IQR_BOUNDS_CTE,
    f"""SELECT *, outlier_pct > 5 AS high_outliers FROM {skewness('known')}
    JOIN (SELECT feature, 100 * count(*) FILTER (outside) / count(*) AS outlier_pct FROM fenced
        GROUP BY feature) USING (feature)""",
)
ZSCORE_OUTLIERS = query(
    TRAIN_CTE,
    _non_null_cte(catalog.CONTINUOUS),
    f"""SELECT feature, {_OUTLIER_COUNT_AGGS}, avg(value) - 3 * stddev_samp(value) AS lower_bound,
        avg(value) + 3 * stddev_samp(value) AS upper_bound, {_OUTLIER_MIN_MAX_AGGS}
    FROM (SELECT *, min(value) OVER w < max(value) OVER w
        AND abs(value - avg(value) OVER w) > 3 * stddev_pop(value) OVER w AS outside
        FROM known WINDOW w AS (PARTITION BY feature))
    GROUP BY feature""",
)

DISCRETE_VALUE_COUNTS = query(
    TRAIN_CTE,
    _non_null_cte(catalog.DISCRETE),
    """SELECT feature, value::INTEGER AS feature_value, n_rows,
        n_rows / sum(n_rows) OVER (PARTITION BY feature) AS share,
        share < 0.01 AS rare, (row_number() OVER (PARTITION BY feature ORDER BY value))::INTEGER AS ordinal
    FROM (SELECT *, count(*) AS n_rows FROM known GROUP BY ALL)""",
)
DISCRETE_OUTLIERS = query(
    TRAIN_CTE,
    _non_null_cte(catalog.DISCRETE),
    """centered AS (
        SELECT *, median(value) OVER (PARTITION BY feature) AS middle,
            count(*) OVER (PARTITION BY feature, value) / count(*) OVER (PARTITION BY feature) AS share FROM known)""",
    "scaled AS (SELECT *, median(abs(value - middle)) OVER (PARTITION BY feature) AS mad FROM centered)",
    """SELECT feature, count(DISTINCT value) AS n_distinct, min(value)::INTEGER AS min_value,
        max(value)::INTEGER AS max_value,
        middle AS median, mad, count(DISTINCT value) FILTER (share < 0.01) AS n_rare_values,
        count(*) FILTER (value > CASE feature WHEN 'num_credit_card' THEN 20 WHEN 'num_bank_accounts' THEN 10
            WHEN 'num_of_loan' THEN 15 WHEN 'delay_from_due_date' THEN 180 END) AS n_business_outliers,
        count(*) FILTER (0.6745 * abs(value - middle) / nullif(mad, 0) > 3.5) AS n_statistical_outliers,
        n_rare_values + n_business_outliers + n_statistical_outliers > 0 AS review
    FROM scaled GROUP BY feature, middle, mad""",
)

FEATURE_CORRELATIONS = query(
    TRAIN_CTE,
    _FEATURE_NAMES_CTE,
    f"raw AS MATERIALIZED {cells('(SELECT row_number() OVER () AS row_id, * FROM train)', catalog.FEATURES, 'row_id')}",
    f"""filled AS (
        SELECT row_id, feature, coalesce(value, fill_value) AS value FROM raw
        LEFT JOIN {fills('raw', catalog.DISCRETE)} USING (feature))""",
    """pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
            CASE WHEN min(a.value) = max(a.value) OR min(b.value) = max(b.value) THEN NULL
                WHEN abs(corr(a.value, b.value)) < 1e-12 THEN 0 ELSE corr(a.value, b.value) END AS r
        FROM filled a JOIN filled b ON a.row_id = b.row_id AND a.feature < b.feature GROUP BY a.feature, b.feature)""",
    """SELECT *, coalesce(abs(r) >= 0.8, false) AS high,
        CASE WHEN abs(r) >= 0.8 THEN (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature_a,
            feature_b))::INTEGER END AS ordinal
    FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a JOIN names b ON a.feature < b.feature)
    LEFT JOIN pairs USING (feature_a, feature_b)""",
)

LOG_SKEW_ROUNDTRIP = query(
    TRAIN_CTE,
    _non_null_cte(catalog.CONTINUOUS),
    f"""shifts AS (
        SELECT feature, 1 - least(0, min(value)) AS log_shift FROM known JOIN {skewness('known')} USING (feature)
        WHERE abs(skewness) > 0.5 GROUP BY feature)""",
    f"""SELECT customer_id, snapshot_date, feature, log_shift, value AS raw_value,
        CASE WHEN value + log_shift > 0 THEN ln(value + log_shift) END AS transformed,
        exp(transformed) - log_shift AS restored
    FROM {cells('feature_archive', catalog.CONTINUOUS, 'customer_id, snapshot_date')} JOIN shifts USING (feature)
    WHERE {IS_OOT}""",
)

SKEWNESS_CHANGE = query(
    *FITTED_CTES,
    f"""changes AS (
        SELECT feature, b.skewness AS skew_before, a.skewness AS skew_after, abs(b.skewness) - abs(a.skewness) AS gain
        FROM treated LEFT JOIN {skewness('raw')} b USING (feature) LEFT JOIN {skewness('logged')} a USING (feature))""",
    """SELECT feature, skew_before, skew_after, CASE WHEN abs(gain) < 1e-9 THEN 0 ELSE gain END AS improvement,
        CASE WHEN gain IS NULL THEN NULL WHEN abs(skew_after) < 0.5 THEN 'much_better' WHEN gain > 0.2 THEN 'better'
            WHEN abs(gain) < 0.1 THEN 'similar' ELSE 'worse' END AS status,
        CASE WHEN gain IS NULL THEN NULL WHEN abs(skew_after) > 1 THEN 'high' WHEN abs(skew_after) > 0.5 THEN 'moderate'
            ELSE 'low' END AS remaining
    FROM changes""",
)

WEIGHT_OF_EVIDENCE = query(
    TRAIN_CTE,
    _non_null_cte(catalog.NUMERIC),
    """cuts AS (
        SELECT feature, list_distinct([sorted[1 + (j * (len(sorted) - 1) + 9) // 10] FOR j IN range(1, 10)]) AS cuts
        FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM known GROUP BY feature))""",
    f"""bins AS (
        SELECT feature,
            (CASE WHEN value IS NULL THEN -1 ELSE coalesce(len([c FOR c IN cuts IF c < value]), value) END)::INTEGER
                AS bin,
            min(value) AS min_value, max(value) AS max_value,
            count(*) FILTER (label = 0) AS n_good, count(*) FILTER (label = 1) AS n_bad
        FROM {cells('train', catalog.FEATURES, 'label')} LEFT JOIN cuts USING (feature) GROUP BY 1, 2)""",
    """shares AS (
        SELECT *, coalesce(nullif(n_good, 0) / sum(n_good) OVER whole, 0.0001) AS g,
            coalesce(nullif(n_bad, 0) / sum(n_bad) OVER whole, 0.0001) AS b
        FROM bins WHERE (SELECT count(DISTINCT label) FROM train) = 2 WINDOW whole AS (PARTITION BY feature))""",
    """SELECT * EXCLUDE (g, b), ln(g / b) AS woe,
        sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value FROM shares""",
)


def _amount_treatment_sql(
    column: str, lower: float, upper: float, range_multiplier: float
) -> tuple[str, str]:
    """Return the CTE that fits an amount column's caps and log shift, and the expression that applies them."""
    train_sql = f"(SELECT '{column}' AS feature, {column}::DOUBLE AS x FROM ledger WHERE {IS_TRAIN})"
    fitted_cte = f"""fitted_{column} AS (
        WITH caps AS (
            SELECT feature, quantile_cont(x, {lower}::DOUBLE) AS a, quantile_cont(x, {upper}::DOUBLE) AS b,
                a - {range_multiplier} * (b - a) AS low, b + {range_multiplier} * (b - a) AS high, greatest(min(x), low) AS smallest
            FROM {train_sql} GROUP BY feature
        ), clipped AS (SELECT feature, least(greatest(x, low), high) AS value FROM {train_sql} JOIN caps USING (feature))
        SELECT low, high, CASE WHEN abs(skewness) > 0.5 THEN 1 - least(smallest, 0) END AS shift
        FROM caps JOIN {skewness('clipped')} USING (feature))"""
    lower, upper, shift = (
        f"(SELECT {name} FROM fitted_{column})" for name in ("low", "high", "shift")
    )
    capped_expr = f"least(greatest({column}::DOUBLE, {lower}), {upper})"
    return (
        fitted_cte,
        f"""CASE WHEN {shift} IS NULL THEN {capped_expr} WHEN {capped_expr} + {shift} <= 0 THEN NULL
        WHEN abs(ln({capped_expr} + {shift})) < 1e-9 THEN 0 ELSE ln({capped_expr} + {shift}) END AS {column}""",
    )


_AMOUNT_FITS, _TREATED_AMOUNTS = zip(
    *(
        _amount_treatment_sql(column, 0.25, 0.75, 1.5)
        for column in ("loan_amt", "due_amt")
    ),
    *(
        _amount_treatment_sql(column, 0.01, 0.99, 0)
        for column in ("paid_amt", "overdue_amt", "balance")
    ),
)
CUSTOM_COLUMN_TREATMENT = query(
    LEDGER_CTE,
    *_AMOUNT_FITS,
    f"SELECT loan_id, snapshot_date, installment_num, {', '.join(_TREATED_AMOUNTS)} FROM ledger",
)
