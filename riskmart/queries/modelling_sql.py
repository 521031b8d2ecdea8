"""DuckDB SQL equivalents of the :mod:`riskmart.queries.modelling` queries that do not train a model."""

from riskmart import catalog
from riskmart.queries.inputs_sql import (
    IS_CURRENT,
    IS_MODELLED,
    IS_TRAIN,
    RUNS_CTE,
    SPLIT_EXPR,
    TRAIN_CTE,
    active_flags,
    cells,
    expand_template,
    query,
    skewness,
)

ROLLING_SPLIT_SUMMARY = query(
    RUNS_CTE,
    """windows AS (
        SELECT run_date AS model_date, unnest(['train', 'test', 'oot', 'current']) AS split,
            unnest([run_date - INTERVAL 14 MONTH, run_date - INTERVAL 5 MONTH + INTERVAL 1 DAY,
                run_date - INTERVAL 2 MONTH, run_date])::DATE AS start_date,
            unnest([run_date - INTERVAL 5 MONTH, run_date - INTERVAL 2 MONTH - INTERVAL 1 DAY,
                run_date - INTERVAL 1 DAY, last_day(run_date)])::DATE AS end_date
        FROM runs)""",
    """SELECT windows.*, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_bad, avg(label) AS default_rate
    FROM windows LEFT JOIN feature_archive ON snapshot_date BETWEEN start_date AND end_date GROUP BY ALL""",
)

MONITORING_SETS = f"""
    SELECT CASE WHEN {IS_TRAIN} THEN 'reference' ELSE 'production' END AS dataset, snapshot_date,
        {expand_template('@', catalog.SELECTED_NUMERIC)}, label, {active_flags(catalog.SELECTED_FLAGS)}
    FROM feature_archive WHERE {IS_TRAIN} OR {IS_CURRENT}"""


def fills(table: str, mode_features: tuple[str, ...]) -> str:
    """Return SQL for each feature's imputation value: the mode for ``mode_features``, otherwise the median."""
    return f"""(
        SELECT feature, CASE WHEN feature IN ({expand_template("'@'", mode_features)}) THEN first(value ORDER BY n DESC, value)
            ELSE quantile_cont(value, 0.5) END AS fill_value
        FROM (SELECT *, count(*) OVER (PARTITION BY feature, value) AS n FROM {table} WHERE value IS NOT NULL)
        GROUP BY feature)"""


def _cap_bound_sql(
    tail_quantiles: tuple[float, float, float], quartile: float, sign: str
) -> str:
    high_group_cap, medium_group_cap, count_group_cap = (
        f"quantile_cont(value, {quantile})" for quantile in tail_quantiles
    )
    iqr = "(quantile_cont(value, 0.75) - quantile_cont(value, 0.25))"
    return f"""CASE treatment_group WHEN 'high' THEN {high_group_cap} WHEN 'medium' THEN {medium_group_cap} WHEN 'count' THEN {count_group_cap}
        ELSE quantile_cont(value, {quartile}) {sign} CASE treatment_group WHEN 'low' THEN 2
            ELSE 2.5 END * {iqr} END"""


_TREATMENT_GROUP_VALUES = ", ".join(
    f"('{feature}', '{group}')"
    for feature, group in catalog.TREATMENT_GROUP_BY_FEATURE.items()
)
FITTED_CTES = (
    TRAIN_CTE,
    f"treated(feature, treatment_group) AS (VALUES {_TREATMENT_GROUP_VALUES})",
    f"raw AS {cells('train', catalog.TREATED_FEATURES)}",
    f"fills AS {fills('raw', catalog.TREATMENT_GROUPS['count'])}",
    """filled AS (
        SELECT feature, treatment_group, coalesce(value, fill_value) AS value
        FROM raw JOIN fills USING (feature) JOIN treated USING (feature))""",
    f"""caps AS (
        SELECT feature, {_cap_bound_sql((0.01, 0.02, 0.005), 0.25, '-')} AS cap_low,
            {_cap_bound_sql((0.99, 0.98, 0.995), 0.75, '+')} AS cap_high
        FROM filled GROUP BY feature, treatment_group)""",
    """capped AS (
        SELECT feature, treatment_group, least(greatest(value, cap_low), cap_high) AS value
        FROM filled JOIN caps USING (feature))""",
    f"""shifts AS (
        SELECT feature, CASE WHEN abs(skewness) > CASE treatment_group WHEN 'high' THEN 0.5 WHEN 'medium' THEN 0.5
            WHEN 'low' THEN 0.8 END THEN 1 - least(0, min(value)) END AS log_shift
        FROM capped JOIN {skewness('capped')} USING (feature) GROUP BY feature, treatment_group, skewness)""",
    """logged AS (
        SELECT feature, CASE WHEN log_shift IS NULL THEN value ELSE ln(value + log_shift) END AS value
        FROM capped JOIN shifts USING (feature))""",
    """scales AS (
        SELECT feature, CASE WHEN min(value) < max(value) THEN avg(value) ELSE min(value) END AS center,
            CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS spread
        FROM logged GROUP BY feature)""",
    """fitted AS (
        SELECT * FROM treated LEFT JOIN fills USING (feature) LEFT JOIN caps USING (feature)
        LEFT JOIN shifts USING (feature) LEFT JOIN scales USING (feature))""",
)
PREPROCESS_FIT = query(*FITTED_CTES, "SELECT * FROM fitted")

PREPROCESSED_FEATURES = query(
    *FITTED_CTES,
    f"numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM feature_archive WHERE {IS_MODELLED})",
    f"""prepared AS (
        SELECT row_id, feature, least(greatest(coalesce(value, fill_value), cap_low), cap_high) AS x,
            coalesce((CASE WHEN log_shift IS NULL THEN x
                WHEN x + log_shift > 0 THEN ln(x + log_shift) END - center) / spread, 0) AS input
        FROM {cells('numbered', catalog.TREATED_FEATURES, 'row_id')} JOIN fitted USING (feature))""",
    f"""wide AS (SELECT row_id, {expand_template("max(input) FILTER (feature = '@') AS @", catalog.TREATED_FEATURES)} FROM prepared
        GROUP BY row_id)""",
    f"""SELECT customer_id, snapshot_date, {SPLIT_EXPR} AS split, label, {expand_template('wide.@', catalog.TREATED_FEATURES)},
        {active_flags(catalog.SELECTED_FLAGS)} FROM numbered JOIN wide USING (row_id)""",
)
