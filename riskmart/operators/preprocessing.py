"""Imputation, capping, log transformation and scaling of numeric features, fitted on training data only."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskmart import catalog
from riskmart.functions.treatment import Treatment
from riskmart.operators import quantiles
from riskmart.operators.cells import lookup_by_slot, melt, with_slot_names
from riskmart.operators.frames import create_small_df
from riskmart.operators.statistics import skewness
from riskmart.session import run_in_parallel
from riskmart.sources.schemas import CAP_AND_LOG_PARAMETERS, TREATMENTS


@dataclass(frozen=True)
class TreatmentConfig:
    """Preprocessing settings for the features in one treatment group.

    Values are capped at the ``low`` and ``high`` quantiles, each extended by ``widen`` times the
    interquantile range. They are log-transformed if their absolute skewness after capping exceeds ``log_above``.
    """

    low: float
    high: float
    widen: float = 0.0
    log_above: float | None = None
    fill_most_frequent: bool = False

    def logs(self, skew: float | None) -> bool:
        return None not in (self.log_above, skew) and abs(skew) > self.log_above


# Prefix of the preprocessed feature columns that the pipeline adds.
PREPARED_PREFIX = "prepared_"
TREATMENT_CONFIGS = {
    "high": TreatmentConfig(0.01, 0.99, log_above=0.5),
    "medium": TreatmentConfig(0.02, 0.98, log_above=0.5),
    "low": TreatmentConfig(0.25, 0.75, widen=2.0, log_above=0.8),
    "count": TreatmentConfig(0.005, 0.995, fill_most_frequent=True),
    "click": TreatmentConfig(0.25, 0.75, widen=2.5),
}


def sort_in_model_order(names: Iterable[str]) -> list[str]:
    """Sort catalog features in catalog order, followed by any other columns alphabetically."""
    names = set(names)
    return [
        *(name for name in catalog.NUMERIC if name in names),
        *sorted(names.difference(catalog.NUMERIC)),
    ]


def _require_numeric_columns(df: DataFrame, names: Iterable[str]) -> None:
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    if invalid_columns := sorted(set(names) - numeric_columns):
        raise ValueError(
            f"these columns are absent or not numeric: {', '.join(invalid_columns)}"
        )


@dataclass(frozen=True)
class PreprocessingModel:
    """Fitted feature treatments and the flag columns that pass through unchanged."""

    treatments: tuple[Treatment, ...]
    groups: Mapping[str, str]
    flags: tuple[str, ...] = catalog.SELECTED_FLAGS

    @property
    def inputs(self) -> tuple[str, ...]:
        """The model input names, in feature vector order."""
        return (*(treatment.feature for treatment in self.treatments), *self.flags)

    def _expressions(self) -> dict[str, str]:
        return {
            treatment.feature: (
                "0D"
                if treatment.fill_value is None
                else f"coalesce({treatment.sql()}, 0D)"
            )
            for treatment in self.treatments
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each treated feature with its preprocessed value, or 0 where a step is undefined."""
        expressions = self._expressions()
        return df.selectExpr(
            *(
                f"{expressions.get(name, f'`{name}`')} AS `{name}`"
                for name in df.columns
            )
        )

    def pipeline(self) -> PipelineModel:
        """Build a pipeline of standard Spark ML stages that adds the ``features`` vector to raw rows."""
        prepared_exprs = {
            PREPARED_PREFIX + name: sql for name, sql in self._expressions().items()
        }
        select_list = ", ".join(
            f"{sql} AS `{name}`" for name, sql in prepared_exprs.items()
        )
        return PipelineModel(
            [
                SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
                VectorAssembler(
                    inputCols=[*prepared_exprs, *self.flags], outputCol="features"
                ),
            ]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per treated feature."""
        rows = [
            (t.feature, self.groups[t.feature], *astuple(t)[1:])
            for t in self.treatments
        ]
        return create_small_df(spark, rows, TREATMENTS)

    @classmethod
    def from_table(cls, params_df: DataFrame) -> PreprocessingModel:
        """Rebuild a model from the output of :meth:`to_table`."""
        row_by_feature = {
            row.feature: row for row in params_df.select(*TREATMENTS.names).collect()
        }
        rows = [
            row_by_feature[feature] for feature in sort_in_model_order(row_by_feature)
        ]
        treatments = tuple(Treatment(feature, *params) for feature, _, *params in rows)
        return cls(treatments, {row.feature: row.treatment_group for row in rows})


class Preprocessor(Estimator):
    """Spark ML estimator that wraps :func:`fit_preprocessing` for use in a ``Pipeline`` or ``CrossValidator``."""

    def __init__(
        self,
        groups: Mapping[str, str] = catalog.TREATMENT_GROUP_BY_FEATURE,
        configs: Mapping[str, TreatmentConfig] = TREATMENT_CONFIGS,
    ):
        super().__init__()
        self.groups, self.recipes = groups, configs

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return fit_preprocessing(dataset, self.groups, self.recipes).pipeline()


def fit_preprocessing(
    train_df: DataFrame,
    groups: Mapping[str, str] = catalog.TREATMENT_GROUP_BY_FEATURE,
    configs: Mapping[str, TreatmentConfig] = TREATMENT_CONFIGS,
) -> PreprocessingModel:
    """Fit a treatment for each feature in ``groups``, which maps any numeric column to a key of ``configs``.

    All features are fitted together. Fill values and caps come first, then a single scan computes the moments
    of the capped values with and without the log transform. An all-null feature gets no parameters.
    """
    _require_numeric_columns(train_df, groups)
    feature_configs = {
        name: configs[groups[name]] for name in sort_in_model_order(groups)
    }
    cap_treatments = [
        _build_capping_treatment(row, feature_configs[row.feature])
        for row in sorted(
            _fit_fill_values_and_quantiles(train_df, feature_configs).collect()
        )
    ]
    treatments = {name: Treatment(name) for name in feature_configs}
    for moments in _compute_capped_moments(train_df, cap_treatments).collect():
        treatment = cap_treatments[moments.slot]
        treatments[treatment.feature] = _with_scaling(
            treatment, moments, feature_configs[treatment.feature]
        )
    return PreprocessingModel(tuple(treatments.values()), groups)


def _fit_fill_values_and_quantiles(
    train_df: DataFrame, feature_configs: Mapping[str, TreatmentConfig]
) -> DataFrame:
    """Compute each feature's fill value and its two post-imputation quantiles, skipping all-null features.

    Imputation inserts ``n_null`` copies of the fill value into the sorted values. Each position therefore holds
    either the fill value or the observed value originally at ``position`` or ``position - n_null``.
    """
    features = list(feature_configs)
    configs = list(feature_configs.values())
    n_null = F.col("n_null")
    last_position = F.col("n_total") + n_null - 1
    low_position = last_position * lookup_by_slot(config.low for config in configs)
    high_position = last_position * lookup_by_slot(config.high for config in configs)
    positions = [
        quantiles.quantile_position(0.5),
        low_position,
        low_position - n_null,
        high_position,
        high_position - n_null,
    ]
    ranked_df, modes = run_in_parallel(
        train_df.sparkSession,
        lambda: quantiles.rank_near_positions(
            melt(train_df, features), ["slot"], positions
        ),
        lambda: quantiles.compute_modes(
            train_df,
            [name for name in features if feature_configs[name].fill_most_frequent],
        ),
    )
    fill_value = F.coalesce(
        lookup_by_slot(map(modes.get, features)), quantiles.quantile(0.5)
    )

    def imputed_value_at(position: Column) -> Column:
        return F.least(
            F.greatest(fill_value, quantiles.value_at(position - n_null)),
            quantiles.value_at(position),
        )

    def imputed_quantile(position: Column) -> Column:
        return quantiles.interpolate(
            position,
            imputed_value_at(F.floor(position)),
            imputed_value_at(F.ceil(position)),
        )

    bounds_df = (
        ranked_df.withColumns({"low": low_position, "high": high_position})
        .groupBy("slot")
        .agg(
            fill_value.alias("fill_value"),
            imputed_quantile(F.col("low")).alias("low"),
            imputed_quantile(F.col("high")).alias("high"),
            F.min("value").alias("smallest"),
        )
    )
    return with_slot_names(bounds_df, features)


def _build_capping_treatment(bounds: Row, config: TreatmentConfig) -> Treatment:
    margin = config.widen * (bounds.high - bounds.low)
    cap_low = bounds.low - margin
    cap_high = bounds.high + margin
    return Treatment(
        bounds.feature,
        bounds.fill_value,
        cap_low,
        cap_high,
        1 - min(0.0, max(bounds.smallest, cap_low)),
    )


def _compute_capped_moments(
    train_df: DataFrame, treatments: Sequence[Treatment]
) -> DataFrame:
    def lookup_param(name: str) -> Column:
        return lookup_by_slot(getattr(treatment, name) for treatment in treatments)

    imputed_value = F.coalesce("value", lookup_param("fill_value"))
    return (
        melt(train_df, [treatment.feature for treatment in treatments])
        .filter(imputed_value.isNotNull())
        .withColumn(
            "value",
            F.least(
                F.greatest(imputed_value, lookup_param("cap_low")),
                lookup_param("cap_high"),
            ),
        )
        .withColumn("logged", F.ln(F.col("value") + lookup_param("log_shift")))
        .groupBy("slot")
        .agg(
            skewness().alias("skewness"),
            F.min("value").alias("smallest"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
            F.avg("logged").alias("logged_mean"),
            F.stddev_pop("logged").alias("logged_std"),
        )
    )


def _with_scaling(
    treatment: Treatment, moments: Row, config: TreatmentConfig
) -> Treatment:
    if moments.skewness is None:
        return replace(treatment, log_shift=None, center=moments.smallest, spread=1.0)
    if config.logs(moments.skewness):
        return replace(treatment, center=moments.logged_mean, spread=moments.logged_std)
    return replace(treatment, log_shift=None, center=moments.mean, spread=moments.std)


def fit_caps_and_logs(
    df: DataFrame, feature_configs: Mapping[str, TreatmentConfig]
) -> DataFrame:
    """Fit only caps and log shifts for any numeric columns, returning a parameter table for :func:`cap_and_log`.

    Nulls are ignored rather than imputed, and an all-null column gets null parameters.
    """
    _require_numeric_columns(df, feature_configs)
    columns = list(feature_configs)
    configs = list(feature_configs.values())
    levels = {
        bound: lookup_by_slot(getattr(config, bound) for config in configs)
        for bound in ("low", "high")
    }
    quantiles_df = quantiles.exact_quantiles(
        melt(df, columns), ["slot"], {**levels, "smallest": 0.0}
    )
    bounds_df = with_slot_names(quantiles_df, columns).withColumn(
        "fill_value", F.lit(None)
    )
    cap_treatments = [
        _build_capping_treatment(row, feature_configs[row.feature])
        for row in bounds_df.collect()
    ]
    treatments = {name: Treatment(name) for name in columns}
    for moments in _compute_capped_moments(df, cap_treatments).collect():
        treatment = cap_treatments[moments.slot]
        needs_log_transform = feature_configs[treatment.feature].logs(moments.skewness)
        treatments[treatment.feature] = (
            treatment if needs_log_transform else replace(treatment, log_shift=None)
        )
    param_rows = [
        [getattr(treatment, name) for name in CAP_AND_LOG_PARAMETERS.names]
        for treatment in treatments.values()
    ]
    return create_small_df(df.sparkSession, param_rows, CAP_AND_LOG_PARAMETERS)


def cap_and_log(df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Apply the fitted caps and log transforms, replacing each fitted column with a double column.

    Nulls are preserved. Undefined logarithms become null, and those within rounding error of 0 become 0.
    """

    def apply_treatment(treatment: Treatment) -> Column:
        value = F.expr(treatment.sql())
        return (
            value
            if treatment.log_shift is None
            else F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)
        )

    columns = {
        row.feature: apply_treatment(Treatment(**row.asDict()))
        for row in params_df.collect()
    }
    _require_numeric_columns(df, columns)
    return df.withColumns(columns)


def fit_log_shifts(
    train_df: DataFrame, features: Sequence[str], threshold: float = 0.5
) -> dict[str, float]:
    """Map each skewed feature to the shift that makes its minimum training value at least 1."""
    shift = 1 - F.least(F.min("value"), F.lit(0.0))
    stats_df = (
        melt(train_df, features)
        .groupBy("slot")
        .agg(shift, skewness().alias("skewness"))
    )
    skewed_df = stats_df.filter(F.abs("skewness") > threshold).drop("skewness")
    return dict(sorted(with_slot_names(skewed_df, features).collect()))


def round_trip_log_transform(df: DataFrame, shifts: Mapping[str, float]) -> DataFrame:
    """Apply the shifted log transform and then its inverse to each value of the skewed features."""
    features, shift = list(shifts), F.col("log_shift")
    long_df = melt(df, features, ["customer_id", "snapshot_date"]).withColumn(
        "log_shift", lookup_by_slot(shifts.values())
    )
    transformed = F.ln(F.col("value") + shift)
    return with_slot_names(long_df, features).select(
        "customer_id",
        "snapshot_date",
        "feature",
        "log_shift",
        F.col("value").alias("raw_value"),
        transformed.alias("transformed"),
        (F.exp(transformed) - shift).alias("restored"),
    )


def skewness_change(
    train_df: DataFrame, preprocessing: PreprocessingModel
) -> DataFrame:
    """Compare each treated feature's skewness before and after preprocessing and classify the change."""
    features = [treatment.feature for treatment in preprocessing.treatments]
    slots_df = train_df.sparkSession.range(len(features), numPartitions=1).select(
        F.col("id").cast("int").alias("slot")
    )
    before_df = (
        melt(train_df, features).groupBy("slot").agg(skewness().alias("skew_before"))
    )
    after_df = (
        melt(preprocessing.transform(train_df), features)
        .groupBy("slot")
        .agg(skewness().alias("skew_after"))
    )

    skew_reduction = F.abs("skew_before") - F.abs("skew_after")
    residual_skew = F.abs("skew_after")
    improvement = F.when(F.abs(skew_reduction) < 1e-9, 0.0).otherwise(skew_reduction)
    status = (
        F.when(residual_skew < 0.5, "much_better")
        .when(improvement > 0.2, "better")
        .when(F.abs(improvement) < 0.1, "similar")
        .otherwise("worse")
    )
    severity = (
        F.when(residual_skew > 1, "high")
        .when(residual_skew > 0.5, "moderate")
        .otherwise("low")
    )
    return with_slot_names(
        slots_df.join(before_df, "slot", "left").join(after_df, "slot", "left"),
        features,
    ).withColumns(
        {
            "improvement": improvement,
            "status": F.when(skew_reduction.isNotNull(), status),
            "remaining": F.when(skew_reduction.isNotNull(), severity),
        }
    )
