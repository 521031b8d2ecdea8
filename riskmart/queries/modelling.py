"""Queries for data splitting, preprocessing, and training and explaining the loan default models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.operators import classifiers, importance, splits, tuning
from riskmart.operators.frames import create_small_df, union_with_source
from riskmart.operators.preprocessing import fit_preprocessing
from riskmart.periods import ModelCalendar, month_range
from riskmart.plans import inference, monthly, selection, training
from riskmart.queries.inputs import (
    FIRST_RUN,
    LAST_RUN,
    RUN_DATE,
    DateLike,
    read_feature_archive,
    read_raw_extracts,
    collapse_flags,
    read_train_rows,
)
from riskmart.sources.mart import Mart
from riskmart.sources.model_bank import ModelBank


def rolling_split_summary(
    spark: SparkSession,
    data_dir: str,
    first_run: DateLike = FIRST_RUN,
    last_run: DateLike = LAST_RUN,
) -> DataFrame:
    """Return the split windows for each monthly model date, with row counts and default rates."""
    calendars = [ModelCalendar(month) for month in month_range(first_run, last_run)]
    return splits.summarize_windows(read_feature_archive(spark, data_dir), calendars)


def stratified_split(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE, seed: int = 88
) -> DataFrame:
    """Split the modelling period with a random 20% test holdout, stratified by label."""
    labels_df = read_feature_archive(spark, data_dir).select(
        "customer_id", "snapshot_date", "label"
    )
    return splits.split_at_random(labels_df, ModelCalendar.at(model_date), seed=seed)


def monitoring_sets(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Write and return the reference and production datasets used for monitoring."""
    datasets = training.write_monitoring_sets(
        Mart.scratch(spark),
        read_feature_archive(spark, data_dir),
        ModelCalendar.at(model_date),
    )
    return collapse_flags(union_with_source(datasets), catalog.SELECTED_FLAGS)


def preprocess_fit(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Fit, write and return the imputation value, caps, log shift and scaling for each preprocessed feature."""
    table = Mart.scratch(spark).treatments(ModelCalendar.at(model_date).model_date)
    table.overwrite(
        fit_preprocessing(read_train_rows(spark, data_dir, model_date)).to_table(spark)
    )
    return table.read()


def preprocessed_features(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Preprocess the train, test and out-of-time rows using parameters fitted on the training set."""
    calendar = ModelCalendar.at(model_date)
    features_df = read_feature_archive(spark, data_dir)
    preprocessed_df = fit_preprocessing(calendar.train.of(features_df)).transform(
        splits.split_by_time(features_df, calendar)
    )
    model_inputs_df = preprocessed_df.selectExpr(
        "customer_id", "snapshot_date", "split", "label", *catalog.MODEL_INPUTS
    )
    return collapse_flags(model_inputs_df, catalog.SELECTED_FLAGS)


def _load_training_set(
    spark: SparkSession, data_dir: str, model_date: DateLike
) -> tuning.TrainingSet:
    return tuning.build_training_set(read_train_rows(spark, data_dir, model_date))


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    model_date: DateLike,
    search: classifiers.HyperparameterSearch,
) -> DataFrame:
    calendar = ModelCalendar.at(model_date)
    model_bank = ModelBank(Mart.scratch(spark))
    model, _ = training.train_and_save(
        model_bank, _load_training_set(spark, data_dir, model_date), calendar, search
    )
    scores_df = model.score(
        splits.split_by_time(read_feature_archive(spark, data_dir), calendar),
        "split",
        "label",
    )
    return scores_df.select(
        "customer_id",
        "snapshot_date",
        "split",
        "label",
        F.col("model_predictions").alias("score"),
    )


def train_boosted_trees(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Tune and save gradient-boosted trees, and score the train, test and out-of-time rows."""
    return _train_and_score(spark, data_dir, model_date, classifiers.BOOSTED_SEARCH)


def train_logistic_regression(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Tune and save a regularised logistic regression, and score the train, test and out-of-time rows."""
    return _train_and_score(spark, data_dir, model_date, classifiers.LOGISTIC_SEARCH)


def train_random_forest(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Tune and save a random forest, and score the train, test and out-of-time rows."""
    return _train_and_score(spark, data_dir, model_date, classifiers.FOREST_SEARCH)


def model_training_run(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Train, save and register all three models, and return their split sizes, metrics and hyperparameters."""
    metric_columns = (
        f"{metric}_{split}"
        for metric in ("n", "rate", "auc", "gini")
        for split in splits.SPLITS
    )
    registry_df = training.train_models(
        Mart.scratch(spark), read_feature_archive(spark, data_dir), model_date
    )
    return registry_df.select(
        "model_version", *metric_columns, "reloaded_auc_oot", "best_params"
    )


def model_selection_run(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Run a wide search per model family, report the best hyperparameters and metrics, and recommend one for production."""
    return selection.select_model(
        Mart.scratch(spark), read_feature_archive(spark, data_dir), model_date
    )


def score_explanations(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return feature contributions to the boosted model's score for each current applicant."""
    calendar = ModelCalendar.at(model_date)
    model_bank = ModelBank(Mart.scratch(spark))
    model, _ = training.train_and_save(
        model_bank,
        _load_training_set(spark, data_dir, model_date),
        calendar,
        classifiers.BOOSTED_SEARCH,
    )
    return inference.explain_run(
        model_bank, model.name, model_date, read_feature_archive(spark, data_dir)
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the coefficients of a converged logistic regression, or no rows if the training set lacks a class."""
    weights = importance.logistic_weights(
        _load_training_set(spark, data_dir, model_date)
    )
    return create_small_df(spark, weights.items(), "feature string, weight double")


def logistic_grid_search(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the logistic regression's five-fold cross-validation AUC for each regularisation strength."""
    return tuning.build_search_report(
        _load_training_set(spark, data_dir, model_date),
        classifiers.WIDE_LOGISTIC_SEARCH,
    ).drop("candidate")


def boosted_trees_search(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the boosted model's five-fold cross-validation AUC for 50 random hyperparameter combinations."""
    return tuning.build_search_report(
        _load_training_set(spark, data_dir, model_date), classifiers.WIDE_BOOSTED_SEARCH
    )


def random_forest_search(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the random forest's five-fold cross-validation AUC for 50 random hyperparameter combinations."""
    return tuning.build_search_report(
        _load_training_set(spark, data_dir, model_date), classifiers.WIDE_FOREST_SEARCH
    )


def learning_curve(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return train and validation AUC for the smallest boosted model on increasing fractions of the training set."""
    smallest_model_params = {
        name: values[0] for name, values in classifiers.BOOSTED_SEARCH.space.items()
    }
    return tuning.learning_curve(
        _load_training_set(spark, data_dir, model_date),
        classifiers.BOOSTED_SEARCH,
        smallest_model_params,
    )


def feature_importance_comparison(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Rank features by random forest importance and by logistic regression coefficient."""
    return importance.compare_importances(
        _load_training_set(spark, data_dir, model_date)
    )


def importance_by_group(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the mean random forest importance and top feature for each treatment group."""
    return importance.importance_by_group(
        _load_training_set(spark, data_dir, model_date)
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the drop in a random forest's test accuracy when each feature is permuted."""
    test_df = ModelCalendar.at(model_date).test.of(
        read_feature_archive(spark, data_dir)
    )
    return importance.forest_permutation_importance(
        _load_training_set(spark, data_dir, model_date), test_df
    )


def monthly_model_run(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Run the monthly pipeline from raw extracts to drift results and return the boosted model's predictions."""
    return monthly.model_run(
        Mart.scratch(spark), read_raw_extracts(spark, data_dir), run_date
    )


def monthly_catchup_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: DateLike = FIRST_RUN,
    last_run: DateLike = LAST_RUN,
) -> DataFrame:
    """Backfill monthly runs from raw extracts and return each run's row counts, label drift and out-of-time AUC."""
    return monthly.catch_up(
        Mart.scratch(spark), read_raw_extracts(spark, data_dir), first_run, last_run
    )
