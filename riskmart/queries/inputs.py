"""Default dates, model names and source table readers shared by the queries."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskmart import catalog
from riskmart.functions.flags import active_flags
from riskmart.operators.frames import create_small_df
from riskmart.operators.silver import CLEANERS, clean_extracts
from riskmart.periods import ModelCalendar
from riskmart.sources.extracts import SOURCE_SCHEMAS, read_parquet
from riskmart.sources.mart import Mart
from riskmart.sources.model_bank import ModelBank
from riskmart.sources.storage import Storage
from riskmart.streaming.files import read_stream

log = logging.getLogger(__name__)

DateLike = date | str

RUN_DATE = date(2024, 6, 1)
FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)
# The first run date with 14 months of history, and the last month of data.
FIRST_RUN, LAST_RUN = date(2024, 3, 1), LAST_MONTH
SCORECARD = "scorecard_2024_06_01"
MONITORED_MODEL = "legacy_boost"


def read_source(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table."""
    return read_parquet(spark, data_dir, table_name)


def read_source_or_empty(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like :func:`read_source`, but return an empty DataFrame if the table is missing."""
    if Storage(spark).exists(f"{data_dir}/{table_name}.parquet"):
        return read_source(spark, data_dir, table_name)
    log.warning("%s holds no table %s; it counts as empty", data_dir, table_name)
    return create_small_df(spark, [], SOURCE_SCHEMAS[table_name])


def read_source_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like :func:`read_source`, but return a streaming DataFrame."""
    return read_stream(spark, data_dir, table_name)


def read_raw_extracts(
    spark: SparkSession, data_dir: str, datasets: Iterable[str] = catalog.EXTRACTS
) -> dict[str, DataFrame]:
    """Read the raw extracts, keyed by dataset name."""
    return {dataset: read_source(spark, data_dir, dataset) for dataset in datasets}


def read_silver_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read one raw extract and apply its silver cleaning rules."""
    return CLEANERS[dataset](read_source(spark, data_dir, dataset))


def read_silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four raw extracts and apply their silver cleaning rules."""
    return clean_extracts(read_raw_extracts(spark, data_dir))


def read_feature_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled feature rows used for model training and monitoring."""
    return read_source(spark, data_dir, "feature_archive")


def read_train_rows(
    spark: SparkSession, data_dir: str, model_date: DateLike
) -> DataFrame:
    """Read the feature archive, filtered to the training window for ``model_date``."""
    return ModelCalendar.at(model_date).train.of(read_feature_archive(spark, data_dir))


def create_temp_model_bank(spark: SparkSession, data_dir: str) -> ModelBank:
    """Create a model bank in a scratch mart, initialized with the source scorecards."""
    return ModelBank(Mart.scratch(spark), read_source(spark, data_dir, "model_bank"))


def collapse_flags(
    df: DataFrame, flag_columns: Sequence[str] = catalog.FLAGS
) -> DataFrame:
    """Replace the flag columns with a single trailing ``active_flags`` column."""
    return df.withColumn("active_flags", active_flags(flag_columns)).drop(*flag_columns)
