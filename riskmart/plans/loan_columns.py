"""A table of loan-type flags whose schema is derived from each month's data.

The silver table has a fixed list of flags. This table shows what a dynamic list would contain, and
how schema merging reads months with different columns back as one table.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators.frames import create_small_df
from riskmart.operators.loan_types import with_loan_columns
from riskmart.session import new_scratch_path, parallel_map
from riskmart.sources.schemas import CUSTOMER_MONTH, columns_of_type, build_schema
from riskmart.sources.table import Table


def write_loan_columns(financials: DataFrame, path: str) -> None:
    """Overwrite each month's partition, writing one 0/1 column per loan type found in that month."""
    spark = financials.sparkSession
    loan_types_df = with_loan_columns(financials)
    # Stage the data partitioned by month so that each write below scans only its own partitions.
    staging_table = Table(spark, new_scratch_path(spark), loan_types_df.schema)
    staging_table.overwrite(loan_types_df)
    loan_types_df = staging_table.read()

    column_names_df = loan_types_df.select(
        "snapshot_date", F.explode_outer("loan_columns").alias("name")
    ).distinct()
    months_by_columns = defaultdict(list)
    for month, columns in (
        column_names_df.groupBy("snapshot_date")
        .agg(F.sort_array(F.collect_set("name")))
        .collect()
    ):
        months_by_columns[tuple(columns)].append(month)

    def write_partitions(columns: tuple[str, ...]) -> None:
        flag_exprs = (
            f"int(array_contains(loan_columns, '{name}')) AS {name}" for name in columns
        )
        flags_df = loan_types_df.filter(
            F.col("snapshot_date").isin(months_by_columns[columns])
        ).selectExpr(*CUSTOMER_MONTH, *flag_exprs)
        Table(
            spark, path, build_schema(CUSTOMER_MONTH, columns_of_type("int", columns))
        ).replace_partitions(flags_df, clustered=True)

    parallel_map(spark, write_partitions, months_by_columns)


def read_loan_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read all months with a merged schema; columns missing from a month are null in its rows."""
    if not Table(spark, path, build_schema(CUSTOMER_MONTH)).exists():
        return create_small_df(spark, [], build_schema(CUSTOMER_MONTH))
    return spark.read.option("mergeSchema", True).parquet(path)
