"""The current attributes of each customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.silver import filter_monthly_snapshots

# The latest snapshot takes precedence. The other columns break ties so the result is independent of arrival order.
PRECEDENCE_COLUMNS = ("snapshot_date", "name", "age", "ssn", "occupation")


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate to the latest profile per customer, keeping the earliest ``first_seen``."""
    latest_df = profiles.groupBy("customer_id").agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("newest"),
        F.min("first_seen").alias("first_seen"),
    )
    return latest_df.select("customer_id", "first_seen", "newest.*")


def build_raw_profiles(attributes: DataFrame) -> DataFrame:
    """Build one profile from each monthly row of raw attributes."""
    return filter_monthly_snapshots(attributes).withColumn(
        "first_seen", F.col("snapshot_date")
    )
