"""Check that hot join keys do not cause partition skew even when they have no match."""

import pytest
from pyspark.sql import functions as F

from riskmart.llm import components, frames, line_dedup


@pytest.fixture
def busiest_shares(spark, many_partitions, monkeypatch):
    """Force shuffle joins and record the fraction of rows in the largest partition of each large lookup."""
    max_fractions = []

    def lookup_spy(*args, **kwargs):
        joined_df = frames.lookup(*args, **kwargs)
        partition_ids = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
        if len(partition_ids) > 1000:
            max_fractions.append(partition_ids.value_counts(normalize=True).max())
        return joined_df

    for module in (components, line_dedup):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield max_fractions
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_frequent_single_site_footer_is_preserved_without_skew(
    spark, monkeypatch, busiest_shares
):
    monkeypatch.setattr(line_dedup, "FREQUENT_USES", 100)
    corpus_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "IF(id < 160, concat('shared ', id DIV 8), 'own footer') AS text",
        "IF(id < 160, string(id % 8), 'huge') AS source",
    )
    cleaned_df = line_dedup.remove_boilerplate(corpus_df)
    assert dict(cleaned_df.groupBy("text").count().collect()) == {
        "": 160,
        "own footer": 2840,
    }
    assert max(busiest_shares) < 0.25


def test_component_contracted_in_one_step_does_not_cause_skew(spark, busiest_shares):
    nodes_df = spark.range(3000)
    hub_id = nodes_df.orderBy(F.xxhash64(F.lit(0), "id")).first().id
    star_edges_df = nodes_df.select(
        F.lit(hub_id).cast("long").alias("a"), F.col("id").alias("b")
    )
    path_edges_df = (
        spark.range(4000, 4400).where("id % 4 < 3").selectExpr("id AS a", "id + 1 AS b")
    )
    component_sizes = (
        components.connected_components(star_edges_df.union(path_edges_df))
        .groupBy("component")
        .count()
        .collect()
    )
    assert sorted(size for _, size in component_sizes) == [4] * 100 + [3000]
    assert max(busiest_shares) < 0.25
