"""Tests for range-partitioned windows: parity with native windows and behaviour under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_summary
from orderloom.operators.ordering import (
    numbered,
    with_numbered_intervals,
    with_running_minima,
    with_running_sums,
    with_previous,
)
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with 50% of rows on one hot key, 10% null keys and some null amounts."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN concat('g', id % 97) END AS team",
        "pmod(hash(id), 40) AS score",
        "if(id % 7 < 3, NULL, pmod(hash(id, 1), 1000)) AS amount",
    )


@pytest.mark.parametrize(
    "by, count, partitions",
    [
        ([], 2000, 8),
        (["team"], 2000, 8),
        (["team"], 2000, 200),
        (["team"], 20, 8),
        ([], 0, 8),
    ],
)
def test_range_partitioned_windows_match_native_windows(spark, by, count, partitions):
    df = create_skewed_df(spark, count)
    order_by = [-F.col("score"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    value_columns = {"x": F.col("amount")}
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        for actual_df, expected_expr in [
            (numbered(df, "x", order_by, by), F.row_number()),
            (with_running_sums(df, value_columns, order_by, by), F.sum("amount")),
            (with_running_minima(df, value_columns, order_by, by), F.min("amount")),
            (with_previous(df, "x", order_by, by), F.lag(F.struct(*df.columns))),
        ]:
            assert collect_sorted_rows(actual_df, "id", "x") == collect_sorted_rows(
                df, "id", expected_expr.over(window)
            )


@pytest.mark.parametrize(
    "by, count", [([], 2000), (["team"], 2000), (["team"], 20), ([], 0)]
)
def test_interval_ends_at_next_start_in_group(spark, by, count):
    df = create_skewed_df(spark, count).withColumn("start", F.nullif("id", F.lit(0)))
    window = Window.partitionBy(*by).orderBy("start")
    expected = collect_sorted_rows(
        df, "id", F.row_number().over(window), F.lead("start").over(window)
    )
    assert (
        collect_sorted_rows(
            with_numbered_intervals(df, "no", "start", "end", by), "id", "no", "end"
        )
        == expected
    )


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("function", [numbered, with_previous])
def test_skewed_group_is_split_across_partitions(spark, function, by):
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": 32}):
        result_df = function(create_skewed_df(spark, 20_000), "x", ["id"], by)
        partition_counts = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("x").alias("rows"))
            .collect()
        )
    assert max(row.rows for row in partition_counts) < 20_000 / 6


def test_row_numbers_are_stable_when_lost_shuffle_output_is_recomputed(spark):
    result_df = numbered(
        create_skewed_df(spark, 5000).repartition(7), "x", ["score", "id"], ["team"]
    )
    initial_rows = result_df.collect()

    # Simulate executor loss by unregistering its shuffle output, as Spark would.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert sort_rows(result_df.collect()) == sort_rows(initial_rows)


def test_range_boundaries_are_not_copied_into_rows(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(numbered(create_skewed_df(spark, 100), "x", ["id"]))
    # An asterisk marks whole-stage codegen operators, which pass values without materialising rows.
    plan_nodes = [node for node in plan.splitlines() if "_cuts" in node]
    assert plan_nodes and all("*(" in node for node in plan_nodes)


def test_join_summary_uses_skew_join_when_too_large_to_broadcast(spark):
    df = create_skewed_df(spark, 50_000)
    summary_df = df.groupBy("team").agg(F.max("score").alias("best"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, skew_join_conf):
        joined_df = join_summary(df, summary_df, ["team"])
        result_df = joined_df.groupBy("team").agg(F.sum(F.col("best") - F.col("id")))
        result_df.collect()
        assert "skew=true" in get_executed_plan(result_df)
