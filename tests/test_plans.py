"""Tests for the query plan and scan properties that keep queries efficient on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom.jobs.derived import REORDER_QUEUE, STORE_SUMMARY
from orderloom.jobs.ingest import load_files
from orderloom.jobs.merge import upsert_orders, write_orders
from orderloom.operators import kpis, sales
from orderloom.operators.upsert import filter_stale_updates
from orderloom.plans import loading, quality, reporting, stock
from orderloom.sources import keyed_table, snapshots
from orderloom.sources.scratch import materialize
from orderloom.sources.snapshots import Draft
from orderloom.sources.warehouse import register_existing_tables
from orderloom.streaming.tallies import record_order_ids
from tests.support import (
    make_csv_bytes,
    day,
    get_executed_plan,
    create_files_df,
    make_csv_line,
    collect_sorted_rows,
    count_rows_read,
    settings,
    get_stage_metrics,
    update,
    create_updates_df,
)

STORED_ROW_COUNT = 40_000


@pytest.fixture
def many_updates(spark, monkeypatch):
    """Lower the bucket size and return enough updates for one store-product pair to fill many buckets."""
    monkeypatch.setattr(keyed_table, "MOST_BUCKET_BYTES", 10_000)
    order_ids = F.explode(
        F.sequence(F.lit(1), F.lit(STORED_ROW_COUNT)).cast("array<string>")
    )
    return create_updates_df(spark, update(5, "any")).withColumn("order_id", order_ids)


def get_scanned_columns(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return {
        name
        for i in range(scans.size())
        for name in scans.apply(i).schema().fieldNames()
    }


def test_query_prunes_unused_columns(spark, small_data):
    scanned_columns = get_scanned_columns(
        reporting.store_revenue_margin(spark, small_data)
    )
    assert scanned_columns == {"store_id", "quantity", "unit_price", "unit_cost"}


def test_date_filter_is_pushed_down(spark, small_data):
    plan = get_executed_plan(stock.days_of_cover(spark, small_data, day(362)))
    assert "LessThanOrEqual(order_date," in plan


def test_inventory_position_shuffles_partial_aggregates_once(spark, small_data):
    plan = get_executed_plan(stock.inventory_position(spark, small_data))
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan and "Window" not in plan
    )


def test_reorder_queue_ranking_reuses_orders_exchange(spark, small_data):
    queue_df = reporting.reorder_queue(spark, small_data)
    queue_df.collect()
    assert "ReusedExchange [store_id" in get_executed_plan(queue_df)


def test_cube_scales_partitions_with_input_and_does_not_shuffle_product_subtotals(
    spark, monkeypatch
):
    monkeypatch.setattr(sales, "ORDERS_PER_TASK", STORED_ROW_COUNT // 20, raising=False)
    orders_df = spark.range(STORED_ROW_COUNT, numPartitions=2).selectExpr(
        "string(id % 40) AS store_id",
        "string(id div 40) AS product_id",
        "'Kitchen' AS category",
        "date'2025-01-01' AS order_date",
        *(f"1 AS {name}" for name in kpis.MEASURED_COLUMNS),
    )
    cube_df = sales.revenue_margin_cube(orders_df)
    stages = get_stage_metrics(spark, cube_df.collect)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * STORED_ROW_COUNT
    assert 20 in {stage.numCompleteTasks() for stage in stages}
    assert set(collect_sorted_rows(cube_df, "rolled_up", "products")) == {
        (level, 1000) for level in range(8)
    }


def test_validation_broadcasts_small_set_of_duplicate_ids(spark, small_data):
    plan = get_executed_plan(quality.validate_rows(spark, small_data))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_broadcast_semi_join_filters_orders_before_aggregation(spark, small_data):
    plan = get_executed_plan(stock.masked_stock_readings(spark, small_data, day(362)))
    assert re.search(r"partial_max.*BroadcastHashJoin[^\n]*LeftSemi", plan, re.DOTALL)


def test_field_parsing_uses_whole_stage_codegen(spark, small_data):
    validated_df = quality.validate_rows(spark, small_data)
    validated_df.collect()
    final_plan = get_executed_plan(validated_df).partition("== Initial Plan ==")[0]
    parsing_nodes = [node for node in final_plan.split("+- ") if "RLIKE" in node]
    assert parsing_nodes and all(node.startswith("*(") for node in parsing_nodes)


def test_csv_scan_does_not_shuffle_normal_sized_files(spark, small_data):
    records_df = loading.csv_scan(spark, small_data)
    assert records_df.collect()
    assert (
        "Exchange"
        not in get_executed_plan(records_df).partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("adopted", [False, True])
def test_kpis_after_second_load_do_not_shuffle_stored_orders(
    spark, small_data, location, adopted
):
    if adopted:
        register_existing_tables(spark, location, f"{small_data}/fact_orders.parquet")
    for load_id in range(2 + adopted):
        upsert_orders(
            create_updates_df(spark, update(load_id, "A"), update(load_id, "B")),
            location,
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(reporting.operations_kpis(spark, location))
    join_to_scan_plan = plan[plan.index("LeftAnti") : plan.index("Bucketed: true")]
    assert "Exchange" not in join_to_scan_plan


def test_load_summary_and_views_each_scan_stored_orders_once(
    spark, location, many_updates
):
    upsert_orders(many_updates, location)
    files_df = create_files_df(
        spark, make_csv_bytes(make_csv_line("7"), make_csv_line("new"))
    )
    for action in (
        lambda: load_files(files_df, location).summary().collect(),
        lambda: reporting.decision_views(spark, location).collect(),
    ):
        assert (
            STORED_ROW_COUNT <= count_rows_read(spark, action) < 1.1 * STORED_ROW_COUNT
        )


def test_micro_batch_with_late_row_avoids_full_orders_scan(
    spark, location, many_updates
):
    def run_micro_batch(batch_df):
        with Draft(spark, location) as draft:
            write_orders(draft, batch_df, [STORE_SUMMARY, REORDER_QUEUE], "stream")

    run_micro_batch(many_updates)
    mixed_df = create_updates_df(
        spark, update(1, "7", quantity=1), update(6, "8", quantity=4)
    )
    assert (
        count_rows_read(spark, lambda: run_micro_batch(mixed_df))
        < 0.3 * STORED_ROW_COUNT
    )
    assert collect_sorted_rows(stock.units_sold(spark, location)) == [
        ("north", "kettle", 3 * STORED_ROW_COUNT + 1)
    ]


def test_late_row_avoids_full_scan_of_compacted_ledger(spark, location, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 4)
    ids_df = spark.range(STORED_ROW_COUNT).selectExpr(
        "id % 400 load_id", "string(id) order_id", "1L copies"
    )
    draft = Draft(spark, location)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        for part in range(5):
            record_order_ids(
                draft, "ledger", ids_df.filter(F.col("load_id") % 5 == part)
            )
    monkeypatch.undo()
    oldest_and_newest_df = materialize(
        ids_df.filter(F.col("order_id").isin("0", "399"))
    )

    def run_micro_batch():
        recorded_df = record_order_ids(draft, "ledger", oldest_and_newest_df)
        assert collect_sorted_rows(recorded_df, "load_id", "earlier_copies") == [
            (0, 1),
            (399, 1),
        ]

    assert count_rows_read(spark, run_micro_batch) < 0.2 * STORED_ROW_COUNT


def test_stale_update_filter_skips_older_data_for_on_time_rows(spark):
    seen_df = materialize(
        spark.range(STORED_ROW_COUNT).selectExpr(
            "string(id) AS order_id", "id AS load_id"
        )
    )
    incoming_df = materialize(
        seen_df.limit(2000).withColumn(
            "load_id", F.lit(STORED_ROW_COUNT).cast("bigint")
        )
    )
    assert filter_stale_updates(incoming_df, seen_df).count() == 2000
    assert (
        count_rows_read(spark, filter_stale_updates(incoming_df, seen_df).collect)
        < 0.3 * STORED_ROW_COUNT
    )
