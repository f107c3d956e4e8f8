"""Tests for job results and shuffle volume on loads too large to broadcast. All data is synthetic."""

import datetime
import functools
import random

import pytest

from orderloom.cli import get_named_queries
from orderloom.jobs.derived import STORE_SUMMARY
from orderloom.jobs.merge import build_derived_tables, upsert_orders, write_orders
from orderloom.operators import joins, order_history
from orderloom.plans.sql import get_equivalent_sql
from orderloom.sources import keyed_table
from orderloom.sources.snapshots import Draft
from orderloom.sources.tables import fact_orders, order_updates
from orderloom.sources.warehouse import ORDERS, register_existing_tables
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    make_csv_bytes,
    make_file_record,
    connect_duckdb,
    get_executed_plan,
    make_csv_line,
    order,
    create_orders_df,
    collect_sorted_rows,
    count_rows_read,
    settings,
    get_stage_metrics,
    update,
    create_updates_df,
    write_tables,
)

# No table has 12 buckets, so a join's shuffle cannot be reused for bucketing.
LARGE_LOAD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a large orders table and a few updates. Long IDs make order shuffles easy to detect."""
    rng = random.Random(1)
    order_ids = [rng.randbytes(64).hex() for _ in range(20_000)]
    changed_ids = [*order_ids[:60], "new", "newer"]
    late_overrides = {
        "received_at": datetime.datetime(2026, 5, 1),
        "inventory_on_hand": 1,
    }
    return write_tables(
        tmp_path_factory.mktemp("large"),
        fact_orders=map(order, order_ids),
        order_updates=[
            *(update(1, order_id, quantity=4) for order_id in changed_ids),
            *(
                update(2, order_id, store_id="south", **late_overrides)
                for order_id in changed_ids[::2]
            ),
        ],
        order_files=[
            make_file_record(
                file_id,
                make_csv_bytes(
                    *(
                        make_csv_line(order_id, quantity="7")
                        for order_id in changed_ids[file_id::3]
                    )
                ),
            )
            for file_id in (1, 2)
        ],
    )


@pytest.fixture
def table_shuffles(spark, data_dir, monkeypatch):
    """Return a function that checks a query against its equivalent SQL and measures its shuffle.

    Shuffle bytes are reported as a multiple of one full shuffle of the orders table.
    """
    monkeypatch.setattr(joins, "FEW_KEYS", 0, raising=False)
    monkeypatch.setattr(keyed_table, "MERGE_LEAST_BYTES", 0)
    full_shuffle_writer = (
        fact_orders(spark, data_dir)
        .repartition("order_id")
        .write.format("noop")
        .mode("append")
    )

    def measure_shuffle_ratio(name, **parameters):
        rows, query = [], get_named_queries()[name]
        with settings(spark, LARGE_LOAD_CONF):
            shuffle_bytes = measure_shuffle_bytes(
                spark,
                lambda: rows.extend(query(spark, data_dir, **parameters).collect()),
            )
        with connect_duckdb(data_dir) as connection:
            assert_same_rows(rows, connection.sql(get_equivalent_sql(name)).fetchall())
        return shuffle_bytes / measure_shuffle_bytes(spark, full_shuffle_writer.save)

    return measure_shuffle_ratio


@pytest.mark.parametrize("words", [1, 200, 10_000], ids=["full", "crowded", "roomy"])
def test_bloom_filtered_joins_match_plain_joins(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    monkeypatch.setattr(joins, "_MOST_WORDS", words)
    df = spark.range(9000).selectExpr("id", "string(nullif(id % 6000, 3)) AS key")
    keys_df = spark.range(60_000).selectExpr("string(nullif(id % 2500 * 3, 3)) AS key")
    for join_fn, join_type in (
        (joins.with_keys, "left_semi"),
        (joins.without_keys, "left_anti"),
    ):
        expected = collect_sorted_rows(df.join(keys_df, "key", join_type), *df.columns)
        assert collect_sorted_rows(join_fn(df, keys_df, ["key"])) == expected


def test_version_history_shuffles_each_update_once(spark):
    rng = random.Random(2)
    rows = (
        update(i % 3, str(i // 3), category=rng.randbytes(512).hex())
        for i in range(900)
    )
    updates_df = create_updates_df(spark, *rows)
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, updates_df.repartition("order_id").collect
    )
    build_versions = functools.partial(
        order_history.order_versions, create_orders_df(spark), updates_df
    )
    assert (
        measure_shuffle_bytes(spark, lambda: build_versions().collect())
        < 1.3 * full_shuffle_bytes
    )


def test_streaming_upsert_scans_orders_once_to_merge_and_once_to_update_summary(
    spark, data_dir, location, monkeypatch
):
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    monkeypatch.setattr(keyed_table, "MERGE_LEAST_BYTES", 0)
    register_existing_tables(spark, location, f"{data_dir}/fact_orders.parquet")
    build_derived_tables(spark, location, [STORE_SUMMARY])
    updates_df = order_updates(spark, data_dir)
    order_count = fact_orders(spark, data_dir).count()
    with settings(spark, LARGE_LOAD_CONF), Draft(spark, location) as draft:
        rows_read = count_rows_read(
            spark, lambda: write_orders(draft, updates_df, [STORE_SUMMARY], "stream")
        )
    assert rows_read < 2.1 * order_count
    assert len(ORDERS.read(draft).inputFiles()) == draft.datasets[ORDERS.name].buckets


def test_prefilter_does_not_shuffle_large_key_set(spark):
    df = spark.range(60_000)
    keys_df = spark.range(50_000).selectExpr("id + 5000 AS id")
    stages = get_stage_metrics(
        spark, lambda: joins.prefilter_for_join(df, keys_df, "id")
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
    assert joins.prefilter_for_join(df, keys_df, "id").count() == 50_000


def test_prefilter_finds_all_keys_in_small_set_with_many_duplicates(spark):
    keys_df = spark.range(6000).selectExpr("id div 2000 * 10 AS id")
    assert collect_sorted_rows(
        joins.prefilter_for_join(spark.range(100), keys_df, "id")
    ) == [(0,), (10,), (20,)]


@pytest.fixture
def huge_load_shuffles(table_shuffles, monkeypatch):
    """Configure `table_shuffles` for a load whose key count exceeds the Bloom filter's capacity."""
    monkeypatch.setattr(joins, "_MOST_WORDS", 1)
    monkeypatch.setattr(joins, "_BITS_PER_KEY", 10)
    return table_shuffles


def test_compacting_upsert_scales_bucket_count_to_updates(spark, data_dir, location):
    upsert_orders(create_updates_df(spark, update(1, "first")), location)
    updates_df = fact_orders(spark, data_dir).selectExpr("*", "2L AS load_id")
    snapshot = upsert_orders(updates_df, location, compact=True)
    assert snapshot.datasets[ORDERS.name].buckets >= 4
    assert ORDERS.read(snapshot).count() == updates_df.count() + 1


def test_overlapping_loads_are_deduplicated_in_one_shuffle(
    spark, location, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_LEAST_BYTES", 0)
    monkeypatch.setattr(keyed_table, "MERGE_SHARE", 1000)
    for load_id, order_ids in enumerate(["ABCD", "ABC", "ABE"]):
        updates_df = create_updates_df(
            spark,
            *(update(load_id, order_id, quantity=load_id) for order_id in order_ids),
        )
        snapshot = upsert_orders(updates_df, location)
    with settings(spark, LARGE_LOAD_CONF):
        orders_df = ORDERS.read(snapshot)
        assert collect_sorted_rows(orders_df, "order_id", "quantity") == list(
            zip("ABCDE", [2, 2, 1, 0, 2])
        )
        # One shuffle deduplicates; the other repartitions the changed IDs by bucket.
        assert get_executed_plan(orders_df).count("Exchange") == 2
