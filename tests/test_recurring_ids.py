"""Tests that large loads shuffle only records with a duplicate order ID. All data is synthetic."""

import random

import pytest

from orderloom.cli import get_named_queries
from orderloom.jobs import ingest
from orderloom.operators import joins, validation
from orderloom.plans.sql import get_equivalent_sql
from orderloom.sources.tables import order_rows
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    cells,
    make_csv_bytes,
    make_file_record,
    connect_duckdb,
    collect_sorted_rows,
    settings,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write three loads with a few duplicates and corrections. Long categories make shuffles measurable."""
    rng = random.Random(5)
    loads = {
        load_id: [
            cells(order_id, category=rng.randbytes(256).hex())
            for order_id in [
                *(f"{load_id}-{i}" for i in range(1500)),
                *(f" {load_id}-{i}" for i in range(10)),
                *(f"{load_id - 1}-{i}" for i in range(5, 30)),
                f"{load_id - 1}-20",
            ]
        ]
        for load_id in (1, 2, 3)
    }
    return write_tables(
        tmp_path_factory.mktemp("deliveries"),
        order_files=[
            make_file_record(
                load_id, make_csv_bytes(*(",".join(row.values()) for row in rows))
            )
            for load_id, rows in loads.items()
        ],
        order_rows=[
            {"load_id": load_id, "line_no": line_no, **row}
            for load_id, rows in loads.items()
            for line_no, row in enumerate(rows, start=1)
        ],
    )


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(ingest, "SMALL_RUN_BYTES", 0, raising=False)
    monkeypatch.setattr(validation, "FEW_REPEATS_BYTES", 0, raising=False)


def assert_query_matches_sql(spark, query_name, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_equivalent_sql(query_name)).fetchall()
    assert_same_rows(
        get_named_queries()[query_name](spark, data_dir).collect(), expected
    )


def measure_shuffle_ratio(spark, data_dir, action):
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, order_rows(spark, data_dir).repartition("order_id").collect
    )
    with settings(spark, NO_BROADCAST_CONF):
        return measure_shuffle_bytes(spark, action) / full_shuffle_bytes


def test_duplicate_check_does_not_shuffle_rows_with_unique_ids(spark, deliveries):
    def run_validation():
        rows = validation.check_rows(order_rows(spark, deliveries)).collect()
        assert (
            sorted(row.reasons for row in rows)
            == [""] * 4542 + ["duplicate_order_id"] * 66
        )

    assert measure_shuffle_ratio(spark, deliveries, run_validation) < 0.2


@pytest.mark.parametrize("words", [1, 10_000], ids=["full", "roomy"])
def test_may_be_duplicate_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_MOST_WORDS", words)
    df = spark.range(9000).selectExpr("id", "string(nullif(id % 8000, 3)) AS key")
    candidates_df = df.filter(joins.may_be_duplicate(df, ["key"]))
    assert set(collect_sorted_rows(df.filter("id % 8000 < 1000"))) <= set(
        collect_sorted_rows(candidates_df)
    )


def test_may_be_duplicate_does_not_flag_distinct_keys(spark):
    df = spark.range(100)
    assert df.filter(~joins.may_be_duplicate(df, ["id"])).count() == 100
