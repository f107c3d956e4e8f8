"""Test rebucketing a table while merging its changes."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from orderloom.operators import bucket_merge
from orderloom.schemas import schema_of
from orderloom.sources import keyed_table
from orderloom.sources.snapshots import Draft
from orderloom.sources.warehouse import ORDERS
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = schema_of(name=StringType(), number=LongType(), value=LongType())
TABLE = keyed_table.KeyedTable("items", SCHEMA, ("name", "number"), bucketed=True)


@pytest.mark.parametrize("most_packed", [0, 1000], ids=["as rows", "as blocks"])
def test_merge_with_rebucketing_keeps_latest_records(
    spark, tmp_path, location, monkeypatch, most_packed
):
    monkeypatch.setattr(keyed_table, "MOST_PACKED_BUCKETS", most_packed)
    monkeypatch.setattr(keyed_table, "LEAST_BUCKET_BYTES", 1)
    monkeypatch.setattr(bucket_merge, "PACKED_BYTES", 1)
    rng = random.Random(4)
    keys = [(name, n) for name in ("", "a", "A", "é") for n in range(9)]
    existing = [
        (*key, 0)
        for key in [*rng.choices(keys, k=40), (None, 1), (None, 1), ("a", None)]
    ]
    replacements, deletes, upserts = (
        [(*key, n) for key in rng.sample(keys, 9)] for n in (1, 2, 3)
    )

    def create_df(rows):
        return spark.createDataFrame(rows, SCHEMA).coalesce(2)

    def anti_join(rows, excluded_rows):
        return [
            row
            for row in rows
            if row[:2] not in {excluded[:2] for excluded in excluded_rows}
        ]

    create_df(existing).write.parquet(str(tmp_path / "items"))
    with Draft(spark, location) as draft:
        TABLE.adopt(draft, str(tmp_path / "items"))
        TABLE.replace(draft, create_df(replacements), keys=create_df(deletes))
        TABLE.merge(draft, create_df(upserts))
    expected = (
        anti_join(anti_join(existing, replacements + deletes) + replacements, upserts)
        + upserts
    )
    assert collect_sorted_rows(TABLE.read(draft)) == sort_rows(expected)
    assert (
        len(TABLE.read(draft).inputFiles()) <= draft.datasets[TABLE.name].buckets == 8
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_each_partition_contains_latest_records_for_its_bucket(spark, count):
    df = spark.range(count).selectExpr("string(id % 100) AS key", "id AS version")
    latest_df = bucket_merge.get_latest_records_bucketed(df, ["key"], "version", 4)
    expected_df = df.filter(F.col("version") >= count - 100).repartition(4, "key")
    columns = ("key", "version", F.spark_partition_id())
    assert collect_sorted_rows(latest_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


@pytest.mark.parametrize("orders", [35_000_000, 210_000_000])
def test_bucket_count_bounds_sort_memory_for_large_tables(spark, location, orders):
    disk_bytes_per_row, sort_bytes_per_row = 14, 220
    n_buckets = ORDERS._buckets(Draft(spark, location), orders * disk_bytes_per_row)
    assert orders * sort_bytes_per_row / n_buckets < 2**27
