"""Tests for commits, keyed tables and the scratch folder."""

import dataclasses
import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderloom.schemas import schema_of
from orderloom.sources import keyed_table, snapshots
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import (
    discard,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from orderloom.sources.snapshots import (
    Draft,
    Snapshot,
    publish_dataset,
    find_unreferenced_paths,
)
from orderloom.sources.warehouse import (
    register_existing_tables,
    open_warehouse,
    read_orders,
    read_rejects,
)
from tests.support import get_executed_plan, collect_sorted_rows, settings

PAIRS = KeyedTable("pairs", schema_of(key=LongType(), value=LongType()), ("key",))


def create_pairs_df(spark, rows):
    entries = F.array(*(F.struct(F.lit(key), F.lit(value)) for key, value in rows))
    typed_entries = entries.cast("array<struct<key: bigint, value: bigint>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_entries))


def test_draft_is_not_visible_until_committed(spark, location):
    publish_dataset(location, "numbers", spark.range(2))
    old_snapshot = Snapshot(spark, location)
    with Draft(spark, location) as draft:
        draft.write("numbers", spark.range(5))
        assert draft.read("numbers").count() == 5
        assert Snapshot(spark, location).read("numbers").count() == 2
    assert Snapshot(spark, location).read("numbers").count() == 5
    assert old_snapshot.read("numbers").count() == 2


def test_snapshot_finds_latest_commit_across_manifest_folders(spark, location):
    for commit_no in (999, 1000, 1_000_001):
        with Draft(spark, location) as draft:
            draft.commit_no = commit_no
        assert Snapshot(spark, location).commit_no == commit_no
    # Simulate a crash just before the first manifest is written to the next 1,000-commit folder.
    Path(location, "_commits/001/001").mkdir()
    assert Snapshot(spark, location).commit_no == 1_000_001


def test_failed_write_leaves_all_datasets_unchanged(spark, location):
    publish_dataset(location, "numbers", spark.range(2))
    with pytest.raises(Exception, match="disk on fire"), Draft(
        spark, location
    ) as draft:
        draft.write("numbers", spark.range(5))
        draft.write(
            "others", spark.range(1).select(F.raise_error("disk on fire").cast("int"))
        )
    snapshot = Snapshot(spark, location)
    assert snapshot.read("numbers").count() == 2
    assert "others" not in snapshot


def test_conflicting_concurrent_commit_fails(spark, location):
    with pytest.raises(FileExistsError), Draft(spark, location) as stale_draft:
        stale_draft.write("numbers", spark.range(5))
        publish_dataset(location, "numbers", spark.range(2))
    assert Snapshot(spark, location).read("numbers").count() == 2


def test_copied_location_reads_its_own_files(spark, location, tmp_path):
    publish_dataset(location, "numbers", spark.range(2))
    copied_df = Snapshot(spark, shutil.copytree(location, tmp_path / "copy")).read(
        "numbers"
    )
    assert copied_df.count() == 2
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_snapshot_rejects_location_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Snapshot(spark, tmp_path / "tables[1]")


@pytest.mark.parametrize(
    "merge_share", [3, 1000], ids=["with merges", "without merges"]
)
def test_keyed_table_upserts_and_deletes_by_key(
    spark, location, monkeypatch, merge_share
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 4)
    monkeypatch.setattr(keyed_table, "MERGE_SHARE", merge_share)
    monkeypatch.setattr(keyed_table, "MERGE_LEAST_BYTES", 0)
    rng, expected = random.Random(3), []
    for _ in range(8):
        upserts = [
            (rng.randrange(8), rng.randrange(3)) for _ in range(rng.randrange(7))
        ]
        deletes = [(rng.randrange(8), 0)]
        with Draft(spark, location) as draft:
            PAIRS.replace(
                draft,
                create_pairs_df(spark, upserts),
                keys=create_pairs_df(spark, deletes),
            )
        expected = [
            row for row in expected if row[0] not in dict(upserts + deletes)
        ] + upserts
        assert collect_sorted_rows(PAIRS.read(Snapshot(spark, location))) == sorted(
            expected
        )
        assert all(len(dataset.folders) <= 4 for dataset in draft.datasets.values())


def test_small_change_does_not_rewrite_table(spark, location):
    with Draft(spark, location) as first_draft:
        PAIRS.replace(
            first_draft, spark.range(20_000).selectExpr("id AS key", "id AS value")
        )
    with Draft(spark, location) as second_draft:
        PAIRS.replace(second_draft, create_pairs_df(spark, [(5, -1)]))
        with pytest.raises(ValueError, match="one set of changes"):
            PAIRS.replace(second_draft, create_pairs_df(spark, [(5, -2)]))
    assert second_draft.paths("pairs") == first_draft.paths("pairs")
    assert collect_sorted_rows(
        PAIRS.read(second_draft).agg(F.count("*"), F.min("value"))
    ) == [(20_000, -1)]


def test_bucketed_table_scales_bucket_count_and_avoids_shuffle(
    spark, location, monkeypatch
):
    table = dataclasses.replace(PAIRS, bucketed=True)
    with Draft(spark, location) as draft:
        table.replace(draft, spark.range(1000).selectExpr("id AS key", "0L AS value"))
    assert draft.datasets["pairs"].buckets == 1
    monkeypatch.setattr(keyed_table, "MOST_BUCKET_BYTES", 1000)
    for value in (1, 2):
        with Draft(spark, location) as draft:
            table.merge(draft, create_pairs_df(spark, [(1005, 7)]))
            table.replace(
                draft,
                create_pairs_df(spark, [(key, value) for key in range(990, 1010)]),
            )
    assert draft.datasets["pairs"].buckets >= 4

    sort_merge_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, sort_merge_join_conf):
        df = table.read(Snapshot(spark, location))
        assert collect_sorted_rows(df) == [
            (key, 2 * (key >= 990)) for key in range(1010)
        ]
        assert "Bucketed: true" in get_executed_plan(df)
        assert get_executed_plan(df).count("Exchange") == 1
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_unreferenced_paths_include_only_superseded_and_failed_writes(spark, location):
    publish_dataset(location, "kept", spark.range(1))
    publish_dataset(location, "numbers", spark.range(1))
    superseded_paths = Snapshot(spark, location).paths("numbers")
    failed_draft = Draft(spark, location)
    failed_draft.write("numbers", spark.range(1))
    publish_dataset(location, "numbers", spark.range(1))
    Draft(spark, location).write("still running", spark.range(1))

    old_manifests = [
        f"{failed_draft.location}/_commits/000/000/00{commit_no}.json"
        for commit_no in (1, 2)
    ]
    assert find_unreferenced_paths(
        spark, location, 1
    ) == old_manifests + superseded_paths + failed_draft.paths("numbers")
    assert find_unreferenced_paths(spark, location, 5) == failed_draft.paths("numbers")


def test_existing_tables_are_registered_in_place(spark, small_data, location):
    orders_path = f"{small_data}/fact_orders.parquet"
    register_existing_tables(spark, location, orders_path)
    snapshot = open_warehouse(spark, location)
    assert read_orders(snapshot).count() == spark.read.parquet(orders_path).count()
    assert read_rejects(snapshot).count() == 0
    assert not list(Path(location).rglob("*.parquet"))
    with pytest.raises(FileExistsError):
        register_existing_tables(spark, location, orders_path)


def test_open_warehouse_fails_without_tables(spark, location):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, location)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_discard_deletes_files_and_preserves_session_conf(spark):
    original_conf = spark.conf.getAll
    df = materialize(spark.range(3))
    data_file = Path(df.inputFiles()[0].removeprefix("file://"))
    assert data_file.exists()
    discard(df)
    assert not data_file.exists()
    assert original_conf.items() <= spark.conf.getAll.items()


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def create_folder():
        return Path(create_scratch_folder(spark, "rows").removeprefix("file:"))

    existing_folder = create_folder()
    with pytest.raises(OSError), scratch_scope():
        scoped_folder = create_folder()
        assert scoped_folder.is_dir()
        raise OSError("cluster lost")
    assert existing_folder.is_dir() and create_folder().is_dir()
    assert not scoped_folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
