"""Tests that arrival order, micro-batch boundaries, crashes and restarts do not affect results."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.jobs import derived
from orderloom.jobs.merge import compact_tables, upsert_orders, write_orders
from orderloom.plans.live import INACTIVITY_TIMEOUT
from orderloom.sources import keyed_table
from orderloom.sources.snapshots import Draft, Snapshot
from orderloom.sources.tables import (
    flag_extra_cells,
    order_loads,
    stream_table,
    table_path,
)
from orderloom.sources.warehouse import (
    register_existing_tables,
    read_load_log,
    read_orders,
    read_rejects,
)
from orderloom.streaming import loads, monitors
from orderloom.streaming.runner import start_stream
from tests.support import (
    make_csv_bytes,
    make_csv_line,
    collect_sorted_rows,
    update,
    create_updates_df,
)

DERIVED_TABLES = [derived.STORE_SUMMARY, derived.REORDER_QUEUE]

# Stream name -> (source table, start function, output table readers keyed by equivalent SQL query).
STREAMS = {
    "orders": (
        "order_updates",
        lambda df, location, _: loads.start_order_stream(df, location, DERIVED_TABLES),
        {
            "stream_fact_upsert": read_orders,
            "stream_store_performance": derived.STORE_SUMMARY.read,
            "stream_reorder_queue": derived.REORDER_QUEUE.read,
        },
    ),
    "files": (
        "order_files",
        lambda df, location, _: loads.start_file_stream(df, location),
        {
            "ingest_order_table": read_orders,
            "ingest_reject_table": read_rejects,
            "header_check": lambda snapshot: read_load_log(snapshot).select(
                "file_id", "status", "message"
            ),
        },
    ),
    "daily_rejects": (
        "order_rows",
        lambda df, location, loads_df: monitors.start_reject_monitor(
            flag_extra_cells(df), loads_df, location
        ),
        {"stream_reject_monitor": monitors.DAILY_REJECTS.read},
    ),
    "daily_intake": (
        "order_updates",
        lambda df, location, _: monitors.start_intake_monitor(df, location),
        {"stream_daily_intake": monitors.DAILY_INTAKE.read},
    ),
    "delivery_gaps": (
        "order_loads",
        lambda df, location, _: monitors.start_gap_monitor(
            df, location, INACTIVITY_TIMEOUT
        ),
        {"stream_delivery_gaps": monitors.DELIVERY_GAPS.read},
    ),
}


def run_roughly(spark, name, data_dir, folder):
    """Stream a table in random order as three files, simulating a crash and restart after the second."""
    source_table, start_query, _ = STREAMS[name]
    location = str(folder / "tables")
    landing_dir = Path(table_path(folder, source_table))
    landing_dir.mkdir()
    register_existing_tables(
        spark,
        location,
        *(table_path(data_dir, t) for t in ("fact_orders", "quality_rejects")),
    )
    rows = pq.read_table(table_path(data_dir, source_table))
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))

    def ingest_parts(*parts):
        for part in parts:
            pq.write_table(
                rows.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
            )
            # Backdate each file to a month before the previous one, as if restored from an archive.
            mtime = 1_700_000_000 - part * 30 * 86_400
            os.utime(landing_dir / f"{part}.parquet", (mtime, mtime))
        stream_df = stream_table(spark, str(folder), source_table, micro_batch_bytes=1)
        start_query(
            stream_df, location, order_loads(spark, data_dir)
        ).awaitTermination()

    ingest_parts(0, 1)
    # Simulate a crash between the table and checkpoint commits, so Spark replays micro-batch 1.
    (commits_dir,) = Path(location).glob("_streams/*/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    ingest_parts(2)
    return Snapshot(spark, location)


@pytest.fixture(scope="module")
def rough_runs(spark, odd_data, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            name: pool.submit(
                run_roughly, spark, name, odd_data, tmp_path_factory.mktemp(name)
            )
            for name in STREAMS
        }


def test_failed_micro_batch_is_applied_exactly_once_after_restart(
    spark, odd_data, location
):
    def run_stream(name, should_fail):
        def write_batch(draft, batch_df, _stream_id):
            draft.append("seen", batch_df)
            if should_fail:
                raise OSError("cluster lost")

        stream_df = stream_table(spark, odd_data, "order_loads")
        start_stream(stream_df, location, name, write_batch).awaitTermination()
        return Snapshot(spark, location).read("seen").count()

    with pytest.raises(StreamingQueryException, match="cluster lost"):
        run_stream("first", should_fail=True)
    assert "seen" not in Snapshot(spark, location)

    source_count = order_loads(spark, odd_data).count()
    assert (
        run_stream("first", should_fail=False)
        == run_stream("first", should_fail=False)
        == source_count
    )
    # A second stream's micro-batch IDs also start at 0 and must not be treated as replays.
    assert run_stream("second", should_fail=False) == 2 * source_count


def test_folder_stream_loads_each_file_once_and_upserts_in_arrival_order(
    spark, tmp_path, location
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def write_file(name, content, mtime):
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (mtime, mtime))

    def ingest_new_files():
        loads.start_folder_stream(spark, str(landing_dir), location).awaitTermination()
        return collect_sorted_rows(
            read_orders(Snapshot(spark, location)), "order_id", "quantity"
        )

    write_file(
        "z.csv",
        make_csv_bytes(make_csv_line("A", quantity="1"), make_csv_line("B")),
        mtime=1_700_000_000,
    )
    write_file(
        "a.csv", make_csv_bytes(make_csv_line("A", quantity="2")), mtime=1_700_000_060
    )
    write_file("no header.csv", make_csv_line("C").encode(), mtime=1_700_000_060)
    assert ingest_new_files() == [("A", 2), ("B", 3)]

    write_file(
        "from the archive.csv",
        make_csv_bytes(make_csv_line("A", quantity="7")),
        mtime=1_600_000_000,
    )
    assert ingest_new_files() == [("A", 7), ("B", 3)]

    write_file("empty.csv", b"", mtime=1_700_000_000)
    assert ingest_new_files() == [("A", 7), ("B", 3)]
    for name in ("_b.csv", ".b.csv", "at 10:00.csv"):
        write_file(name, make_csv_bytes(make_csv_line(name)), mtime=1_700_000_000)
    assert len(ingest_new_files()) == len(ingest_new_files()) == 5

    snapshot = Snapshot(spark, location)
    assert (
        collect_sorted_rows(read_load_log(snapshot), "status")
        == [("missing_columns",)] * 2 + [("ok",)] * 6
    )
    assert snapshot.commit_no == 4


@pytest.mark.parametrize("merging", ["none", "automatic", "compact"])
def test_stale_update_is_still_ignored_after_batch_correction(
    spark, location, monkeypatch, merging
):
    def run_micro_batch(*rows):
        with Draft(spark, location) as draft:
            write_orders(draft, create_updates_df(spark, *rows), stream_id="stream")

    if merging == "automatic":
        monkeypatch.setattr(keyed_table, "MERGE_LEAST_BYTES", 0)
    run_micro_batch(update(5, "A", quantity=5))
    corrected_snapshot = upsert_orders(
        create_updates_df(spark, update(1, "A", quantity=9)), location
    )
    assert ("fact_orders_changes" in corrected_snapshot) == (merging != "automatic")
    if merging == "compact":
        compact_tables(spark, location)
    run_micro_batch(update(3, "A", quantity=3), update(3, "B"))
    stored_df = read_orders(Snapshot(spark, location))
    assert collect_sorted_rows(stored_df, "order_id", "quantity") == [
        ("A", 9),
        ("B", 3),
    ]
