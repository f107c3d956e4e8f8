"""Tests for incremental file ingestion. Malformed files are synthetic."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.jobs import derived
from orderloom.jobs.ingest import RejectedFile, ingest, ingest_file, load_files
from orderloom.jobs.merge import compact_tables, upsert_orders
from orderloom.plans.loading import fact_upsert
from orderloom.plans.reporting import headline_metrics
from orderloom.plans.stock import units_sold
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.warehouse import read_load_log, read_orders, read_rejects
from tests.support import (
    create_arrow_table,
    make_csv_bytes,
    day,
    create_files_df,
    make_csv_line,
    collect_sorted_rows,
    update,
    create_updates_df,
)

INITIAL_CSV = make_csv_bytes(
    make_csv_line("A"), make_csv_line("B"), make_csv_line("X", unit_price="free")
)
CORRECTED_CSV = make_csv_bytes(
    make_csv_line("B", quantity="5"), make_csv_line("C"), make_csv_line("X")
)
REJECTED_CORRECTION_CSV = make_csv_bytes(
    make_csv_line("A", quantity="-4"), "", "D,2025-01-01"
)


def read_order_quantities(snapshot):
    return dict(collect_sorted_rows(read_orders(snapshot), "order_id", "quantity"))


def test_consecutive_loads_upsert_orders_and_retain_rejects(spark, location):
    def load_csv(content):
        return load_files(create_files_df(spark, content), location).tables

    assert read_order_quantities(load_csv(INITIAL_CSV)) == {"A": 3, "B": 3}

    # A correction overwrites only its own order. The original reject is retained for auditing.
    snapshot = load_csv(CORRECTED_CSV)
    assert read_order_quantities(snapshot) == {"A": 3, "B": 5, "C": 3, "X": 3}
    assert collect_sorted_rows(read_rejects(snapshot), "order_id", "reasons") == [
        ("X", "invalid_unit_price")
    ]

    assert read_order_quantities(load_csv(REJECTED_CORRECTION_CSV)) == {
        "A": 3,
        "B": 5,
        "C": 3,
        "X": 3,
    }

    # Reloading the initial file reverts the correction without duplicating orders or rejects.
    load_csv(INITIAL_CSV)
    for snapshot in (Snapshot(spark, location), compact_tables(spark, location)):
        assert collect_sorted_rows(read_orders(snapshot), "order_id", "quantity") == [
            (order_id, 3) for order_id in "ABCX"
        ]
        assert collect_sorted_rows(read_rejects(snapshot), "order_id") == [
            ("A",),
            ("D",),
            ("X",),
        ]
        assert collect_sorted_rows(
            read_load_log(snapshot), "commit_no", "accepted", "rejected"
        ) == [
            (1, 2, 1),
            (2, 3, 0),
            (3, 0, 2),
            (4, 2, 1),
        ]


def test_folder_ingest_summarises_each_file_in_order(spark, tmp_path, location):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    contents = [
        make_csv_bytes(),
        INITIAL_CSV,
        b"",
        CORRECTED_CSV,
        b"\xff",
        REJECTED_CORRECTION_CSV,
        INITIAL_CSV,
    ]
    for i, content in enumerate(contents):
        (input_dir / f"{i}.csv").write_bytes(content)

    summary_df = ingest(spark, str(input_dir), location).summary()

    columns = (
        "file_id",
        "status",
        "accepted",
        "rejected",
        "gross_revenue",
        "gross_margin",
    )
    assert collect_sorted_rows(summary_df, *columns) == [
        (1, "ok", 0, 0, 0, 0),
        (2, "ok", 2, 1, 60, 24),
        (3, "missing_columns", None, None, None, None),
        (4, "ok", 3, 0, 140, 56),
        (5, "bad_encoding", None, None, None, None),
        (6, "ok", 0, 2, 140, 56),
        (7, "ok", 2, 1, 120, 48),
    ]
    assert collect_sorted_rows(spark.table("operations_kpis")) == [(4, 120, 48, 0, 2.0)]
    assert collect_sorted_rows(spark.table("store_performance")) == [
        (1, "north", 4, 12, 120, 48, 2.0)
    ]
    assert collect_sorted_rows(spark.table("reorder_queue")) == []
    assert spark.table("quality_rejects").count() == 3


def test_ingest_file_returns_summary(spark, tmp_path, location):
    (tmp_path / "day.csv").write_bytes(INITIAL_CSV)
    summary = ingest_file(spark, str(tmp_path / "day.csv"), location)
    assert (summary.accepted, summary.rejected, summary.gross_revenue) == (
        2,
        1,
        Decimal("60.00"),
    )


@pytest.mark.parametrize(
    "content, message",
    [
        (
            INITIAL_CSV.replace(b"unit_", b"list_"),
            "^Missing columns: unit_cost, unit_price$",
        ),
        (b"\xff", "UTF-8"),
    ],
)
def test_ingest_file_raises_on_rejected_file_and_writes_nothing(
    spark, tmp_path, location, content, message
):
    (tmp_path / "day.csv").write_bytes(content)
    with pytest.raises(RejectedFile, match=message):
        ingest_file(spark, str(tmp_path / "day.csv"), location)
    assert not Path(location).exists()


def test_failure_after_either_table_write_commits_nothing(spark, location):
    load_files(create_files_df(spark, INITIAL_CSV), location)
    for failing_table in ("quality_rejects", "fact_orders"):

        def inject_failure(table):
            if table == failing_table:
                raise OSError("cluster lost")

        with pytest.raises(OSError):
            load_files(
                create_files_df(spark, CORRECTED_CSV, REJECTED_CORRECTION_CSV),
                location,
                on_written=inject_failure,
            )
        snapshot = Snapshot(spark, location)
        assert read_order_quantities(snapshot) == {"A": 3, "B": 3}
        assert read_rejects(snapshot).count() == read_load_log(snapshot).count() == 1


def test_query_reads_consistent_snapshot_during_concurrent_commit(
    spark, location, monkeypatch
):
    load_files(create_files_df(spark, INITIAL_CSV), location)
    original_read = KeyedTable.read

    def read_with_concurrent_commit(table, snapshot):
        monkeypatch.undo()
        load_files(
            create_files_df(spark, CORRECTED_CSV, REJECTED_CORRECTION_CSV), location
        )
        return original_read(table, snapshot)

    monkeypatch.setattr(KeyedTable, "read", read_with_concurrent_commit)
    for expected in [(2, 1), (4, 3)]:
        metrics_df = headline_metrics(spark, location)
        assert collect_sorted_rows(metrics_df, "orders", "rejected_records") == [
            expected
        ]


def test_store_summary_applies_corrections_and_refreshes_when_stale(spark, location):
    def upsert_and_read_summary(*updates, derived_tables=(derived.STORE_SUMMARY,)):
        snapshot = upsert_orders(
            create_updates_df(spark, *updates), location, derived_tables
        )
        return collect_sorted_rows(
            derived.STORE_SUMMARY.read(snapshot), "store_id", "orders", "revenue"
        )

    assert upsert_and_read_summary(update(9, "A"), update(9, "B", store_id="east")) == [
        ("east", 1, 30),
        ("north", 1, 30),
    ]
    # A later run wins even with lower load IDs, empty stores are dropped, and reruns are idempotent.
    for _ in range(2):
        assert upsert_and_read_summary(update(1, "B", quantity=1)) == [("north", 2, 40)]
    assert derived.STORE_SUMMARY.is_current(compact_tables(spark, location))

    upsert_orders(create_updates_df(spark, update(2, "C")), location)
    assert not derived.STORE_SUMMARY.is_current(Snapshot(spark, location))
    assert upsert_and_read_summary(update(3, "D")) == [("north", 4, 100)]


def test_reorder_queue_handles_late_orders_and_retracted_stock_readings(
    spark, location
):
    def upsert_and_read_queue(order_id, day_number, stock, **overrides):
        row = update(
            1,
            order_id,
            order_date=day(day_number),
            inventory_on_hand=stock,
            **overrides,
        )
        snapshot = upsert_orders(
            create_updates_df(spark, row), location, [derived.REORDER_QUEUE]
        )
        queue_df = derived.REORDER_QUEUE.read(snapshot)
        return collect_sorted_rows(
            queue_df, "store_id", "inventory_on_hand", "recent_units"
        )

    assert upsert_and_read_queue("A", 20, stock=1) == [("north", 1, 3)]
    # A late order adds its units, but its stock reading is ignored until the newer order is backdated.
    assert upsert_and_read_queue("B", 10, stock=2) == [("north", 1, 6)]
    assert upsert_and_read_queue("A", 5, stock=50) == [("north", 2, 6)]
    # When its latest order moves to another store, the store-product pair falls back to a
    # reading above the reorder level and leaves the queue.
    assert upsert_and_read_queue("B", 10, stock=2, store_id="east") == [("east", 2, 3)]


def test_named_query_reads_table_location_without_modifying_it(spark, location):
    for quantity in (1, 2, 3):
        updates_df = create_updates_df(
            spark, update(1, "A", quantity=quantity), update(1, "B")
        )
        upsert_orders(updates_df, location)
    pending_updates = create_arrow_table("order_updates", [update(1, "A", quantity=9)])
    pq.write_table(pending_updates, f"{location}/order_updates.parquet")

    assert collect_sorted_rows(
        fact_upsert(spark, location), "order_id", "quantity"
    ) == [("A", 9), ("B", 3)]
    assert collect_sorted_rows(units_sold(spark, location)) == [("north", "kettle", 6)]
