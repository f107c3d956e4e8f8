"""Tests for batch rollback and star schema refresh, with hand-computed expected results."""

import pytest

from orderloom.jobs import star, withdrawal
from orderloom.jobs.merge import upsert_orders
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.warehouse import read_orders
from tests.support import (
    day,
    order,
    create_orders_df,
    collect_sorted_rows,
    update,
    create_updates_df,
)


def test_rollback_restores_or_removes_orders_and_keeps_later_corrections(
    spark, location, monkeypatch
):
    original_df = create_orders_df(spark, order("A"), order("B"))
    bad_updates = [update(2, order_id, quantity=100) for order_id in "ABCDE"]
    resent_update = update(4, "B", quantity=100, batch_id="batch2")
    updates_df = create_updates_df(
        spark, update(1, "B", quantity=1), *bad_updates, update(3, "D"), resent_update
    )
    upsert_orders(updates_df, location)
    upsert_orders(create_updates_df(spark, update(9, "E", quantity=7)), location)

    def roll_back():
        return collect_sorted_rows(
            withdrawal.roll_back_batches(
                ["batch2", "x"], original_df, updates_df, location
            )
        )

    def read_quantities():
        return dict(
            collect_sorted_rows(
                read_orders(Snapshot(spark, location)), "order_id", "quantity"
            )
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(withdrawal, "_changes", None)
        roll_back()
    assert read_quantities() == {"A": 100, "B": 100, "C": 100, "D": 3, "E": 7}

    assert roll_back() == [
        ("A", "batch2", "restored", "stored", -970),
        ("B", "batch2", "restored", "batch1", -990),
        ("C", "batch2", "removed", None, -1000),
    ]
    assert roll_back() == []
    assert read_quantities() == {"A": 3, "B": 1, "D": 3, "E": 7}


def test_surrogate_keys_are_stable_across_refreshes_even_when_unreferenced(
    spark, location
):
    def collect_store_totals(model):
        totals_df = star.compute_member_totals(model).filter("dimension = 'store_id'")
        return collect_sorted_rows(
            totals_df, "member", "member_key", "orders", "revenue"
        )

    initial_model = star.load_star_schema(
        create_orders_df(spark, order("A"), order("B", store_id="west")), location
    )
    assert collect_store_totals(initial_model) == [
        ("north", 1, 1, 30),
        ("west", 2, 1, 30),
    ]

    correction = update(2, "A", store_id="east", quantity=1, order_date=day(2))
    for _ in range(2):
        model = star.refresh_star_schema(
            create_updates_df(spark, update(1, "A", store_id="x"), correction), location
        )
        assert collect_store_totals(model) == [
            ("east", 3, 1, 10),
            ("north", 1, 0, 0),
            ("west", 2, 1, 30),
        ]
    date_dim_df = star.read_dimension(model, "order_date")
    assert collect_sorted_rows(date_dim_df) == [("2025-01-02", 2), ("2025-04-10", 1)]
    (sales_path,) = star.compact_star_schema(spark, location).paths("sales")
    assert collect_sorted_rows(
        spark.read.parquet(sales_path), "order_id", "store_key"
    ) == [("A", 3), ("B", 2)]
