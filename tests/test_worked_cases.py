"""Tests for the named queries on small inputs, with hand-computed expected results."""

import datetime
from decimal import Decimal

import pytest

from orderloom.plans import audit, quality, sales, stock
from tests.support import (
    NOON,
    cells,
    day,
    order,
    collect_sorted_rows,
    update,
    write_tables,
)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, *args, **tables):
        return query(spark, write_tables(tmp_path, **tables), *args)

    return run_query


def deliveries(*loads):
    """Build the raw order rows and their load log. Load n arrives n * n hours after noon."""
    log_defaults = {"sender": "hub", "file_name": "day.csv"}
    return {
        "order_loads": [
            log_defaults
            | {"load_id": n, "batch_id": f"b{n}", "received_at": NOON + hours(n * n)}
            for n in range(1, len(loads) + 1)
        ],
        "order_rows": [
            row | {"load_id": load_id, "line_no": line_no}
            for load_id, rows in enumerate(loads, start=1)
            for line_no, row in enumerate(rows, start=1)
        ],
    }


def hours(count):
    return datetime.timedelta(hours=count)


def readings(*stock_levels):
    """Build orders for one store-product pair with a reorder level of 5, on days 10, 20, 30, etc."""
    return [
        order(f"A{n}", order_date=day(10 * n), inventory_on_hand=on_hand)
        for n, on_hand in enumerate(stock_levels, start=1)
    ]


def test_load_reconciliation(ask):
    tables = deliveries(
        [cells("A"), cells("B"), cells("C", quantity="many")],
        [cells("A", quantity="5"), cells("B", quantity="+3"), cells("D"), cells("D")],
        [],
    )
    assert collect_sorted_rows(
        ask(audit.load_reconciliation, fact_orders=[order("A")], **tables)
    ) == [
        (1, "b1", 3, 1, 1, 0, 1, 30),
        (2, "b2", 4, 2, 0, 1, 1, 20),
        (3, "b3", 0, 0, 0, 0, 0, 0),
    ]


def test_revenue_restatement(ask):
    updates = [
        update(1, "A", quantity=9),
        update(2, "A", quantity=4),
        update(2, "C", quantity=1),
    ]
    updates.append(update(1, "B", order_date=day(1)))
    orders = [order("A"), order("B")]
    assert collect_sorted_rows(
        ask(audit.revenue_restatement, fact_orders=orders, order_updates=updates)
    ) == [
        ("north", day(1), 0, 0, 30, 30),
        ("north", day(91), 60, 10, -20, 50),
    ]


def test_reverted_corrections(ask):
    updates = [
        update(1, "A", quantity=5),
        update(2, "A"),
        update(3, "A", quantity=5, batch_id="batch1"),
        update(4, "A", quantity=5),
        update(5, "A", quantity=6),
    ]
    result_df = ask(
        audit.reverted_corrections, fact_orders=[order("A")], order_updates=updates
    )
    assert collect_sorted_rows(result_df) == [
        (2, "A", "batch2", "batch1", False, -20),
        (3, "A", "batch1", "batch2", True, 20),
    ]


def test_orders_as_of_load(ask):
    updates = [update(2, "A", quantity=5), update(4, "A", quantity=5), update(6, "B")]
    tables = {"fact_orders": [order("A")], "order_updates": updates}

    def collect_orders_as_of(*args):
        result_df = ask(audit.orders_as_of_load, *args, **tables)
        return collect_sorted_rows(
            result_df, "order_id", "version_no", "batch_id", "quantity"
        )

    assert (
        collect_orders_as_of(1)
        == collect_orders_as_of(None, NOON.date())
        == [("A", 1, "stored", 3)]
    )
    assert collect_orders_as_of(5) == [("A", 2, "batch2", 5)]
    assert collect_orders_as_of(6) == [("A", 2, "batch2", 5), ("B", 1, "batch6", 3)]


def test_reject_time_to_fix(ask):
    tables = deliveries(
        [cells(" A ", quantity="-1"), cells("B"), cells("")],
        [cells("A"), cells("A"), cells("B", category="")],
        [cells("A")],
    )
    assert collect_sorted_rows(ask(quality.reject_time_to_fix, **tables)) == [
        (1, "A", 3, 8 * 3600),
        (2, "A", 3, 5 * 3600),
        (2, "B", None, None),
    ]


def test_rejects_preserve_raw_values(ask):
    invalid_row = cells(" A ", unit_price=" 1,50", store_id=None)
    assert collect_sorted_rows(
        ask(quality.rejects_as_sent, **deliveries([cells("B"), invalid_row]))
    ) == [
        (
            "hub",
            "day.csv",
            1,
            2,
            "missing_store_id,invalid_unit_price",
            *invalid_row.values(),
        )
    ]


def test_stock_transfer_plan(ask):
    stock_by_store = {
        "empty": 0,
        "low": 4,
        "just enough": 6,
        "full": 10,
        "also full": 9,
    }
    orders = [
        order(store, store_id=store, inventory_on_hand=n)
        for store, n in stock_by_store.items()
    ]
    assert collect_sorted_rows(ask(stock.stock_transfer_plan, fact_orders=orders)) == [
        ("kettle", "also full", "empty", 2),
        ("kettle", "also full", "low", 1),
        ("kettle", "full", "empty", 4),
    ]


def test_month_end_stock_value(ask):
    orders = [*readings(9, 8, 2), order("B", product_id="hose", unit_cost="0.50")]
    assert collect_sorted_rows(
        ask(stock.month_end_stock_value, fact_orders=orders)
    ) == [
        ("north", day(31), 1, 2, 12, 1),
        ("north", day(120), 2, 42, 32, 1),
    ]


def test_low_stock_periods(ask):
    earlier_same_day_order = order("A", order_date=day(40), inventory_on_hand=0)
    orders = [*readings(9, 5, 1, 6, 4), earlier_same_day_order]
    assert collect_sorted_rows(ask(stock.low_stock_spells, fact_orders=orders)) == [
        ("north", "kettle", day(20), day(40), 20, 2, 4),
        ("north", "kettle", day(50), None, None, 1, 1),
    ]


def test_restock_events(ask):
    earlier_same_day_order = order(
        "A", order_date=day(30), quantity=4, inventory_on_hand=99
    )
    orders = [*readings(9, 2, 20, 20, 21), earlier_same_day_order]
    assert collect_sorted_rows(ask(stock.restock_events, fact_orders=orders)) == [
        ("north", "kettle", day(30), day(20), 2, 20, 25, True),
        ("north", "kettle", day(50), day(40), 20, 21, 4, False),
    ]


def test_future_dated_stock_readings(ask):
    future_dated = {"order_date": day(3700)}
    orders = [
        *readings(9, 2),
        order("X", **future_dated),
        order("Y", product_id="hose", **future_dated),
    ]
    assert collect_sorted_rows(
        ask(stock.masked_stock_readings, day(365), fact_orders=orders)
    ) == [
        ("north", "hose", "Y", day(3700), -35, None, None, None),
        ("north", "kettle", "X", day(3700), -35, day(20), 3, True),
    ]


def test_margin_bridge(ask):
    next_year_order = order(
        "B", order_date=day(400), quantity=6, unit_price="11.00", unit_cost="6.50"
    )
    orders = [order("A"), next_year_order, order("C", order_date=day(1200))]
    bridge_df = ask(sales.margin_bridge, fact_orders=orders)
    assert collect_sorted_rows(bridge_df) == [("kettle", 2026, 15, 6, -3, 12)]


def test_revenue_margin_cube(ask):
    orders = [order("A"), order("B", store_id="ALL", quantity=1)]
    store_metrics = {(0, "north"): (1, 1, 3, 30, 12), (0, "ALL"): (1, 1, 1, 10, 4)}
    store_metrics[4, "ALL"] = (2, 1, 4, 40, 16)
    category_months = [
        ("Kitchen", "2025-04"),
        ("Kitchen", "ALL"),
        ("ALL", "2025-04"),
        ("ALL", "ALL"),
    ]
    assert collect_sorted_rows(
        ask(sales.revenue_margin_cube, fact_orders=orders)
    ) == sorted(
        (level + level_offset, store, *category_month, *metrics)
        for (level, store), metrics in store_metrics.items()
        for level_offset, category_month in enumerate(category_months)
    )


def test_price_outliers(ask):
    prices = ["1.99", "2.00", "10.00", "12.00", "50.00", "50.01"]
    orders = [order(price, unit_price=price) for price in prices]
    assert collect_sorted_rows(ask(quality.price_outliers, fact_orders=orders)) == [
        (price, "kettle", Decimal(price), 10) for price in ("1.99", "50.01")
    ]


def test_duplicate_orders(ask):
    orders = [
        order("R9"),
        order("R10", batch_id="other"),
        order("R2"),
        order("R1", quantity=4),
    ]
    assert collect_sorted_rows(ask(quality.double_entries, fact_orders=orders)) == [
        ("R2", "R10", 3, 30),
        ("R9", "R10", 3, 30),
    ]
