"""Test order history, load groups and spelling variants against brute-force references."""

import collections
import random
import re
import unicodedata

import pytest

from orderloom.operators import order_history
from orderloom.operators.load_groups import overlapping_load_groups
from orderloom.plans.quality import key_spelling_variants
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import fact_orders, order_updates
from tests.support import sort_rows, collect_sorted_rows, update, create_updates_df


def replay_loads(orders_df, updates_df):
    """Upsert the loads in order and return a snapshot of the order table after each one."""
    current_orders = {row.order_id: row for row in orders_df.collect()}
    snapshots = {}
    for row in sorted(updates_df.collect(), key=lambda row: row.load_id):
        current_orders[row.order_id] = row
        snapshots[row.load_id] = list(current_orders.values())
    return snapshots


def test_history_matches_sequential_load_replay(spark, odd_data):
    orders_df = fact_orders(spark, odd_data)
    updates_df = order_updates(spark, odd_data)
    snapshots = replay_loads(orders_df, updates_df)

    history_df = order_history.kpi_history(orders_df, updates_df)
    assert collect_sorted_rows(
        history_df, "load_id", "order_count", "gross_revenue"
    ) == [
        (load_id, len(rows), sum(row.quantity * row.unit_price for row in rows))
        for load_id, rows in snapshots.items()
    ]

    versions_df = materialize(order_history.order_versions(orders_df, updates_df))
    for load_id in list(snapshots)[::9]:
        expected = sort_rows(
            [row[name] for name in ORDER_COLUMNS] for row in snapshots[load_id]
        )
        assert (
            collect_sorted_rows(
                order_history.orders_as_of(versions_df, load_id), *ORDER_COLUMNS
            )
            == expected
        )


def merge_overlapping_loads(edges):
    """Return the connected components of loads linked by shared order IDs."""
    groups = []
    for order_id in {order_id for _, order_id in edges}:
        load_ids = {
            load_id for load_id, other_order_id in edges if other_order_id == order_id
        }
        overlapping = [group for group in groups if group & load_ids]
        groups = [group for group in groups if group not in overlapping] + [
            load_ids.union(*overlapping)
        ]
    return groups


def test_load_groups_handle_chains_hot_keys_and_random_overlaps(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        (load_id, f"link{n + offset}")
        for n, load_id in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(load_id, "PENDING") for load_id in range(200, 400)] * 2
    edges += [
        (load_id, f"R{rng.randrange(500)}")
        for load_id in range(400, 600)
        for _ in range(2)
    ]

    groups_df = overlapping_load_groups(
        create_updates_df(spark, *(update(*edge) for edge in edges))
    )

    assert collect_sorted_rows(groups_df) == sorted(
        (load_id, min(group), len(group), replay_no)
        for group in merge_overlapping_loads(edges)
        for replay_no, load_id in enumerate(sorted(group), start=1)
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_spelling_variants(request, spark, data):
    data_dir = request.getfixturevalue(data)
    variant_counts = collections.defaultdict(collections.Counter)
    for row in fact_orders(spark, data_dir).collect():
        for column in ("store_id", "product_id", "category"):
            normalized = re.sub(
                " +", " ", unicodedata.normalize("NFKC", row[column]).lower()
            )
            variant_counts[column, normalized][row[column]] += 1

    expected = [
        (
            column,
            spelling,
            min(counts, key=lambda text: (-counts[text], text)),
            order_count,
        )
        for (column, _), counts in variant_counts.items()
        for spelling, order_count in counts.items()
        if len(counts) > 1
    ]
    assert expected and collect_sorted_rows(
        key_spelling_variants(spark, data_dir)
    ) == sorted(expected)
