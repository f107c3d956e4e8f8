"""Tests for finding the store-product pairs to reorder without sorting all orders."""

import random

import pytest

from orderloom.operators import inventory, joins
from tests.support import day, order, create_orders_df, collect_sorted_rows


@pytest.mark.parametrize("few_keys", [0, 1000], ids=["filtered", "broadcast"])
def test_find_queued_pairs_matches_filtering_all_inventory_positions(
    spark, monkeypatch, few_keys
):
    monkeypatch.setattr(joins, "FEW_KEYS", few_keys)
    rng = random.Random(5)
    choices = {
        "store_id": ["north", "south", None],
        "product_id": [*"abcdefghijklmnopqrst", None],
        "order_date": [day(1), day(2), None],
        "category": ["Kitchen", "Garden", None],
        "inventory_on_hand": [1, 5, 6, None],
        "quantity": [1, 4, None],
    }
    rows = [
        order(
            str(i % 90),
            **{name: rng.choice(values) for name, values in choices.items()}
        )
        for i in range(180)
    ]
    orders_df = create_orders_df(spark, *rows, *rows[:10])
    expected = collect_sorted_rows(
        inventory.filter_queued_pairs(inventory.inventory_position(orders_df))
    )
    assert len(expected) > 10
    assert collect_sorted_rows(inventory.find_queued_pairs(orders_df)) == expected
