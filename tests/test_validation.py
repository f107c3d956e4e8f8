"""Tests for the data quality rules. The invalid rows are synthetic."""

import pytest

from orderloom.jobs.merge import ACCEPTED, QUARANTINE, split_rows
from orderloom.operators.validation import check_rows
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.tables import flag_extra_cells, order_loads, order_rows
from tests.support import cells, collect_sorted_rows, table

ALL_FIELDS_MISSING_REASONS = (
    "malformed_row,missing_order_id,missing_store_id,missing_product_id,missing_category,"
    "invalid_order_date,invalid_quantity,invalid_inventory_on_hand,invalid_reorder_level,"
    "invalid_fulfillment_days,invalid_unit_price,invalid_unit_cost"
)

# Each case is one load, given as (row, expected reject reasons) pairs.
CASES = {
    "a valid row": [(cells("A"), "")],
    "zeros, a future date and a cost above the price pass": [
        (cells("A", quantity="0", unit_price="0", order_date="2099-12-31"), "")
    ],
    "codes come in rule order": [
        (
            cells(" ", unit_price="-0.001", fulfillment_days="soon", quantity="-2"),
            "missing_order_id,negative_quantity,invalid_fulfillment_days,negative_unit_price",
        )
    ],
    "absent and surplus cells": [({"extra_cells": ["x"]}, ALL_FIELDS_MISSING_REASONS)],
    "one trailing comma": [(cells("A") | {"extra_cells": [""]}, "malformed_row")],
    "a foreign date": [(cells("A", order_date="10/04/2025"), "invalid_order_date")],
    "numbers too large to store": [
        (
            cells("A", quantity="2147483648", unit_cost="1e10"),
            "invalid_quantity,invalid_unit_cost",
        )
    ],
    "every copy of an id is rejected, valid or not": [
        (cells("A"), "duplicate_order_id"),
        (
            cells("\tA ", reorder_level="-1"),
            "negative_reorder_level,duplicate_order_id",
        ),
        (cells("a"), ""),
    ],
    "blank ids are not duplicates": [(cells(""), "missing_order_id")] * 2,
}


@pytest.fixture(scope="module")
def reasons(spark):
    rows = [
        row | {"load_id": load_id, "line_no": line_no}
        for load_id, case in enumerate(CASES.values())
        for line_no, (row, _) in enumerate(case)
    ]
    validated_df = check_rows(flag_extra_cells(table(spark, "order_rows", rows)))
    return collect_sorted_rows(validated_df, "load_id", "line_no", "reasons")


@pytest.mark.parametrize(
    "load_id, case", list(enumerate(CASES.values())), ids=list(CASES)
)
def test_rules_produce_expected_reject_reasons(reasons, load_id, case):
    assert [actual for row_load_id, _, actual in reasons if row_load_id == load_id] == [
        expected for _, expected in case
    ]


def test_every_row_is_either_accepted_or_quarantined(spark, odd_data, location):
    raw_df = order_rows(spark, odd_data)
    snapshot = split_rows(raw_df, order_loads(spark, odd_data), location)
    accepted = snapshot.read(ACCEPTED).collect()
    quarantined = snapshot.read(QUARANTINE).collect()

    assert accepted and quarantined
    assert len(accepted) + len(quarantined) == raw_df.count()
    assert all(
        row[name] not in (None, "") for row in accepted for name in ORDER_COLUMNS
    )
    assert all(row.reasons and row.order_id is not None for row in quarantined)
    assert {"batch_id", "order_id", "reasons"} <= set(quarantined[0].asDict())
