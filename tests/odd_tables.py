"""Small synthetic test tables with many ties, duplicates and boundary values."""

import datetime
import hashlib
import random

from orderloom.schemas import INTEGER_COLUMNS, MONEY_COLUMNS, ORDER_COLUMNS
from tests.support import HEADER, order, write_tables

MAX_INTEGER = 2**31 - 1
MAX_PRICE = "9999999999.99"

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_IDS = [
    *(f"R{number}" for number in range(420)),
    "r1",
    "R 1",
    "007",
    "\uff321",
    "\U0001f381",
]
_STORES = [
    "north",
    "North",
    "south",
    "ALL",
    "a,b",
    "<b>&'\"",
    "\uff4eorth",
    "\U0001f3ea",
]
_PRODUCTS = ["kettle", "KETTLE", "pan", "lid\nlarge", "back\\", "7", "x" * 1200]
_CATEGORIES = [
    *("Garden", "garden", "Pet Care", "Pet  Care", "ALL", "NULL"),
    *("Caf\xe9", "Cafe\N{COMBINING ACUTE ACCENT}"),
]
_DATES = [
    *(datetime.date(2024, month, 28) for month in (1, 2, 12)),
    *(datetime.date(2025, 12, day) for day in (1, 2, 28, 29)),
    *(datetime.date(2025, month, 30) for month in (1, 9, 11)),
    datetime.date(2024, 1, 1),
    datetime.date(2024, 2, 29),
    datetime.date(2025, 10, 1),
]
_BOUNDARY_DATES = [datetime.date.min, datetime.date(1582, 10, 10), datetime.date.max]

# Deliberately unusual and malformed raw values for each column type.
EDGE_CASE_DATES = [
    *(
        "20260228",
        "2026-W09-7",
        "2026W097",
        "2026-W53",
        "2020W53",
        "0001-W01-1",
        "9999-W52-5",
    ),
    *("2025-W53-1", "9999-W52-6", "2026-W00-1", "2026-W09-8", "2026-W097", "2026W09-7"),
    *(
        "2026-02-29",
        "0000-01-01",
        "2026-2-1",
        "2026",
        "2026-0228",
        "28/02/2026",
        "2026-02-28T00",
    ),
    *(
        "1582-10-10",
        "\uff12\uff10\uff12\uff16-01-01",
        "+2026-01-01",
        "20261301",
        "2026-w09-7",
    ),
]
EDGE_CASE_INTEGERS = [
    *(
        "+5",
        "007",
        "-0",
        "1_0",
        "-0_0",
        "\u0663",
        "\uff11_\uff12",
        "\U0001d7d7",
        "0" * 60 + "4",
    ),
    *("2147483647", "2147483648", "-1", "-0_1", "-" + "9" * 60, "9" * 60, "-\u0665"),
    *(
        "1.0",
        "1e2",
        "_1",
        "1_",
        "1__0",
        "+",
        "- 3",
        "0x1F",
        "\xb2",
        "-inf",
        "1 2",
        "\u22121",
    ),
]
EDGE_CASE_AMOUNTS = [
    *(
        ".5",
        "5.",
        "1e2",
        "12E-1",
        "1.005",
        "1.00499",
        "0.005",
        "0.0049",
        "-0.0",
        "-0e9",
        "0e50",
    ),
    *(
        "_1__0_._5_",
        "1e1_0",
        "1e-400",
        "\u0661.\u0665",
        "1e\u0662",
        "0." + "0" * 70 + "1e72",
    ),
    *(
        "9999999999.994",
        "9999999999.995",
        "1e10",
        "1e400",
        "-0.001",
        "-1e-400",
        "-1e400",
        "-.1",
    ),
    *("NaN", "-nan", "sNaN", "Infinity", "-Infinity", "-iNf", "-in_f", "-infinit"),
    *(".", "e5", "1e", "1.2.3", "1,5", "$5", "5d", "5f", "--1", "_", "_ 5", "1e1.5"),
]
PADDINGS = [" ", "\t", "\xa0", "\x1c", "\x85", "\N{EM SPACE}", "\u3000", "\r\n"]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    files = _generate_files(rng)
    loads = [
        {
            "load_id": load_id,
            "batch_id": rng.choice(
                ["0123", "123", "1e3", *(f"b{n}" for n in range(25))]
            ),
            "sender": rng.choice([None, "", "hub", "hub", "hub", "Hub"]),
            "file_name": "day.csv",
            "received_at": _generate_received_at(rng),
        }
        for load_id in range(-4, 36)
    ]
    batch_ids = ["0123", "123", "b1", "b2", "gone"]
    batch_ids += [hashlib.sha256(file["file_bytes"]).hexdigest()[:16] for file in files]
    reasons = [
        "missing_category",
        "b,a",
        "a,a",
        "a,,b,",
        "",
        ",",
        " a",
        "A",
        "negative_quantity",
    ]
    return write_tables(
        data_dir,
        fact_orders=[_generate_order(rng, order_id) for order_id in _IDS[60:]],
        quality_rejects=[
            {
                "batch_id": rng.choice(rng.choice([batch_ids[:2], batch_ids])),
                "order_id": rng.choice(["", "PENDING", *_IDS[50:70]]),
                "reasons": rng.choice(reasons),
            }
            for _ in range(300)
        ],
        order_files=files,
        order_loads=loads,
        # The first load IDs are missing from order_loads, and its last loads have no rows.
        order_rows=[
            {
                "load_id": load_id,
                "line_no": line_no,
                **_generate_cells(rng),
                "extra_cells": rng.choice([None] * 30 + [[""], ["x", "y"], []]),
            }
            for load_id in range(-6, 32)
            for line_no in range(1, rng.randint(2, 60))
        ],
        order_updates=_generate_updates(rng),
    )


def _generate_order(rng, order_id):
    if rng.random() < 0.15:
        return order(order_id, quantity=rng.randint(2, 3))

    def sample_integer(*typical_values):
        return MAX_INTEGER if rng.random() < 0.02 else rng.choice(typical_values)

    def sample_price():
        return rng.choice(
            ["0", "0.01", "1.00", "1.00", "5.00", "5.01", "33.33", MAX_PRICE]
        )

    return order(
        order_id,
        batch_id=rng.choice(["0123", "123", "b1", "stored"]),
        order_date=rng.choice(_BOUNDARY_DATES if rng.random() < 0.03 else _DATES),
        store_id=rng.choice(_STORES),
        product_id=rng.choice(_PRODUCTS),
        category=rng.choice(_CATEGORIES),
        quantity=sample_integer(0, 1, 1, 2, 7),
        unit_price=sample_price(),
        unit_cost=sample_price(),
        inventory_on_hand=sample_integer(0, 1, 2, 3, 4, 8),
        reorder_level=sample_integer(0, 2, 3),
        fulfillment_days=sample_integer(0, 1, 1, 2, 30),
    )


def _generate_incoming_order_id(rng):
    return "PENDING" if rng.random() < 0.04 else rng.choice([*_IDS[:120], *_IDS[-5:]])


def _generate_received_at(rng):
    # Start in New York's spring DST gap, with offsets on and around whole-week boundaries.
    offset = datetime.timedelta(
        weeks=rng.randint(0, 30),
        hours=rng.choice([0, 0, 0, 21.5]),
        microseconds=rng.choice([0, 0, 1, -1, 999_999]),
    )
    return datetime.datetime(2026, 3, 8, 2, 30) + offset


def _generate_cells(rng):
    rare_id = f"N{rng.randrange(150)}"
    typed_row = _generate_order(
        rng, rare_id if rng.random() < 0.2 else _generate_incoming_order_id(rng)
    )
    cells = {name: str(typed_row[name]) for name in ORDER_COLUMNS}
    edge_cases = {
        "order_date": EDGE_CASE_DATES,
        **dict.fromkeys(INTEGER_COLUMNS, EDGE_CASE_INTEGERS),
        **dict.fromkeys(MONEY_COLUMNS, EDGE_CASE_AMOUNTS),
    }
    for name in rng.sample(ORDER_COLUMNS, rng.choice([0, 0, 0, 1, 1, 3])):
        padded = rng.choice(PADDINGS) + cells[name] + rng.choice(PADDINGS)
        cells[name] = rng.choice(
            [None, "", " ", padded, padded, *edge_cases.get(name, ())]
        )
    return cells


def _generate_updates(rng):
    rows, previous_batches = [], []
    for load_id in [-(2**63), *range(-3, 25), 2**63 - 1]:
        if previous_batches and rng.random() < 0.25:
            batch = rng.choice(previous_batches)
        else:
            order_ids = sorted(
                {_generate_incoming_order_id(rng) for _ in range(rng.randint(1, 25))}
            )
            batch = [
                _generate_order(rng, order_id) | {"batch_id": f"b{load_id}"}
                for order_id in order_ids
            ]
            previous_batches.append(batch)
        load_metadata = {"load_id": load_id, "received_at": _generate_received_at(rng)}
        rows += [
            row | load_metadata
            for row in batch
            for _ in range(rng.choice([1, 1, 1, 3]))
        ]
    rng.shuffle(rows)
    return rows


def _generate_files(rng):
    def format_csv_cell(cell):
        needs_quotes = (
            any(character in cell for character in ',"\r\n') or rng.random() < 0.05
        )
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    def generate_csv_bytes():
        columns = rng.choice([ORDER_COLUMNS, rng.sample([*ORDER_COLUMNS, "note"], 12)])
        lines = [",".join(map(format_csv_cell, columns))]
        for _ in range(rng.randint(0, 25)):
            cells = _generate_cells(rng)
            record = [format_csv_cell(cells.get(name) or "") for name in columns]
            ragged_records = [record[:4], [*record, ""], [" "], []]
            lines.append(",".join(rng.choice([record] * 20 + ragged_records)))
        return "".join(
            line + rng.choice(["\n", "\r\n", "\r"]) for line in lines
        ).encode()

    valid = [generate_csv_bytes() for _ in range(24)]
    malformed = [
        b"",
        b"\n" + valid[0],
        b"\xef\xbb\xbf" + valid[1],
        valid[2] + b"Caf\xe9",
        valid[3][:-9],
    ]
    contents = [
        *valid,
        *valid[:4],
        *malformed,
        b"",
        HEADER.encode(),
        HEADER.upper().encode(),
    ]
    rng.shuffle(contents)
    return [
        {
            "file_id": 10 * position - 50,
            "sender": rng.choice([None, "hub"]),
            "file_name": "day.csv",
            "received_at": _generate_received_at(rng),
            "file_bytes": file_bytes,
        }
        for position, file_bytes in enumerate(contents)
    ]
