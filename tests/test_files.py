"""Tests for file fingerprints, header validation and CSV parsing. Malformed files are synthetic."""

import csv
import hashlib
import io
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.operators.files import (
    check_files,
    fingerprint_files,
    compare_header_layouts,
    read_records,
    scan_files,
)
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.csv_folder import (
    check_csv_files,
    read_csv_files,
    read_csv_records,
    scan_csv_files,
)
from orderloom.sources.tables import order_files
from tests import support
from tests.support import (
    HEADER,
    cells,
    make_csv_bytes,
    create_files_df,
    sort_rows,
    make_csv_line,
    collect_sorted_rows,
)

CSV_BODY_FRAGMENTS = [*',,""\n\r a\\\xe9\x00\x85', ",,,,,", '""', "\r\n"]


def parse_reference_records(file_id, text):
    records = filter(None, list(csv.reader(io.StringIO(text, newline="")))[1:])
    num_columns = len(ORDER_COLUMNS)
    return [
        (
            file_id,
            line_no,
            *(record + [None] * num_columns)[:num_columns],
            len(record) > num_columns,
        )
        for line_no, record in enumerate(records, start=1)
    ]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.randoms(use_true_random=True), st.sampled_from([1, 2, 1000]))
def test_read_records_matches_csv_module(spark, rng, records_per_block):
    bodies = [
        "".join(rng.choices(CSV_BODY_FRAGMENTS, k=rng.randint(0, 40)))
        for _ in range(400)
    ]
    texts = [HEADER + rng.choice(["\n", "\r", "\r\n"]) + body for body in bodies]
    records_df = read_records(
        create_files_df(spark, *(text.encode() for text in texts)), records_per_block
    )
    expected = [
        row
        for item in enumerate(texts, start=1)
        for row in parse_reference_records(*item)
    ]
    assert collect_sorted_rows(records_df) == sort_rows(expected)


def test_each_file_is_parsed_with_its_own_header(spark):
    reordered_columns = ["note", *reversed(ORDER_COLUMNS)]
    files_df = create_files_df(
        spark,
        make_csv_bytes(make_csv_line("A")),
        make_csv_bytes(
            ",".join(cells("A").get(name, "x") for name in reordered_columns),
            header=",".join(reordered_columns),
        ),
        make_csv_bytes(
            make_csv_line("A", quantity="9") + ",3", header=HEADER + ',"quantity"'
        ),
    )
    assert (
        collect_sorted_rows(read_records(files_df), *ORDER_COLUMNS)
        == [tuple(cells("A").values())] * 3
    )


def test_duplicate_column_is_null_when_record_omits_last_occurrence(spark):
    files_df = create_files_df(
        spark, make_csv_bytes(make_csv_line("A"), header=HEADER + ",quantity")
    )
    assert collect_sorted_rows(read_records(files_df), "quantity") == [(None,)]


def test_check_files_validates_header_and_encoding(spark):
    all_missing_message = "Missing columns: " + ", ".join(sorted(ORDER_COLUMNS))
    header = HEADER.encode()
    expected = {
        header: ("ok", None),
        b"\xef\xbb\xbfnote," + header: ("ok", None),
        b"": ("missing_columns", all_missing_message),
        b"\n" + header: ("missing_columns", all_missing_message),
        header.replace(b",", b";"): ("missing_columns", all_missing_message),
        b"\xef\xbb\xbf" + header: ("missing_columns", "Missing columns: order_id"),
        header.replace(b"store_id", b" store_id").replace(b"category", b"Category"): (
            "missing_columns",
            "Missing columns: category, store_id",
        ),
        b"Caf\xe9": ("bad_encoding", None),
        header + b"\n\xc3": ("bad_encoding", None),
        header + b"\n\xed\xa0\x80": ("bad_encoding", None),
        header + b"\n\xc0\x80": ("bad_encoding", None),
        header + b"\n\xf4\x90\x80\x80": ("bad_encoding", None),
    }
    results = (
        check_files(create_files_df(spark, *expected)).orderBy("file_id").collect()
    )
    assert [(row.status, row.message) for row in results] == list(expected.values())


def test_fingerprint_depends_only_on_file_content(spark):
    contents = [b"a\n", b"a\r\n", b"", b"a\n"]
    assert collect_sorted_rows(
        fingerprint_files(create_files_df(spark, *contents))
    ) == [
        (
            file_id,
            hashlib.sha256(content).hexdigest()[:16],
            len(content),
            first_file_id,
            first_file_id != file_id,
        )
        for file_id, content, first_file_id in zip([1, 2, 3, 4], contents, [1, 2, 3, 1])
    ]


def test_large_quoted_cell_is_not_truncated(spark):
    category = 'a"b,\n' * 100_000
    files_df = create_files_df(
        spark,
        make_csv_bytes(
            make_csv_line("A", category='"' + category.replace('"', '""') + '"')
        ),
    )
    assert collect_sorted_rows(
        read_records(files_df), "category", "fulfillment_days"
    ) == [(category, "2")]


def test_large_file_is_split_across_partitions(spark):
    files_df = create_files_df(
        spark, make_csv_bytes(*(make_csv_line(f"A{i}") for i in range(4000)))
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            read_records(files_df, 20).groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 1000


def test_header_layout_is_reported_for_every_file(spark):
    files_df = create_files_df(
        spark,
        make_csv_bytes(make_csv_line("A")),
        make_csv_bytes(make_csv_line("A")) + b"Caf\xe9",
        b"cat\xe9gorie,"
        + ",".join(reversed(ORDER_COLUMNS[:4] + ORDER_COLUMNS[5:])).encode(),
        b"",
    )
    assert collect_sorted_rows(compare_header_layouts(files_df).drop("sender")) == [
        (1, "ok", "", "", False),
        (2, "bad_encoding", "", "", False),
        (3, "bad_encoding", "category", "cat\ufffdgorie", True),
        (4, "missing_columns", ", ".join(sorted(ORDER_COLUMNS)), "", False),
    ]


def create_file_listing(spark, folder, contents):
    """Write the files and return a listing with sequential IDs. None entries are listed but not written."""
    for file_id, content in enumerate(contents, start=1):
        if content is not None:
            (folder / f"{file_id}.csv").write_bytes(content)
    file_name_col = F.format_string("%s/%d.csv", F.lit(f"file:{folder}"), "id")
    return (
        spark.range(1, len(contents) + 1)
        .select("id", file_name_col)
        .toDF("file_id", "file_name")
    )


@pytest.mark.parametrize("block_bytes", [1, 61, 2**20])
def test_disk_scan_matches_table_scan_for_any_block_size(spark, tmp_path, block_bytes):
    rng = random.Random(9)
    valid_csv = make_csv_bytes(*(make_csv_line(f"A{i}") for i in range(9)))
    bodies = ["".join(rng.choices(CSV_BODY_FRAGMENTS, k=300)) for _ in range(20)]
    contents = [
        *(f"{HEADER}\r\n{body}".encode() for body in bodies),
        b"",
        b"\n" * 70 + valid_csv,
        HEADER.encode(),
        b"\xef\xbb\xbf" + valid_csv,
        valid_csv.replace(b"\n", b"\r"),
        valid_csv.replace(b"A3", b'"A3'),
        valid_csv + b"\xc3",
        valid_csv.replace(b"A3", b"\xed\xa0\x80"),
    ]
    checked_df = check_csv_files(
        create_file_listing(spark, tmp_path, contents), block_bytes
    )
    expected_df = scan_files(create_files_df(spark, *contents))
    assert collect_sorted_rows(
        scan_csv_files(checked_df).drop("file_name")
    ) == collect_sorted_rows(expected_df.drop("file_name"))


def test_missing_file_and_oversized_record_do_not_affect_other_files(spark, tmp_path):
    valid_csv = make_csv_bytes(*(make_csv_line(f"A{i}") for i in range(400)))
    listing_df = create_file_listing(
        spark, tmp_path, [valid_csv.replace(b"A7,", b'"A7,'), None, valid_csv]
    )
    scanned_df = scan_csv_files(
        check_csv_files(listing_df, block_bytes=500, max_record_bytes=5000)
    )
    assert collect_sorted_rows(scanned_df.groupBy("file_id", "status").count()) == [
        (1, "record_too_large", 1),
        (2, "unreadable", 1),
        (3, "ok", 401),
    ]
    assert (
        scanned_df.filter("file_id = 3")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_folder_read_returns_all_data_files_in_path_order(spark, tmp_path):
    folder = tmp_path / "in {box}"
    names = [
        ".b.csv",
        "1 %41+#.csv",
        "_b.csv",
        "_sub/0.txt",
        "a[1].csv",
        "at 10:00.csv",
        "\xe9.gz",
    ]
    names = sorted([*names, "a1.csv"])
    for name in [*names, "_SUCCESS", ".a1.csv.crc", "b.csv._COPYING_"]:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(make_csv_bytes(make_csv_line(name)))

    def read_ids(*args):
        return collect_sorted_rows(
            read_csv_records(spark, *args), "file_id", "order_id"
        )

    assert read_ids(folder) == list(enumerate(names, start=1))
    assert read_ids(folder, "*.txt") == [(1, "_sub/0.txt")]
    assert read_ids(folder / "a[1].csv") == [(1, "a[1].csv")]
    assert read_ids(folder, "*.none") == []


def test_folder_records_match_file_table_records(spark, odd_data, tmp_path):
    contents = [row.file_bytes for row in order_files(spark, odd_data).collect()]
    for i, content in enumerate(contents):
        (tmp_path / f"{i:03}.csv").write_bytes(content)
    expected = collect_sorted_rows(read_records(create_files_df(spark, *contents)))
    assert (
        expected and collect_sorted_rows(read_csv_records(spark, tmp_path)) == expected
    )


def test_missing_input_path_raises(spark, tmp_path):
    (tmp_path / "orders1.csv").touch()
    for path in (tmp_path / "orders[1].csv", "not at 10:00.csv"):
        with pytest.raises(FileNotFoundError):
            read_csv_files(spark, path)
