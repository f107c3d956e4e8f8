"""Parse delivered files into raw rows: fingerprinting, header validation and CSV parsing.

Each file is a row with a unique `file_id`, a `file_name` and its content in `file_bytes`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.csv_text import (
    first_record,
    split_blocks,
    split_cells,
    split_records,
)
from orderloom.operators.joins import join_summary
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.scratch import materialize

OK = "ok"
BAD_ENCODING = "bad_encoding"
MISSING_COLUMNS = "missing_columns"

FILE_STATUS_COLUMNS = ("file_id", "file_name", "batch_id", "status", "message")
HEADER_COLUMNS = (*FILE_STATUS_COLUMNS, "width", "positions")
BATCH_ID_DIGITS = 16
RECORDS_PER_BLOCK = 10_000
_ESTIMATED_RECORD_BYTES = 100


def fingerprint() -> Column:
    """Return the batch id, a prefix of the hex SHA-256 digest of the file's content."""
    return F.substring(F.sha2("file_bytes", 256), 1, BATCH_ID_DIGITS).alias("batch_id")


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's batch id and size, and the id of the first file with identical content."""
    byte_count = F.octet_length("file_bytes").cast("bigint").alias("byte_count")
    fingerprints = materialize(files.select("file_id", fingerprint(), byte_count))
    duplicate_batches = (
        fingerprints.groupBy("batch_id")
        .agg(F.min("file_id").alias("first"), F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )
    first_id = F.coalesce("first", "file_id")
    return join_summary(fingerprints, duplicate_batches, ["batch_id"], "left").select(
        *fingerprints.columns,
        first_id.alias("first_file_id"),
        (F.col("file_id") != first_id).alias("is_resend"),
    )


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file for loading and return its batch id, `status` and `message`.

    A file must be valid UTF-8, and its header must contain every order column, in any order.
    Column names must match exactly.
    """
    return inspect_headers(_decode_files(files)).select(*FILE_STATUS_COLUMNS)


def compare_header_layouts(files: DataFrame) -> DataFrame:
    """Report how each file's header differs from the expected schema, regardless of `status`.

    Invalid UTF-8 bytes are replaced with U+FFFD. A first line with no order column names is treated
    as data rather than a header, so it reports no unknown columns.
    """
    expected_cols = F.lit(list(ORDER_COLUMNS))
    known_cols = F.filter("names", lambda name: name.isin(*ORDER_COLUMNS))
    unknown_cols = F.when(
        F.size(known_cols) > 0, F.sort_array(F.array_except("names", expected_cols))
    )
    headers = files.withColumn("text", first_record(F.make_valid_utf8(_content())))
    status = F.when(F.is_valid_utf8(_content()), F.col("status")).otherwise(
        BAD_ENCODING
    )
    return inspect_headers(headers).select(
        "file_id",
        "sender",
        status.alias("status"),
        F.array_join("missing", ", ").alias("missing_columns"),
        F.coalesce(F.array_join(unknown_cols, ", "), F.lit("")).alias(
            "unknown_columns"
        ),
        (known_cols != F.array_intersect(expected_cols, "names")).alias(
            "is_rearranged"
        ),
    )


def read_records(
    files: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Parse valid files into raw rows, numbered from 1 per file in `line_no`."""
    return filter_records(scan_files(files, records_per_block))


def filter_records(scanned: DataFrame) -> DataFrame:
    """Select the raw data rows from the output of `scan_files`."""
    records = scanned.filter(is_record())
    return records.select("file_id", "line_no", *ORDER_COLUMNS, "has_extra_cells")


def is_record() -> Column:
    """Return a predicate on `scan_files` output that matches records but not file-level rows."""
    return F.col("line_no") > 0


def scan_files(
    files: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Combine `check_files` and `read_records` in a single pass over the bytes.

    Every row includes its file's status. Each file also has a row with `line_no` 0 and no cells, so
    rejected and empty files stay in the output. Cells are mapped by the file's own header, using
    the last occurrence of a duplicate column name. Missing trailing cells are null.

    Files up to the estimated block size are parsed without a shuffle. Larger files are split into
    blocks of records and repartitioned to distribute cell validation across the cluster.
    """
    is_small = (
        F.octet_length("file_bytes") <= records_per_block * _ESTIMATED_RECORD_BYTES
    )
    inspected = inspect_headers(_decode_files(files))
    text = F.when(F.col("status") == OK, F.col("text"))
    small_file_blocks = inspected.filter(is_small).select(
        *HEADER_COLUMNS, F.lit(0).alias("block_no"), text.alias("block")
    )
    exploded_blocks = F.posexplode_outer(split_blocks(text, records_per_block)).alias(
        "block_no", "block"
    )
    large_file_blocks = inspected.filter(~is_small).select(
        *HEADER_COLUMNS, exploded_blocks
    )
    blocks = small_file_blocks.union(
        large_file_blocks.repartition("file_id", "block_no")
    )
    first_line = F.col("block_no").cast("bigint") * records_per_block
    return parse_blocks(blocks.withColumn("first_line", first_line))


def inspect_headers(files: DataFrame) -> DataFrame:
    """Validate the header in each file's `text`, which is null if the encoding is invalid.

    Also adds the header's `names`, its `width` and the `positions` of the order columns in it.
    """
    has_missing_columns = F.array_size("missing") > 0
    status = F.when(F.col("text").isNull(), BAD_ENCODING).when(
        has_missing_columns, MISSING_COLUMNS
    )
    message = F.concat(F.lit("Missing columns: "), F.array_join("missing", ", "))
    width = F.array_size("names")
    positions = F.transform(
        F.lit(list(ORDER_COLUMNS)),
        lambda name: (width - F.array_position(F.reverse("names"), name)).cast("int"),
    )
    return (
        files.withColumn("names", split_cells(first_record(F.col("text"))))
        .withColumn("missing", F.array_except(F.lit(sorted(ORDER_COLUMNS)), "names"))
        .withColumns(
            {
                "status": status.otherwise(OK),
                "message": F.when(has_missing_columns, message),
                "width": width,
                "positions": positions,
            }
        )
    )


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse each `block` into rows numbered from `first_line`, using its file's `HEADER_COLUMNS`.

    A null block represents a rejected file and produces only the file-level row.
    """
    records = blocks.select(
        "*",
        F.posexplode_outer(split_records(F.col("block"))).alias("record_no", "record"),
    )
    line_no = F.col("first_line") + F.col("record_no")
    return (
        records.withColumn("line_no", F.zeroifnull(line_no))
        .withColumn("cells", F.when(is_record(), split_cells(F.col("record"))))
        .selectExpr(
            *FILE_STATUS_COLUMNS,
            "line_no",
            *(
                f"get(cells, positions[{i}]) AS {name}"
                for i, name in enumerate(ORDER_COLUMNS)
            ),
            "array_size(cells) > width AS has_extra_cells",
        )
    )


def _content() -> Column:
    return F.col("file_bytes").cast("string")


def _decode_files(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"batch_id": fingerprint(), "text": F.try_validate_utf8(_content())}
    )
