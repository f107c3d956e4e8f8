"""Read CSV files of any size and name from a file system. Every file gets exactly one status.

Spark's file sources treat paths as globs, skip some names and all empty files, and cannot hash more
than 2 GiB. Tasks therefore list and read the files directly through Arrow's file systems.

Hashing is sequential, so one task streams each file, validating its encoding and recording the
offsets of record-aligned blocks. Only those offsets are shuffled; the blocks are then read and
parsed across the cluster, using the same expressions as for files stored in a table.
"""

import codecs
import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.functions.csv_text import RECORD_PATTERN
from orderloom.operators.files import (
    BAD_ENCODING,
    BATCH_ID_DIGITS,
    HEADER_COLUMNS,
    OK,
    parse_blocks,
    inspect_headers,
    filter_records,
)
from orderloom.operators.ordering import numbered
from orderloom.sources.filesystem import SharedPath, resolve_arrow_location
from orderloom.sources.scratch import materialize, ship_package_to_executors

# The only files that never count as input: Hadoop's markers, checksums and partial copies.
IGNORED_NAMES = ("_SUCCESS", ".*.crc", "*._COPYING_")

UNREADABLE = "unreadable"
RECORD_TOO_LARGE = "record_too_large"

BLOCK_BYTES = 4 * 2**20
# A record must fit in a Spark row. In practice only an unclosed quote exceeds this limit.
MAX_RECORD_BYTES = 256 * 2**20

_RECORD_PATTERN = re.compile(RECORD_PATTERN.encode())
_LISTING_SCHEMA = "file_name string, is_folder boolean, modified bigint"
_FILE_METADATA_SCHEMA = """file_id bigint, file_name string, batch_id string, text string, fault string,
    blocks array<struct<start: bigint, size: bigint, first_line: bigint>>"""


def list_csv_files(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """List `file_name` and `modified` for one file, or a folder's files matching `name_pattern`.

    The path is literal, not a glob. Folders are listed recursively, with one Spark job per level.
    """
    root = SharedPath(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"There is no file or folder {root}")

    def list_entries(folder: dict) -> list[dict]:
        fs, folder_path = resolve_arrow_location(folder["file_name"])
        return [
            {
                "file_name": f"{folder['file_name'].removesuffix('/')}/{entry.base_name}",
                "is_folder": entry.type == FileType.Directory,
                "modified": entry.mtime_ns,
            }
            for entry in fs.get_file_info(FileSelector(folder_path))
            if entry.type == FileType.Directory
            or _is_input_file(entry.base_name, name_pattern)
        ]

    root_entry = F.struct(F.lit(str(root)), F.lit(not root.is_file()), F.lit(0))
    listing_df = level_df = spark.sql("SELECT 1").select(
        F.inline(F.array(root_entry.cast(_parse_schema(_LISTING_SCHEMA))))
    )
    while folder_count := level_df.where("is_folder").count():
        level_df = materialize(
            _map_in_parallel(
                level_df.where("is_folder"),
                folder_count,
                list_entries,
                _parse_schema(_LISTING_SCHEMA),
            )
        )
        listing_df = listing_df.union(level_df)
    return listing_df.where(~F.col("is_folder")).drop("is_folder")


def read_csv_files(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """List CSV files, assign `file_id` in path order and validate them with `check_csv_files`."""
    return check_csv_files(
        numbered(list_csv_files(spark, path, name_pattern), "file_id", ["file_name"])
    )


def check_csv_files(
    listing_df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Validate each (`file_id`, `file_name`) like `check_files`, and add its `blocks` offsets.

    A missing or inaccessible file is rejected as `UNREADABLE`, and one with a record larger than
    `max_record_bytes` as `RECORD_TOO_LARGE`. Files must not change until they have been loaded.
    """

    def inspect_file(file: dict) -> list[dict]:
        fs, path = resolve_arrow_location(file["file_name"])
        try:
            with fs.open_input_file(path) as stream:
                return [
                    file | _read_file_metadata(stream, block_bytes, max_record_bytes)
                ]
        except (FileNotFoundError, PermissionError):
            return [file | {"fault": UNREADABLE}]

    files_df = materialize(listing_df.select("file_id", "file_name"))
    validated_df = inspect_headers(
        _map_in_parallel(
            files_df,
            files_df.count(),
            inspect_file,
            _parse_schema(_FILE_METADATA_SCHEMA),
        )
    )
    validated_df = validated_df.withColumn("status", F.coalesce("fault", "status"))
    return materialize(validated_df.select(*HEADER_COLUMNS, "blocks"))


def scan_csv_files(validated_df: DataFrame) -> DataFrame:
    """Read and parse the blocks found by `check_csv_files`. The output matches `scan_files`."""

    def read_block(block: dict) -> list[dict]:
        if block["size"] is None:
            return [block]
        fs, path = resolve_arrow_location(block["file_name"])
        with fs.open_input_file(path) as stream:
            return [block | {"block": stream.read_at(block["size"], block["start"])}]

    valid_blocks = F.when(F.col("status") == OK, F.col("blocks"))
    blocks_df = validated_df.select(*HEADER_COLUMNS, F.inline_outer(valid_blocks))
    schema = StructType(
        [*blocks_df.schema.toNullable(), *_parse_schema("block string")]
    )
    return parse_blocks(
        _map_in_parallel(blocks_df, blocks_df.count(), read_block, schema)
    )


def read_csv_records(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """Read the records of all valid files as string columns, mapped by each file's header."""
    return filter_records(scan_csv_files(read_csv_files(spark, path, name_pattern)))


def _is_input_file(name: str, name_pattern: str) -> bool:
    return fnmatchcase(name, name_pattern) and not any(
        fnmatchcase(name, pattern) for pattern in IGNORED_NAMES
    )


def _parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _map_in_parallel(
    df: DataFrame,
    row_count: int,
    map_row: Callable[[dict], list[dict]],
    schema: StructType,
) -> DataFrame:
    """Run file I/O for each row, repartitioning since the input is too small for Spark to split."""
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(schema)
    ship_package_to_executors(spark)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(map_row(row), arrow_schema)

    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), max(row_count, 1)
    )
    return df.repartition(num_partitions).mapInArrow(map_batches, schema)


def _read_file_metadata(
    stream: pa.NativeFile, block_bytes: int, max_record_bytes: int
) -> dict:
    """Return the file's `batch_id` with either its `fault` or its header (`text`) and `blocks`."""
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    splitter = _BlockSplitter()
    error = None
    eof = False
    while not eof:
        # An incomplete record is rescanned with every chunk, so grow the read size along with it.
        read_size = min(splitter.waiting, max_record_bytes - splitter.waiting)
        chunk = stream.read(max(block_bytes, read_size))
        digest.update(chunk)
        eof = not chunk
        try:
            decoder.decode(chunk, eof)
        except UnicodeDecodeError:
            error = BAD_ENCODING
        if error is None:
            splitter.add(chunk)
            error = RECORD_TOO_LARGE if splitter.waiting > max_record_bytes else None
    metadata = (
        {"fault": error}
        if error
        else {"text": splitter.header, "blocks": splitter.blocks}
    )
    return {"batch_id": digest.hexdigest()[:BATCH_ID_DIGITS], **metadata}


class _BlockSplitter:
    """Splits a stream into blocks, buffering each chunk's last record as it may be incomplete."""

    def __init__(self):
        self.header = b""
        self.blocks: list[tuple[int, int, int]] = []
        self._rest, self._start, self._records = b"", 0, 0

    @property
    def waiting(self) -> int:
        return len(self._rest)

    def add(self, chunk: bytes) -> None:
        """Consume the next chunk. An empty chunk signals the end of the stream."""
        data = self._rest + chunk
        record_count, size = 0, len(data)
        for index, last_match in deque(
            enumerate(_RECORD_PATTERN.finditer(data)), maxlen=1
        ):
            record_count, size = (
                (index, last_match.start()) if chunk else (index + 1, size)
            )
        if record_count:
            self.blocks.append((self._start, size, self._records))
            if self._start == 0 and (header_match := _RECORD_PATTERN.match(data)):
                self.header = header_match.group()
        self._rest, self._start = data[size:], self._start + size
        self._records += record_count
