"""Helpers for running vectorized NumPy/Arrow code in Spark tasks on size-bounded chunks."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import lengths_to_offsets, run_offsets
from orderloom.sources.scratch import ship_package_to_executors

# Small enough for the arrays derived from a chunk of text to fit in the CPU cache.
CHUNK_BYTES = 2**20
# Operations that aggregate within a chunk benefit from larger chunks.
LARGE_CHUNK_BYTES = 2**23

# Output schema of `pack_blocks`.
BLOCK_SCHEMA = "part long, block binary"
RANGES_TYPE = "array<struct<start: long, end: long>>"

# Below this partition size, startup overhead exceeds processing time.
_MIN_PARTITION_RECORDS = 20_000

Columns = Sequence[np.ndarray | pa.Array | list]
Layout = Sequence[type]


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    payload_col: str = "text",
) -> DataFrame:
    """Apply `function` to chunks of rows and return a DataFrame with the given `schema`.

    Each chunk holds up to `chunk_bytes` of `payload_col`, plus the remainder of its last row.
    """
    arrow_schema = _prepare(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch[payload_col], chunk_bytes):
                yield _to_record_batch(function(batch[chunk]), arrow_schema)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group and return a DataFrame with the given `schema`.

    The caller is responsible for bounding the group size.
    """
    arrow_schema = _prepare(rows.sparkSession, schema)

    def run(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_batches([_to_record_batch(function(batch), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(run, schema)


def map_texts(
    text: Column | str,
    function: Callable[..., Columns],
    schema: str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `function(texts, *extra_cols)` in chunks and return a struct column with `schema`.

    The texts passed to `function` are valid UTF-8 and never null.
    """
    arrow_schema = _prepare(SparkSession.active(), schema)

    def run(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                function(*(column[chunk] for column in columns)), arrow_schema
            )
            for chunk in iter_chunk_slices(columns[0], CHUNK_BYTES)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(run, schema)(sanitize_text(text), *extra_cols)


def iter_chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices that group values whose start offsets fall in the same `chunk_bytes` bucket."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def estimate_num_partitions(
    spark: SparkSession, num_records: int, records_per_partition: int
) -> int:
    """Return a partition count that averages at most `records_per_partition` records each.

    The count is raised toward `spark.sql.shuffle.partitions` when there is enough data.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(shuffle_partitions, num_records // _MIN_PARTITION_RECORDS)
    return max(math.ceil(num_records / records_per_partition), min_partitions, 1)


def pack_blocks(
    partition_ids: np.ndarray, columns: Sequence[np.ndarray], layout: Layout
) -> Columns:
    """Pack records into one compressed block per partition, preserving their order.

    Storing each per-word record as its own row would take several times its size. Blocks are
    byte-shuffled (all first bytes, then all second bytes, etc.) so unused high bytes compress away.
    """
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order]
    plane_offsets = _plane_offsets(layout)
    planes = np.empty((plane_offsets[-1], len(partition_ids)), np.uint8)
    for column, dtype, start, stop in zip(
        columns, layout, plane_offsets[:-1], plane_offsets[1:], strict=True
    ):
        values = column.astype(dtype, copy=False)[order]
        planes[start:stop] = values.view(np.uint8).reshape(-1, stop - start).T
    offsets = run_offsets(partition_ids)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [compress(planes[:, a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
    return partition_ids[offsets[:-1]], blocks


def unpack_blocks(blocks: pa.Array, layout: Layout) -> list[np.ndarray]:
    """Decode blocks produced by `pack_blocks` into one array per column."""
    plane_offsets = _plane_offsets(layout)
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [b"", *map(decompress, blocks.drop_null().to_pylist())]
    planes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(plane_offsets[-1], -1)
            for buffer in buffers
        ]
    )
    return [
        np.stack(planes[start:stop], axis=1).view(dtype).ravel()
        for dtype, start, stop in zip(layout, plane_offsets, plane_offsets[1:])
    ]


def _plane_offsets(layout: Layout) -> np.ndarray:
    return lengths_to_offsets([np.dtype(dtype).itemsize for dtype in layout])


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    ship_package_to_executors(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: np.ndarray | pa.Array | list, field: pa.Field
    ) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        is_uint64 = isinstance(values, np.ndarray) and values.dtype == np.uint64
        return pa.array(values.view(np.int64) if is_uint64 else values, field.type)

    arrays = [
        to_arrow_array(values, field)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
