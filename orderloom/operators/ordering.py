"""Skew-resistant row numbers, running totals and previous rows for groups of any size.

A plain window sends each group to one task, and an unpartitioned window sends every row to one.
These functions first range-partition the rows into slices, using boundary rows sampled by hash. A
group with a third of the rows gets a third of the boundaries, so no slice is large. The window then
runs within each slice, and one carry-over value per slice is propagated separately.

Boundaries depend only on the data, not on its partitioning, so a retried task sees the same slices.
Evaluation is lazy. The input is read two or three times, with all its columns so that Spark can
reuse its last shuffle; materialize it first if the work after that shuffle is expensive.

In all functions `by` lists the grouping columns and `order` sorts each group ascending. Together
they must uniquely identify a row.
"""

import functools
import math
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Limits the data that is collected in one place and sent to every task: one row per slice.
MAX_SLICES = 4096
_SLICES_PER_PARTITION = 4

SortKeys = Sequence[Column | str]


def numbered(
    rows: DataFrame, name: str, order: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a column with the 1-based row number within each group."""
    return with_running_sums(rows, {name: F.lit(1)}, order, by).select(
        name, *rows.columns
    )


def with_numbered_intervals(
    rows: DataFrame, name: str, start: str, end: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows in `start` order, and add the next row's start as `end`.

    Both columns share one shuffle. `end` is null for the last row of a group.
    """
    slice_starts = (
        _assign_slices(rows, [start], by)
        .groupBy("_slice")
        .agg(F.min(F.struct(*by, start)))
    )
    first_rows = _sorted_array(slice_starts.toDF("_slice", "_first"), F.col("_first"))
    next_slice_row = F.get(first_rows, F.col("_slice") + 1)
    lead_in_slice = F.lead(start).over(_slice_window([start], by))
    next_start = F.coalesce(
        lead_in_slice, F.when(_same_group(next_slice_row, by), next_slice_row[start])
    )
    numbered_rows = _with_running_aggregate(
        rows, {name: F.lit(1)}, [start], by, F.sum, _null_safe_add
    )
    return numbered_rows.select(name, *rows.columns, next_start.alias(end))


def with_running_sums(
    rows: DataFrame,
    values: Mapping[str, Column],
    order: SortKeys,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running sum for each entry in `values`, including the current row."""
    return _with_running_aggregate(rows, values, order, by, F.sum, _null_safe_add).drop(
        "_slice"
    )


def with_running_minima(
    rows: DataFrame,
    values: Mapping[str, Column],
    order: SortKeys,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running minimum for each entry in `values`, including the current row."""
    return _with_running_aggregate(rows, values, order, by, F.min, F.least).drop(
        "_slice"
    )


def with_previous(
    rows: DataFrame, name: str, order: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Add the group's previous row as a struct, which is null on the group's first row."""
    lower_bound = F.col("_opening")
    boundary_row = F.struct(
        *(lower_bound[column].alias(column) for column in rows.columns)
    )
    sliced = _assign_slices(rows, order, by).select(
        *rows.columns,
        "_slice",
        F.when(_same_group(lower_bound, by), boundary_row).alias("_before"),
    )
    # Lag each column separately: a struct would be built before the shuffle and double row size.
    window = _slice_window(order, by)
    lagged = F.struct(
        *(F.lag(column).over(window).alias(column) for column in rows.columns)
    )
    lag_in_slice = F.when(F.lag("_slice").over(window).isNotNull(), lagged)
    return sliced.select(*rows.columns, F.coalesce(lag_in_slice, "_before").alias(name))


def _with_running_aggregate(
    rows: DataFrame,
    values: Mapping[str, Column],
    order: SortKeys,
    by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = _assign_slices(rows, order, by).withColumns(dict(values))
    lower_bound = F.col("_opening")
    upper_bound = F.col("_closing")

    # Only a slice's last group can continue into the next slice, so each carries over one row.
    last_group = F.struct(upper_bound.isNull(), *(upper_bound[column] for column in by))
    partial_aggregates = sliced.groupBy("_slice", last_group.alias("_last_group")).agg(
        *(
            aggregate(F.when(_same_group(upper_bound, by), F.col(name))).alias(name)
            for name in values
        )
    )
    carryover_window = Window.partitionBy("_last_group").orderBy("_slice")
    carryovers = partial_aggregates.select(
        "_slice",
        *(aggregate(F.col(name)).over(carryover_window).alias(name) for name in values),
    )
    carryover = F.get(_sorted_array(carryovers, F.struct("*")), F.col("_slice") - 1)

    running_window = _slice_window(order, by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.withColumn("_began_earlier", _same_group(lower_bound, by))
        .withColumns(
            {name: aggregate(F.col(name)).over(running_window) for name in values}
        )
        .withColumn("_handover", F.when(F.col("_began_earlier"), carryover))
        .select(
            *rows.columns,
            "_slice",
            *(
                combine(F.col(name), F.col("_handover")[name]).alias(name)
                for name in values
            ),
        )
    )


def _assign_slices(rows: DataFrame, order: SortKeys, by: Sequence[str]) -> DataFrame:
    """Add each row's `_slice` index and its lower (`_opening`) and upper (`_closing`) bounds.

    A boundary is an input row and the last row of its slice, so the lower bound gives the row
    preceding a slice without a join. The first slice's lower bound and the last slice's upper
    bound are null.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    search_depth = math.ceil(
        math.log2(min(num_partitions * _SLICES_PER_PARTITION, MAX_SLICES))
    )
    sort_keys = (
        _to_column(key).alias(f"_key{index}") for index, key in enumerate([*by, *order])
    )
    keyed = rows.withColumn("_place", F.struct(*sort_keys, *rows.columns))

    hash_ordered = keyed.selectExpr("xxhash64(_place) AS _lot", "_place").orderBy(
        "_lot", "_place"
    )
    boundaries = _sorted_array(hash_ordered.limit(2**search_depth - 1), F.col("_place"))

    # Binary search for the number of boundaries before each row. Spark compiles these steps into
    # one loop, in which the boundary array is shared across rows rather than copied into each.
    sliced = keyed.withColumns({"_cuts": boundaries, "_slice": F.lit(0)})
    for step in (2**power for power in reversed(range(search_depth))):
        slice_expr = (
            f"if(get(_cuts, _slice + {step - 1}) < _place, _slice + {step}, _slice)"
        )
        sliced = sliced.withColumn("_slice", F.expr(slice_expr))
    return sliced.selectExpr(
        "*", "get(_cuts, _slice - 1) AS _opening", "get(_cuts, _slice) AS _closing"
    ).drop("_cuts", "_place")


def _same_group(boundary: Column, by: Sequence[str]) -> Column:
    matches = (boundary[column].eqNullSafe(F.col(column)) for column in by)
    return functools.reduce(operator.and_, matches, boundary.isNotNull())


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


def _to_column(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def _slice_window(order: SortKeys, by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, "_slice").orderBy(*order)


def _sorted_array(per_slice: DataFrame, value: Column) -> Column:
    """Collect per-slice values (at most `MAX_SLICES`) into a sorted array, as a scalar subquery."""
    return per_slice.agg(F.sort_array(F.collect_list(value))).scalar()
