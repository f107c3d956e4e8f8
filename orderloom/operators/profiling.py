"""Profile data quality issues in raw rows so that senders can fix them at the source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.measures import sum_or_zero
from orderloom.functions.parsing import normalize_digits
from orderloom.functions.text import clean_text
from orderloom.operators.validation import (
    LOAD_ORDER_KEY,
    PARSED_COLUMNS,
    cell_violations,
    is_invalid_value,
    find_rows_with_duplicate_id,
    trim_cells,
)
from orderloom.schemas import ORDER_COLUMNS, VALUE_COLUMNS


def duplicate_order_ids(raw: DataFrame) -> DataFrame:
    """Summarize order ids that are duplicated within a load.

    One version means exact duplicates; more than one means conflicting values. Duplicates are
    detected by key alone, so only their cells have to be trimmed and compared.
    """
    return (
        trim_cells(find_rows_with_duplicate_id(raw), VALUE_COLUMNS)
        .groupBy(*LOAD_ORDER_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(*VALUE_COLUMNS).alias("versions"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Count the null, blank, padded and invalid cells and the distinct values per order column.

    Identical cells are aggregated first, so each distinct value is trimmed and parsed only once.
    """
    cells = raw.unpivot([], list(ORDER_COLUMNS), "column_name", "cell")
    cell_counts = cells.groupBy("column_name", "cell").count()
    cell = F.col("cell")
    text = F.col("text")
    count = F.col("count")
    value_stats = (
        cell_counts.withColumn("text", clean_text(cell))
        .groupBy("column_name", "text")
        .agg(
            F.sum(F.when(cell.isNull(), count)).alias("absent"),
            F.sum(F.when(cell.isNotNull(), count)).alias("present"),
            F.sum(F.when(cell != text, count)).alias("padded"),
        )
        .withColumn("number", normalize_digits(text))
        .withColumn(
            "unusable", is_invalid_value(F.col("column_name"), text, F.col("number"))
        )
    )
    all_columns = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(ORDER_COLUMNS))).alias("column_name")
    )
    has_value = text != ""
    non_null_count = F.col("present")
    return (
        value_stats.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("absent").alias("absent_cells"),
            sum_or_zero(F.when(~has_value, non_null_count)).alias("blank_cells"),
            sum_or_zero(F.when(has_value, F.col("padded"))).alias("padded_cells"),
            sum_or_zero(F.when(has_value & F.col("unusable"), non_null_count)).alias(
                "unusable_cells"
            ),
            F.count_if(has_value).alias("distinct_values"),
            F.coalesce(F.max(F.length(text)), F.lit(0)).alias("max_length"),
        )
    )


def top_bad_values(raw: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent invalid values for each date and number validation rule."""
    value_counts = (
        cell_violations(raw, PARSED_COLUMNS)
        .groupBy("reason", "bad_value")
        .agg(F.count("*").alias("reject_rows"))
    )
    by_frequency = Window.partitionBy("reason").orderBy(
        F.desc("reject_rows"), "bad_value"
    )
    rank = F.row_number().over(by_frequency).alias("value_rank")
    ranked = value_counts.select("reason", rank, "bad_value", "reject_rows")
    return ranked.filter(F.col("value_rank") <= top_n)
