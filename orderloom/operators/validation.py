"""Data quality rules that determine which raw rows are accepted as orders.

Raw rows contain the eleven order columns as strings, a `has_extra_cells` flag and a `load_id`. Other
columns pass through. Checked rows contain the typed values and `reasons`, a comma-separated list of
all applicable reason codes in rule order. A row with no reasons is accepted.
"""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.binding import built_once
from orderloom.functions.parsing import (
    NEGATIVE_SENTINEL,
    normalize_digits,
    parse_date,
    parse_integer,
    parse_money,
)
from orderloom.functions.text import clean_text, join_reasons
from orderloom.operators.joins import join_summary, build_bloom_filter
from orderloom.schemas import (
    INTEGER_COLUMNS,
    MONEY_COLUMNS,
    ORDER_COLUMNS,
    TEXT_COLUMNS,
    VALUE_COLUMNS,
)
from orderloom.sources.scratch import materialize, get_materialized_size

MALFORMED_ROW = "malformed_row"
DUPLICATE_ORDER_ID = "duplicate_order_id"
LOAD_ORDER_KEY = ("load_id", "order_id")

# Spark broadcasts duplicate ids up to this size even with a low broadcast threshold.
FEW_REPEATS_BYTES = 2**16

_NUMBER_COLUMNS = (*INTEGER_COLUMNS, *MONEY_COLUMNS)
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "order_date": parse_date,
    **dict.fromkeys(INTEGER_COLUMNS, parse_integer),
    **dict.fromkeys(MONEY_COLUMNS, parse_money),
}
PARSED_COLUMNS = tuple(_PARSERS)
# Column groups whose parsers fit into a single codegen method.
_PARSE_STAGES = (("order_date",), INTEGER_COLUMNS, *((name,) for name in MONEY_COLUMNS))

# Columns are validated in this order, after the malformed-row check and before the duplicate check.
_RULE_ORDER = (*TEXT_COLUMNS, *PARSED_COLUMNS)


def is_accepted() -> Column:
    """Return whether a checked row passes all validation rules."""
    return F.col("reasons") == ""


def check_rows(raw: DataFrame) -> DataFrame:
    """Parse the raw values and validate each row against all rules."""
    return reject_duplicates(
        trim_cells(raw, ["order_id"]), find_duplicate_ids(raw), check_rows_singly
    )


def check_rows_singly(raw: DataFrame) -> DataFrame:
    """Like `check_rows`, but apply only the row-level rules, which need no shuffle."""
    malformed_code = F.when(F.col("has_extra_cells"), MALFORMED_ROW)
    reasons = join_reasons(malformed_code, *_cell_reason_codes().values())
    checked = _with_columns_barrier(
        _parse_columns(trim_cells(raw)), {"reasons": reasons}
    )
    return checked.withColumns(_nullify_negative_numbers()).drop("has_extra_cells")


def reject_duplicates(
    rows: DataFrame,
    duplicates: DataFrame,
    row_validator: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the duplicate reason code to rows matching `duplicates`, from `find_duplicate_ids`.

    An id duplicated within a load is ambiguous, so all its rows are rejected, regardless of other
    violations. The duplicate ids are materialized eagerly. Usually there are few, so Spark
    broadcasts them and the rows are not shuffled. Otherwise the rows are scanned twice, and only
    Bloom filter matches are joined. Raw rows (with only the id trimmed) go through `row_validator`
    after this split, so each is parsed once.
    """
    duplicates = materialize(
        duplicates.select(*LOAD_ORDER_KEY, F.lit(DUPLICATE_ORDER_ID).alias("_code"))
    )
    reasons = join_reasons(F.when(~is_accepted(), F.col("reasons")), F.col("_code"))

    def validate_and_flag(df: DataFrame) -> DataFrame:
        checked = row_validator(df)
        flagged = join_summary(checked, duplicates, LOAD_ORDER_KEY, "left")
        return flagged.withColumn("reasons", reasons).select(*checked.columns)

    if get_materialized_size(duplicates) <= FEW_REPEATS_BYTES:
        return validate_and_flag(rows)
    is_candidate = build_bloom_filter(duplicates, LOAD_ORDER_KEY, duplicates.count())
    return row_validator(rows.filter(~is_candidate)).unionByName(
        validate_and_flag(rows.filter(is_candidate))
    )


def accepted_orders(checked: DataFrame) -> DataFrame:
    """Return the accepted rows, ready for upsert. The input must have a `batch_id` column."""
    return checked.filter(is_accepted()).select("load_id", "batch_id", *ORDER_COLUMNS)


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Return the rejected rows, dropping all order columns except the id, kept for auditing."""
    return checked.filter(~is_accepted()).drop(*VALUE_COLUMNS)


def load_counts(checked: DataFrame) -> DataFrame:
    """Count the `source_rows` and `rejected` rows of each non-empty load."""
    return checked.groupBy("load_id").agg(
        F.count("*").alias("source_rows"), F.count_if(~is_accepted()).alias("rejected")
    )


def trim_cells(raw: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Trim whitespace in `columns` and replace nulls with ''."""
    return raw.withColumns({name: _trim_cell(name) for name in columns})


def parse_cells(raw: DataFrame) -> DataFrame:
    """Trim and parse the raw values. Invalid dates and invalid or negative numbers become null."""
    return _parse_columns(trim_cells(raw)).withColumns(_nullify_negative_numbers())


def is_invalid_value(column_name: Column, text: Column, number: Column) -> Column:
    """Return whether trimmed `text` fails to parse to a valid date or number for its column.

    `number` is the same text with `normalize_digits` applied.
    """
    is_valid = (
        F.when(
            column_name.isin(*INTEGER_COLUMNS),
            parse_integer(number) != NEGATIVE_SENTINEL,
        )
        .when(
            column_name.isin(*MONEY_COLUMNS), parse_money(number) != NEGATIVE_SENTINEL
        )
        .when(column_name == "order_date", parse_date(text).isNotNull())
        .otherwise(True)
    )
    return ~is_valid.eqNullSafe(True)


def cell_violations(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per invalid value in `columns`, with its `reason` and `bad_value`."""
    passthrough = [
        name for name in raw.columns if name not in (*ORDER_COLUMNS, "has_extra_cells")
    ]
    trimmed = trim_cells(raw.select(*passthrough, *columns), columns)
    parsed = _parse_columns(trimmed.withColumn("_text", F.struct(*columns)), columns)
    results = [
        F.struct(
            _cell_reason_codes()[name].alias("reason"),
            F.col("_text")[name].alias("bad_value"),
        )
        for name in columns
    ]
    return parsed.select(*passthrough, F.inline(F.array(*results))).filter(
        F.col("reason").isNotNull()
    )


def count_rows_per_id(raw: DataFrame) -> DataFrame:
    """Count the rows (`copies`) per load and trimmed, non-empty order id."""
    with_id = trim_cells(raw, ["order_id"]).filter(F.col("order_id") != "")
    return with_id.groupBy(*LOAD_ORDER_KEY).agg(F.count("*").alias("copies"))


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return the order ids duplicated within a load, with their row count in `copies`."""
    return count_rows_per_id(raw).filter(F.col("copies") > 1)


def find_rows_with_duplicate_id(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose order id is duplicated within a load, with their ids trimmed."""
    return join_summary(
        trim_cells(raw, ["order_id"]),
        find_duplicate_ids(raw),
        LOAD_ORDER_KEY,
        "left_semi",
    )


def _parse_columns(
    trimmed: DataFrame, columns: Sequence[str] = PARSED_COLUMNS
) -> DataFrame:
    normalized = {
        name: normalize_digits(F.col(name))
        for name in columns
        if name in _NUMBER_COLUMNS
    }
    stages = [
        {name: _parse_cell(name) for name in group if name in columns}
        for group in _PARSE_STAGES
    ]
    return functools.reduce(
        _with_columns_barrier, filter(None, [normalized, *stages]), trimmed
    )


def _with_columns_barrier(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply `withColumns` as an optimizer barrier to projection collapsing and predicate pushdown.

    Spark then generates a separate method for this step. A single method for all parsers would be
    too large for the JVM to compile, and a pushed-down filter would re-evaluate them.
    """
    fields = {name: F.col(name) for name in rows.columns} | dict(columns)
    return rows.select(
        F.inline(F.array(F.struct(*(fields[name].alias(name) for name in fields))))
    )


@built_once
def _trim_cell(name: str) -> Column:
    return clean_text(F.col(name))


@built_once
def _parse_cell(name: str) -> Column:
    return _PARSERS[name](F.col(name))


@built_once
def _cell_reason_codes() -> dict[str, Column]:
    return {name: _cell_reason_code(name, F.col(name)) for name in _RULE_ORDER}


@built_once
def _nullify_negative_numbers() -> dict[str, Column]:
    return {
        name: F.when(F.col(name) != NEGATIVE_SENTINEL, F.col(name))
        for name in _NUMBER_COLUMNS
    }


def _cell_reason_code(name: str, value: Column) -> Column:
    """Return the reason code for a trimmed string or parsed value, or null if it is valid."""
    if name in TEXT_COLUMNS:
        return F.when(value == "", f"missing_{name}")
    code = F.when(value.isNull(), f"invalid_{name}")
    return (
        code.when(value == NEGATIVE_SENTINEL, f"negative_{name}")
        if name in _NUMBER_COLUMNS
        else code
    )
