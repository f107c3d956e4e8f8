"""Streaming monitors for delivery metrics: rejects, intake and gaps between a sender's loads.

Results are independent of arrival order, micro-batch size and restarts.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from orderloom.functions.calendar import received_date, seconds_between
from orderloom.functions.measures import revenue
from orderloom.functions.text import split_reasons
from orderloom.operators.validation import (
    DUPLICATE_ORDER_ID,
    LOAD_ORDER_KEY,
    check_rows_singly,
    count_rows_per_id,
)
from orderloom.schemas import TOTAL_MONEY, schema_of
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.snapshots import Draft
from orderloom.streaming.runner import start_stream
from orderloom.streaming.tallies import upsert_increments, record_order_ids

DAILY_REJECTS = KeyedTable(
    "daily_rejects",
    schema_of(received_date=DateType(), reason=StringType(), reject_rows=LongType()),
    ("received_date", "reason"),
)

DAILY_INTAKE = KeyedTable(
    "daily_intake",
    schema_of(
        received_date=DateType(),
        store_id=StringType(),
        delivered_rows=LongType(),
        units=LongType(),
        delivered_value=TOTAL_MONEY,
    ),
    ("received_date", "store_id"),
)

DELIVERY_GAPS = KeyedTable(
    "delivery_gaps",
    schema_of(
        sender=StringType(),
        last_load_id=LongType(),
        next_load_id=LongType(),
        silent_seconds=LongType(),
    ),
    ("last_load_id",),
)


def start_reject_monitor(
    raw_df: DataFrame, loads_df: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Validate a stream of raw rows and count rejects per day and reason code in `DAILY_REJECTS`.

    `loads_df` is a static table of load dates; rows from unlisted loads are ignored. A load may
    span micro-batches, so when a duplicate id arrives, its first occurrence is counted as well.
    """
    load_dates_df = loads_df.select("load_id", received_date().alias("received_date"))

    def write_batch(draft: Draft, batch_df: DataFrame, _stream_id: str) -> None:
        row_errors_df = check_rows_singly(batch_df).select(
            "load_id",
            F.explode(split_reasons(F.col("reasons"))).alias("reason"),
            F.lit(1).alias("reject_rows"),
        )
        prior_count = F.col("earlier_copies")
        duplicates_df = record_order_ids(
            draft, "monitored_ids", count_rows_per_id(batch_df)
        ).select(
            "load_id",
            F.lit(DUPLICATE_ORDER_ID).alias("reason"),
            (
                _count_duplicates(prior_count + F.col("copies"))
                - _count_duplicates(prior_count)
            ).alias("reject_rows"),
        )
        load_rejects_df = (
            row_errors_df.unionByName(duplicates_df.filter(F.col("reject_rows") > 0))
            .groupBy("load_id", "reason")
            .agg(F.sum("reject_rows").alias("reject_rows"))
        )
        upsert_increments(
            draft, DAILY_REJECTS, load_rejects_df.join(load_dates_df, "load_id")
        )

    return start_stream(raw_df, location, DAILY_REJECTS.name, write_batch, interval)


def start_intake_monitor(
    updates_df: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain delivery totals per day and store in `DAILY_INTAKE`. Duplicate rows count once."""

    def write_batch(draft: Draft, batch_df: DataFrame, _stream_id: str) -> None:
        date_col = received_date().alias("received_date")
        orders_df = batch_df.groupBy(
            *LOAD_ORDER_KEY, date_col, "store_id", "quantity", "unit_price"
        ).agg(F.count("*").alias("copies"))
        new_orders_df = record_order_ids(draft, "delivered_ids", orders_df).filter(
            F.col("earlier_copies") == 0
        )
        increments = {
            "delivered_rows": F.lit(1),
            "units": F.col("quantity"),
            "delivered_value": revenue(),
        }
        upsert_increments(draft, DAILY_INTAKE, new_orders_df.withColumns(increments))

    return start_stream(updates_df, location, DAILY_INTAKE.name, write_batch, interval)


def start_gap_monitor(
    loads_df: DataFrame,
    location: str,
    max_gap: datetime.timedelta,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `DELIVERY_GAPS`: consecutive loads from a sender more than `max_gap` apart.

    Loads are grouped into tumbling windows no longer than `max_gap`. A reportable gap cannot fit
    inside a window, so only each window's first and last load are needed, and state grows with
    senders and time rather than load count. A late load can change a window's first or last load,
    splitting or closing a gap.
    """
    period_seconds = int(max_gap.total_seconds())
    if period_seconds < 1:
        raise ValueError("The longest allowed silence must be at least one second")
    seconds_since_year_one = seconds_between(
        F.lit("0001-01-01").cast("timestamp_ntz"), F.col("received_at")
    )
    arrival = F.struct("received_at", "load_id")
    periods_df = (
        loads_df.filter(F.col("sender").isNotNull())
        .groupBy(
            "sender", F.floor(seconds_since_year_one / period_seconds).alias("period")
        )
        .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
    )

    def write_batch(draft: Draft, all_periods_df: DataFrame, _stream_id: str) -> None:
        sender_window = Window.partitionBy("sender").orderBy("period")
        start = F.col("last.received_at")
        end = F.col("next.received_at")
        gaps_df = (
            all_periods_df.withColumn("next", F.lead("first").over(sender_window))
            .filter(end - start > F.lit(max_gap))
            .select(
                "sender",
                F.col("last.load_id").alias("last_load_id"),
                F.col("next.load_id").alias("next_load_id"),
                seconds_between(start, end).alias("silent_seconds"),
            )
        )
        DELIVERY_GAPS.overwrite(draft, gaps_df)

    # State is only valid for one window length, so each length gets its own checkpoint.
    stream_name = f"{DELIVERY_GAPS.name}_{period_seconds}s"
    return start_stream(
        periods_df, location, stream_name, write_batch, interval, "complete"
    )


def _count_duplicates(row_count: Column) -> Column:
    """Return how many of an id's rows are rejected as duplicates: all, or 0 if the id is unique."""
    return F.when(row_count > 1, row_count).otherwise(0)
