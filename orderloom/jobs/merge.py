"""Merge validated rows into the order and reject tables.

Functions that take a `Draft` are steps that a job combines into one commit. Functions that take a
location are complete, atomic jobs: if one fails, readers still see the previous snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from orderloom.jobs.derived import DerivedTable
from orderloom.jobs.views import committing
from orderloom.operators.joins import prefilter_for_join
from orderloom.operators.upsert import (
    latest_rejects,
    latest_updates,
    filter_stale_updates,
    matched_orders,
)
from orderloom.operators.validation import accepted_orders, check_rows, rejected_rows
from orderloom.schemas import schema_of
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.snapshots import Draft, Snapshot
from orderloom.sources.warehouse import ORDERS, REJECTS, open_warehouse, read_orders

ACCEPTED = "accepted_orders"
QUARANTINE = "quarantine"


def write_orders(
    draft: Draft,
    updates: DataFrame,
    derived: Sequence[DerivedTable] = (),
    stream_id: str | None = None,
    is_duplicate_candidate: Column | None = None,
) -> DataFrame:
    """Upsert the latest update for each order and refresh the `derived` tables.

    Updates overwrite existing rows, so replaying an old file reverts later corrections. Within a
    stream, however, rows can arrive out of order: with a `stream_id`, an update is dropped if that
    stream has already written the order from the same or a later load, regardless of later writers.
    `is_duplicate_candidate` is passed to `latest_updates`.

    Returns the distinct order ids of the updates, read back from storage.
    """
    current_tables = [table for table in derived if table.is_current(draft)]
    orders_before = read_orders(draft) if current_tables else None

    if stream_id is None:
        latest = added = ORDERS.replace(
            draft, latest_updates(updates, is_duplicate_candidate)
        )
    else:
        latest = incoming = materialize(latest_updates(updates, is_duplicate_candidate))
        stream_loads = stream_loads_table(stream_id)
        if stream_loads.name in draft:
            incoming = materialize(
                filter_stale_updates(latest, stream_loads.rows_on_file(draft))
            )
        stream_loads.replace(draft, incoming)
        added = ORDERS.replace(draft, incoming)

    if current_tables:
        replaced = matched_orders(
            prefilter_for_join(orders_before, added, "order_id"), added
        )
        removed = materialize(replaced) if len(current_tables) > 1 else replaced
    for table in derived:
        if table in current_tables:
            table.correct(draft, added, removed)
        else:
            table.build(draft)
    return latest.select("order_id")


def stream_loads_table(stream_id: str) -> KeyedTable:
    """Return the table that tracks the highest `load_id` a stream has written for each order."""
    schema = schema_of(order_id=StringType(), load_id=LongType())
    return KeyedTable(f"loads_of_{stream_id}", schema, ("order_id",), bucketed=True)


def write_rejects(draft: Draft, rejected: DataFrame, loads: DataFrame) -> None:
    """Replace the stored rejects of every batch in `loads`, even if the batch now has none."""
    REJECTS.replace(draft, latest_rejects(rejected, loads), keys=loads)


def upsert_orders(
    updates: DataFrame,
    location: str,
    derived: Sequence[DerivedTable] = (),
    compact: bool = False,
) -> Snapshot:
    """Upsert validated loads into the order table. `compact` leaves one plain Parquet folder."""
    with scratch_scope(), committing(Draft(updates.sparkSession, location)) as draft:
        if compact:
            ORDERS.merge(draft, latest_updates(updates))
            for table in derived:
                table.build(draft)
        else:
            write_orders(draft, updates, derived)
    return draft


def replace_rejects(
    raw: DataFrame, loads: DataFrame, location: str, compact: bool = False
) -> Snapshot:
    """Revalidate the rows of the given loads and replace their batches' stored rejects."""
    with scratch_scope(), committing(Draft(raw.sparkSession, location)) as draft:
        write_rejects(draft, rejected_rows(check_rows(raw)), loads)
        if compact:
            REJECTS.merge(draft)
    return draft


def split_rows(raw: DataFrame, loads: DataFrame, location: str) -> Snapshot:
    """Write valid rows to `ACCEPTED`, ready to upsert, and invalid rows to `QUARANTINE`."""
    batches = loads.select("load_id", "batch_id")
    with scratch_scope(), Draft(raw.sparkSession, location) as draft:
        validated = materialize(check_rows(raw).join(batches, "load_id", "left"))
        draft.write(ACCEPTED, accepted_orders(validated))
        draft.write(QUARANTINE, rejected_rows(validated))
    return draft


def build_derived_tables(
    spark: SparkSession, location: str, derived: Sequence[DerivedTable]
) -> Snapshot:
    """Build the derived tables that are missing or stale relative to the order table."""
    snapshot = Snapshot(spark, location)
    stale_tables = [table for table in derived if not table.is_current(snapshot)]
    if not stale_tables:
        return snapshot
    with Draft(spark, location) as draft:
        for table in stale_tables:
            table.build(draft)
    return draft


def compact_tables(spark: SparkSession, location: str) -> Snapshot:
    """Merge all pending changes into the order and reject tables so later reads avoid a join."""
    open_warehouse(spark, location)
    with committing(Draft(spark, location)) as draft:
        ORDERS.merge(draft)
        REJECTS.merge(draft)
    return draft
