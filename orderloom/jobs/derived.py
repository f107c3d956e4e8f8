"""Materialized summaries of the order table, updated incrementally when orders change."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from orderloom.operators.inventory import inventory_position, filter_queued_pairs
from orderloom.operators.kpis import update_store_totals, store_metrics, store_totals
from orderloom.operators.position_updates import update_positions, pair_changes
from orderloom.schemas import STORE_PRODUCT_KEY, TOTAL_MONEY, schema_of
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import materialize
from orderloom.sources.snapshots import Draft, Snapshot
from orderloom.sources.warehouse import ORDERS, read_orders


class DerivedTable(ABC):
    """A materialized table derived from the order table and updated in the same commit."""

    table: KeyedTable

    @abstractmethod
    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table in its reporting schema."""

    @abstractmethod
    def build(self, draft: Draft) -> None:
        """Run a full refresh from all stored orders."""

    @abstractmethod
    def correct(self, draft: Draft, added_df: DataFrame, removed_df: DataFrame) -> None:
        """Update the table incrementally from newly written orders and the rows they replaced."""

    def is_current(self, snapshot: Snapshot) -> bool:
        """Return False if the table was never built or is stale relative to the order table."""
        return self.table.last_change(snapshot) >= max(ORDERS.last_change(snapshot), 1)


class StoreSummary(DerivedTable):
    """Per-store metrics, stored as additive totals so replaced orders can be subtracted."""

    table = KeyedTable(
        "store_totals",
        schema_of(
            store_id=StringType(),
            orders=LongType(),
            units=LongType(),
            revenue=TOTAL_MONEY,
            margin=TOTAL_MONEY,
            low_stock_lines=LongType(),
            total_days=LongType(),
        ),
        ("store_id",),
    )

    def read(self, snapshot: Snapshot) -> DataFrame:
        return store_metrics(self.table.read(snapshot))

    def build(self, draft: Draft) -> None:
        self.table.overwrite(draft, store_totals(read_orders(draft)))

    def correct(self, draft: Draft, added_df: DataFrame, removed_df: DataFrame) -> None:
        self.table.overwrite(
            draft, update_store_totals(self.table.read(draft), added_df, removed_df)
        )


class ReorderQueue(DerivedTable):
    """Unranked reorder queue, backed by the inventory positions of all store-product pairs."""

    table = KeyedTable(
        "reorder_queue",
        schema_of(
            store_id=StringType(),
            product_id=StringType(),
            category=StringType(),
            inventory_on_hand=IntegerType(),
            reorder_level=IntegerType(),
            recent_units=LongType(),
            stock_gap=IntegerType(),
        ),
        STORE_PRODUCT_KEY,
    )
    positions = KeyedTable(
        "inventory_positions",
        StructType(
            [*table.schema, *schema_of(order_id=StringType(), order_date=DateType())]
        ),
        STORE_PRODUCT_KEY,
        bucketed=True,
    )

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self.table.read(snapshot)

    def build(self, draft: Draft) -> None:
        positions_df = self.positions.overwrite(
            draft, inventory_position(read_orders(draft))
        )
        self.table.overwrite(draft, filter_queued_pairs(positions_df))

    def correct(self, draft: Draft, added_df: DataFrame, removed_df: DataFrame) -> None:
        changes_df = materialize(pair_changes(added_df, removed_df))
        updated_df = update_positions(
            self.positions.read(draft), changes_df, read_orders(draft)
        )
        written_df = self.positions.replace(draft, updated_df, keys=changes_df)
        self.table.replace(draft, filter_queued_pairs(written_df), keys=changes_df)


STORE_SUMMARY = StoreSummary()
REORDER_QUEUE = ReorderQueue()
