"""Roll back bad batches from the order table and restore the rows they overwrote."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import as_money, revenue
from orderloom.jobs.views import committing
from orderloom.operators.joins import join_summary, with_keys
from orderloom.operators.upsert import latest_updates, retained_orders, matched_orders
from orderloom.schemas import STORED_COLUMNS
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.snapshots import Draft
from orderloom.sources.warehouse import ORDERS, open_warehouse, read_orders

LAST_WITHDRAWAL = "last_withdrawal"


def roll_back_batches(
    batch_ids: Iterable[str] | DataFrame,
    originals: DataFrame,
    updates: DataFrame,
    location: str,
) -> DataFrame:
    """Revert the given batches' updates to the order table and return a change report.

    Assumes the table is the result of applying `updates` to `originals`. An order whose latest
    update is rolled back reverts to its latest remaining update, or else to its original row, and
    is deleted if it has neither. Orders since overwritten by another batch are left unchanged, so
    the rollback is idempotent.

    Returns the `withdrawn_batch_id`, `action` ('restored' or 'removed'), `restored_batch_id` and
    `revenue_change` for each affected `order_id`. The report is committed with the rollback.
    """
    spark = updates.sparkSession
    open_warehouse(spark, location)
    if not isinstance(batch_ids, DataFrame):
        batch_ids = spark.createDataFrame(
            [(batch_id,) for batch_id in batch_ids], "batch_id string"
        )

    with scratch_scope(), committing(Draft(spark, location)) as draft:
        rollback_batches = materialize(batch_ids.select("batch_id").distinct())
        updates_to_revert = join_summary(
            latest_updates(updates), rollback_batches, ["batch_id"], "left_semi"
        )
        candidate_keys = materialize(updates_to_revert.select("order_id", "batch_id"))
        affected = materialize(
            with_keys(read_orders(draft), candidate_keys, candidate_keys.columns)
        )

        valid_updates = join_summary(
            matched_orders(updates, affected),
            rollback_batches,
            ["batch_id"],
            "left_anti",
        )
        latest_valid = materialize(
            latest_updates(valid_updates).select(*STORED_COLUMNS)
        )
        fallback_originals = retained_orders(
            matched_orders(originals, affected), latest_valid
        )
        restored = ORDERS.replace(
            draft, latest_valid.unionByName(fallback_originals), keys=affected
        )
        return draft.write(LAST_WITHDRAWAL, _changes(affected, restored))


def _changes(affected: DataFrame, restored: DataFrame) -> DataFrame:
    def select_revenue(orders: DataFrame, *aliases: str) -> DataFrame:
        return orders.select("order_id", "batch_id", revenue()).toDF(
            "order_id", *aliases
        )

    before = select_revenue(affected, "withdrawn_batch_id", "before")
    return before.join(
        select_revenue(restored, "restored_batch_id", "after"), "order_id", "left"
    ).select(
        "order_id",
        "withdrawn_batch_id",
        F.when(F.col("after").isNull(), "removed")
        .otherwise("restored")
        .alias("action"),
        "restored_batch_id",
        as_money(F.zeroifnull("after") - F.col("before")).alias("revenue_change"),
    )
