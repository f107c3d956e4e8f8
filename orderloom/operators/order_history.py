"""Rebuild order history, which the upsert does not retain, from stored orders and their updates.

An order's states are its stored row, if it has one, followed by its updates in load order. All
loads are processed in one pass by pairing each state with the previous one. That step uses sliced
windows to handle skew, because a placeholder id can occur in every load.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.measures import as_money, revenue
from orderloom.operators.joins import join_summary, build_bloom_filter_if_large
from orderloom.operators.kpis import (
    MEASURED_COLUMNS,
    TOTALS,
    roll_up_totals,
    kpi_columns,
    order_contributions,
)
from orderloom.operators.ordering import (
    with_numbered_intervals,
    with_running_sums,
    with_previous,
)
from orderloom.operators.upsert import retained_orders, matched_orders
from orderloom.schemas import STORED_COLUMNS, VALUE_COLUMNS
from orderloom.sources.scratch import discard, materialize

# Orders with more updates than this are hot keys, and are versioned across several tasks.
MAX_UNSLICED_UPDATES = 1000


def deduplicate_updates(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the load id, order id and given columns from the updates and drop duplicate rows."""
    return materialize(updates.select("load_id", "order_id", *columns).distinct())


def order_states(orders: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the incoming states with the matching stored orders, whose `load_id` is null."""
    columns = [name for name in incoming.columns if name != "load_id"]
    stored = materialize(matched_orders(orders, incoming).select(*columns))
    return incoming.unionByName(stored, allowMissingColumns=True)


def with_previous_state(states: DataFrame) -> DataFrame:
    """Add the order's preceding state as `previous`, which is null for its first state."""
    return with_previous(states, "previous", ["load_id"], by=["order_id"])


def is_update() -> Column:
    """Return whether a state comes from a load rather than the stored table."""
    return F.col("load_id").isNotNull()


def is_correction() -> Column:
    """Return whether a state has a previous state and differs from it in any value column."""
    previous_values = F.struct(*(f"previous.{name}" for name in VALUE_COLUMNS))
    return F.col("previous").isNotNull() & (F.struct(*VALUE_COLUMNS) != previous_values)


def revenue_change() -> Column:
    """Return a state's revenue minus that of the previous state, if any."""
    previous_revenue = F.col("previous.quantity") * F.col("previous.unit_price")
    return as_money(revenue() - F.coalesce(previous_revenue, F.lit(0)))


def totals_after_loads(
    orders: DataFrame,
    incoming: DataFrame,
    affected_ids: DataFrame,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Compute the `TOTALS` of the whole order table as of each load.

    No load is replayed. Each incoming state contributes its delta from the previous state, and the
    deltas are accumulated on top of the stored totals.

    `incoming` must include the `MEASURED_COLUMNS`. `affected_ids` holds its distinct order ids,
    read from files so that Spark has size statistics for them. `loads` can list additional loads
    that change nothing.
    """

    def pre_aggregate(totals: DataFrame, keep_id: Column) -> DataFrame:
        group_key = F.when(keep_id, F.col("order_id"))
        return roll_up_totals(totals.withColumn("order_id", group_key), ["order_id"])

    # One scan yields a state for each affected order and one combined state for all the others.
    # Most unaffected orders are aggregated map-side, so they never reach the join.
    stored = orders.withColumns(order_contributions())
    lookup = affected_ids.withColumn("hit", F.lit(True))
    if (
        may_be_affected := build_bloom_filter_if_large(affected_ids, ["order_id"])
    ) is not None:
        stored = pre_aggregate(stored, keep_id=may_be_affected)
        lookup = lookup.hint("merge")
    stored = pre_aggregate(
        stored.join(lookup, "order_id", "left"), keep_id=F.col("hit")
    )
    contributions = incoming.withColumns(order_contributions()).select(
        "load_id", "order_id", *TOTALS
    )
    states = materialize(contributions.unionByName(stored, allowMissingColumns=True))
    delta_columns = (
        (F.col(name) - F.zeroifnull(f"previous.{name}")).alias(name) for name in TOTALS
    )
    deltas = with_previous_state(states).select("load_id", *delta_columns)
    if loads is not None:
        deltas = deltas.unionByName(loads.select("load_id"), allowMissingColumns=True)

    # Stored states have a null load id, so their totals sort first and seed the running sums.
    load_deltas = materialize(roll_up_totals(deltas, ["load_id"]))
    discard(states)
    running_totals = with_running_sums(
        load_deltas, {f"{name}_after": F.col(name) for name in TOTALS}, ["load_id"]
    )
    return running_totals.filter(is_update()).select(
        "load_id", *(F.col(f"{name}_after").alias(name) for name in TOTALS)
    )


def kpi_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the company KPIs after each load."""
    incoming = deduplicate_updates(updates, MEASURED_COLUMNS)
    affected_ids = materialize(incoming.select("order_id").distinct())
    totals = totals_after_loads(orders, incoming, affected_ids)
    discard(incoming, affected_ids)
    return totals.select("load_id", *kpi_columns())


def order_change_log(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per value changed by a load, with the old and new values as strings."""
    transitions = with_previous_state(
        order_states(orders, deduplicate_updates(updates, VALUE_COLUMNS))
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"previous.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in VALUE_COLUMNS
    ]
    return (
        transitions.filter(is_correction())
        .select("load_id", "order_id", F.inline(F.array(*comparisons)))
        .filter(F.col("old_value") != F.col("new_value"))
    )


def order_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every order, with validity ranges expressed as load ids.

    Resending the same values creates no new version. `from_load_id` is null for a stored row and
    `to_load_id` for the current version. Orders without updates bypass all windows, and only
    hot keys use sliced windows.
    """
    states = order_states(orders, updates.select("load_id", *STORED_COLUMNS))
    counts = updates.groupBy(F.col("order_id").alias("busy_id")).count()
    hot_keys = materialize(
        counts.filter(F.col("count") > MAX_UNSLICED_UPDATES).select("busy_id")
    )
    is_hot_key = F.col("order_id").eqNullSafe(F.col("busy_id"))
    versions = _unsliced_versions(states.join(hot_keys, is_hot_key, "left_anti"))
    if not hot_keys.isEmpty():
        versions = versions.unionByName(
            _sliced_versions(states.join(hot_keys, is_hot_key, "left_semi"))
        )
    unaffected = retained_orders(orders, updates).withColumn("version_no", F.lit(1))
    return versions.unionByName(unaffected, allowMissingColumns=True).select(
        "version_no",
        F.col("load_id").alias("from_load_id"),
        # Rows with a null order id do not supersede each other.
        F.when(F.col("order_id").isNotNull(), F.col("to_load_id")).alias("to_load_id"),
        *STORED_COLUMNS,
    )


def orders_as_of(versions: DataFrame, load_id: int | None) -> DataFrame:
    """Return a snapshot of `order_versions` just after `load_id`, or before all loads if None.

    The batch id is the one that created the version, not that of a later resend of the same values.
    """
    start = F.col("from_load_id")
    end = F.col("to_load_id")
    as_of = F.lit(load_id).cast("bigint")
    is_valid = (start.isNull() | (start <= as_of)) & (
        end.isNull() | as_of.isNull() | (end > as_of)
    )
    return versions.filter(is_valid).select("version_no", *STORED_COLUMNS)


def reverted_corrections(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Find updates that revert an order to an earlier state, e.g. when an old file is resent."""
    states = order_states(
        orders, deduplicate_updates(updates, ("batch_id", *VALUE_COLUMNS))
    )
    # A revert needs at least three states (A -> B -> A), which few orders have.
    candidates = states.groupBy("order_id").count().filter(F.col("count") >= 3)
    states = materialize(join_summary(states, candidates, ["order_id"], "left_semi"))

    corrections = with_previous_state(states).filter(is_correction())
    reversals = _with_recurrence_flag(
        corrections, states, VALUE_COLUMNS, "recurs"
    ).filter("recurs")
    return _with_recurrence_flag(reversals, states, ["batch_id"], "is_resend").select(
        "load_id",
        "order_id",
        "batch_id",
        F.col("previous.batch_id").alias("undone_batch_id"),
        "is_resend",
        revenue_change().alias("revenue_change"),
    )


def _unsliced_versions(states: DataFrame) -> DataFrame:
    """Build versions in one shuffle. Duplicates are adjacent, so only the first can start one."""
    window = Window.partitionBy("order_id").orderBy(
        "load_id", *VALUE_COLUMNS, "batch_id"
    )
    row_number = F.row_number().over(window)
    previous = F.struct(
        *(F.lag(name).over(window).alias(name) for name in VALUE_COLUMNS)
    )
    starts = _filter_version_starts(
        states.withColumn("previous", F.when(row_number > 1, previous))
    )
    return starts.withColumns(
        {
            "version_no": row_number.cast("bigint"),
            "to_load_id": F.lead("load_id").over(window),
        }
    )


def _sliced_versions(states: DataFrame) -> DataFrame:
    """Build versions for orders with any number of states, in three shuffles."""
    starts = materialize(
        _filter_version_starts(with_previous_state(materialize(states.distinct())))
    )
    return with_numbered_intervals(
        starts, "version_no", "load_id", "to_load_id", by=["order_id"]
    )


def _filter_version_starts(transitions: DataFrame) -> DataFrame:
    return transitions.filter(F.col("previous").isNull() | is_correction()).drop(
        "previous"
    )


def _with_recurrence_flag(
    transitions: DataFrame, states: DataFrame, columns: Sequence[str], flag_name: str
) -> DataFrame:
    """Flag transitions whose values in `columns` match an earlier state of the same order."""
    join_keys = ["order_id", *columns]
    repeated_values = (
        states.groupBy(*join_keys)
        .agg(
            F.count("*").alias("states"),
            F.bool_or(~is_update()).alias("was_stored"),
            F.min("load_id").alias("first_load_id"),
        )
        .filter(F.col("states") > 1)
    )
    seen_before = F.col("was_stored") | (F.col("first_load_id") < F.col("load_id"))
    return join_summary(transitions, repeated_values, join_keys, "left").select(
        *transitions.columns, F.coalesce(seen_before, F.lit(False)).alias(flag_name)
    )
