"""Group loads that share orders, directly or transitively, and so must be replayed in order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_summary
from orderloom.operators.ordering import numbered
from orderloom.sources.scratch import materialize


def overlapping_load_groups(updates: DataFrame) -> DataFrame:
    """Return each load's group id (the group's smallest load id), group size and replay order."""
    order_loads = updates.select("order_id", "load_id").distinct()
    shared_orders = (
        order_loads.groupBy("order_id")
        .agg(F.min("load_id").alias("first"), F.max("load_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    # An edge from each of an order's loads to its first load connects them without all-pairs edges.
    edges = join_summary(order_loads, shared_orders, ["order_id"]).select(
        F.col("load_id").alias("node"), F.col("first").alias("neighbour")
    )
    components = connected_components(edges).withColumnRenamed("node", "load_id")
    loads = materialize(
        order_loads.select("load_id")
        .distinct()
        .join(components, "load_id", "left")
        .select("load_id", F.coalesce("root", "load_id").alias("group_id"))
    )
    group_sizes = loads.groupBy("group_id").agg(F.count("*").alias("group_size"))
    numbered_loads = numbered(loads, "replay_no", ["load_id"], by=["group_id"])
    return join_summary(numbered_loads, group_sizes, ["group_id"]).select(
        "load_id", "group_id", "group_size", "replay_no"
    )
