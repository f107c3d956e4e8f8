"""Persisted aggregates that are updated incrementally by each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import prefilter_for_join
from orderloom.operators.validation import LOAD_ORDER_KEY
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import materialize
from orderloom.sources.snapshots import Draft


def record_order_ids(draft: Draft, dataset_name: str, ids_df: DataFrame) -> DataFrame:
    """Record a micro-batch's order ids and return them with prior counts in `earlier_copies`.

    `ids_df` has one row per load and order id, with its row count in `copies`. Duplicates can
    arrive arbitrarily late, so ids never expire. They are stored in an append-only dataset because
    Spark's state store would grow unbounded on the executors. The dataset is sorted by load, so a
    micro-batch reads only the files that contain its loads.
    """
    ids_df = materialize(ids_df)
    entries_df = ids_df.select(*LOAD_ORDER_KEY, "copies")
    history_df = draft.read(dataset_name, entries_df.schema)
    draft.append(dataset_name, entries_df, order=LOAD_ORDER_KEY)
    prior_counts_df = (
        prefilter_for_join(history_df, ids_df, "load_id")
        .join(ids_df, list(LOAD_ORDER_KEY), "left_semi")
        .groupBy(*LOAD_ORDER_KEY)
        .agg(F.sum("copies").alias("earlier_copies"))
    )
    return ids_df.join(prior_counts_df, list(LOAD_ORDER_KEY), "left").fillna(
        0, ["earlier_copies"]
    )


def upsert_increments(
    draft: Draft, table: KeyedTable, increments_df: DataFrame
) -> None:
    """Add increments to the sums in a table's non-key columns, upserting only the affected keys."""
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.key
    ]
    totals_df = increments_df.groupBy(*table.key).agg(*sum_exprs)
    if table.name in draft:
        totals_df = materialize(totals_df)
        existing_df = table.read(draft).join(totals_df, list(table.key), "left_semi")
        totals_df = (
            totals_df.unionByName(existing_df).groupBy(*table.key).agg(*sum_exprs)
        )
    table.replace(draft, totals_df)
