"""Register the tables and reports as temporary views for ad hoc SQL and dashboards.

The publishing session can query `reorder_queue`, and any session in the same application can query
`global_temp.reorder_queue`. Views over a table location are refreshed after every batch or
streaming load that this application commits to that location.
"""

import contextlib
import threading
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import report
from orderloom.sources.snapshots import Draft, Snapshot
from orderloom.sources.warehouse import (
    LOAD_LOG,
    read_load_log,
    read_orders,
    read_rejects,
)


class _ViewRegistration(NamedTuple):
    pairs: DataFrame
    names: list[str]
    location: str | None


# Keyed by (application id, prefix).
_view_registry: dict[tuple[str, str], _ViewRegistration] = {}
_lock = threading.RLock()


def register_views(orders: DataFrame, rejects: DataFrame, prefix: str = "") -> None:
    """Create or replace the five views over these DataFrames. The views are evaluated lazily."""
    _register({"fact_orders": orders, "quality_rejects": rejects}, prefix, None)


def publish_views(snapshot: Snapshot, prefix: str = "") -> None:
    """Point the five views and `load_log` at stored tables, and keep them current.

    A `prefix` goes before every name, so that several locations can be published side by side.
    """
    readers = {
        "fact_orders": read_orders,
        "quality_rejects": read_rejects,
        LOAD_LOG: read_load_log,
    }
    _register(
        {name: read(snapshot) for name, read in readers.items()},
        prefix,
        snapshot.location,
    )


def drop_views(spark: SparkSession, prefix: str = "") -> None:
    """Drop the views registered with this prefix, if any."""
    with _lock:
        if registration := _view_registry.pop(
            (spark.sparkContext.applicationId, prefix), None
        ):
            catalog = registration.pairs.unpersist().sparkSession.catalog
            for name in registration.names:
                catalog.dropTempView(name)
                catalog.dropGlobalTempView(name)


@contextlib.contextmanager
def committing(draft: Draft) -> Iterator[Draft]:
    """Commit the draft on exit and refresh the views published for its location."""
    with draft:
        yield draft
    app_id = draft.spark.sparkContext.applicationId
    with _lock:
        for (registered_app_id, prefix), registration in list(_view_registry.items()):
            if (registered_app_id, registration.location) == (app_id, draft.location):
                publish_views(
                    Snapshot(registration.pairs.sparkSession, draft.location), prefix
                )


def _register(
    tables: Mapping[str, DataFrame], prefix: str, location: str | None
) -> None:
    # Rescanning stored orders is cheap, but a caller's DataFrame may be expensive to recompute.
    compute_totals = report.section_totals if location else report.pair_totals
    # The three report views share one cached aggregate, computed once per registration.
    # A unique literal stops Spark from reusing that cache for other queries on the same paths.
    cache_token = F.lit(uuid.uuid4().hex)
    totals = (
        compute_totals(tables["fact_orders"])
        .withColumn("edition", cache_token)
        .persist()
    )
    views = {
        **tables,
        "operations_kpis": report.company_kpis(totals),
        "store_performance": report.ranked_stores(totals).orderBy("revenue_rank"),
        "reorder_queue": report.ranked_queue(totals).orderBy("priority"),
    }
    key = totals.sparkSession.sparkContext.applicationId, prefix
    with _lock:
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
            df.createOrReplaceGlobalTempView(prefix + name)
        if key in _view_registry:
            _view_registry[key].pairs.unpersist()
        _view_registry[key] = _ViewRegistration(
            totals, [prefix + name for name in views], location
        )
