"""Simulate a crash to verify that interrupted loads are safe on a given file system."""

import contextlib
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.ingest import load_files
from orderloom.operators.kpis import headline_metrics
from orderloom.operators.ordering import numbered
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.warehouse import read_orders, read_rejects


class _SimulatedCrash(Exception):
    """Raised to simulate a crash during a load."""


def simulate_crash_recovery(files: DataFrame, location: str) -> DataFrame:
    """Load files in two runs, interrupt the second, and return snapshot metrics for each stage.

    The stages are 'first_run' (the first half of the files), 'stopped' (the second run failed
    between its two table writes), 'restarted' (retried without cleanup) and 'repeated' (run once
    more). The metrics of the first two stages must match, as must those of the last two.
    """
    spark = files.sparkSession
    first_half, second_half = _split_files_in_half(files)
    snapshots = {}

    load_files(first_half, location)
    snapshots["first_run"] = Snapshot(spark, location)

    with contextlib.suppress(_SimulatedCrash):
        load_files(second_half, location, on_written=_raise_simulated_crash)
    snapshots["stopped"] = Snapshot(spark, location)

    for stage in ("restarted", "repeated"):
        load_files(second_half, location)
        snapshots[stage] = Snapshot(spark, location)

    return functools.reduce(
        DataFrame.unionByName,
        (_compute_stage_metrics(*item) for item in snapshots.items()),
    )


def _raise_simulated_crash(table: str) -> None:
    raise _SimulatedCrash(f"Stopped after writing {table}")


def _split_files_in_half(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    file_ids = files.select("file_id")
    ranked_ids = numbered(file_ids, "position", ["file_id"])
    split_row = ranked_ids.filter(
        F.col("position") == file_ids.count() // 2 + 1
    ).first()
    is_second_half = F.col("file_id") >= split_row.file_id if split_row else F.lit(True)
    return files.filter(~is_second_half), files.filter(is_second_half)


def _compute_stage_metrics(stage: str, snapshot: Snapshot) -> DataFrame:
    return headline_metrics(read_orders(snapshot), read_rejects(snapshot)).select(
        F.lit(stage).alias("stage"),
        "orders",
        "gross_revenue",
        "gross_margin",
        "rejected_records",
    )
