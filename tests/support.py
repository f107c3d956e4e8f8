"""Helpers for building small test inputs and comparing results."""

import contextlib
import datetime
import math
import uuid
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.schemas import ORDER_COLUMNS, TABLES

HEADER = ",".join(ORDER_COLUMNS)
NOON = datetime.datetime(2026, 3, 2, 12)


def day(day_of_year):
    """Return the date for the given 1-based day of 2025."""
    return datetime.date(2024, 12, 31) + datetime.timedelta(days=day_of_year)


def order(order_id, **changes):
    """Build a stored order, defaulting to ample stock, 30.00 revenue and a 12.00 margin."""
    row = {
        "batch_id": "stored",
        "order_id": order_id,
        "order_date": day(100),
        "store_id": "north",
        "product_id": "kettle",
        "category": "Kitchen",
        "quantity": 3,
        "unit_price": "10.00",
        "unit_cost": "6.00",
        "inventory_on_hand": 40,
        "reorder_level": 5,
        "fulfillment_days": 2,
        **changes,
    }
    return row | {name: Decimal(row[name]) for name in ("unit_price", "unit_cost")}


def update(load_id, order_id, **changes):
    defaults = {"load_id": load_id, "batch_id": f"batch{load_id}", "received_at": NOON}
    return order(order_id, **(defaults | changes))


def cells(order_id, **changes):
    """Build the default order as raw string values, then apply `changes`."""
    defaults = order(order_id)
    return {name: str(defaults[name]) for name in ORDER_COLUMNS} | changes


def make_csv_line(order_id, **changes):
    return ",".join(cells(order_id, **changes).values())


def make_csv_bytes(*lines, header=HEADER):
    return "".join(f"{line}\n" for line in (header, *lines)).encode()


def make_file_record(file_id, content):
    return {
        "file_id": file_id,
        "file_name": "day.csv",
        "received_at": NOON,
        "file_bytes": content,
    }


def create_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), TABLES[name])


def create_orders_df(spark, *rows):
    return table(spark, "fact_orders", rows)


def create_updates_df(spark, *rows):
    return table(spark, "order_updates", rows)


def create_files_df(spark, *contents):
    return table(
        spark,
        "order_files",
        (make_file_record(*item) for item in enumerate(contents, start=1)),
    )


def write_tables(data_dir, **rows_by_table):
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(df.select(*(columns or ["*"])).collect())


def sort_rows(rows):
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return [
            (value is not None, type(value).__name__, value)
            for value in (*non_floats, *row)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floats only."""

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


@contextlib.contextmanager
def settings(spark, values):
    """Override the Spark session configuration for the duration of a `with` block."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def count_rows_read(spark, action):
    """Run `action` and count the rows its jobs read from files or the cache."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, action))


def get_stage_metrics(spark, action):
    """Run `action` and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_bytes(spark, action):
    """Return shuffle bytes written during `action`, including by its streams and other sessions."""

    def get_total_shuffle_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - initial_bytes


def get_executed_plan(df):
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
