"""A reporting star schema: a sales fact table with store, product, category and date dimensions.

Each dimension member gets a permanent surrogate key when first seen, and keeps it even if no orders
reference it anymore. A refresh therefore only appends new members and upserts changed sales.
"""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from orderloom.functions.measures import as_money, margin, revenue, sum_money
from orderloom.operators.ordering import numbered
from orderloom.operators.upsert import latest_updates
from orderloom.schemas import TOTAL_MONEY, schema_of
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.snapshots import Draft, Snapshot

# Maps each dimension, named after its order column, to its foreign key in the sales table.
DIMENSION_KEYS = {
    "store_id": "store_key",
    "product_id": "product_key",
    "category": "category_key",
    "order_date": "date_key",
}

SALES = KeyedTable(
    "sales",
    schema_of(
        order_id=StringType(),
        **dict.fromkeys(DIMENSION_KEYS.values(), LongType()),
        quantity=IntegerType(),
        revenue=TOTAL_MONEY,
        margin=TOTAL_MONEY,
        fulfillment_days=IntegerType(),
    ),
    ("order_id",),
    bucketed=True,
)

_DIMENSION_SCHEMA = schema_of(member=StringType(), member_key=LongType())


def load_star_schema(orders: DataFrame, location: str) -> Snapshot:
    """Upsert orders with unique ids into the star schema at `location`, creating it if needed."""
    with scratch_scope(), Draft(orders.sparkSession, location) as draft:
        new_members = materialize(
            _assign_new_member_keys(orders, _read_all_members(draft))
        )
        sales = orders.withColumns({"revenue": revenue(), "margin": margin()})
        for dimension, key in DIMENSION_KEYS.items():
            new_dimension_rows = new_members.filter(
                F.col("dimension") == dimension
            ).select(*_DIMENSION_SCHEMA.names)
            draft.append(dimension_table_name(dimension), new_dimension_rows)
            members = read_dimension(draft, dimension).toDF("member", key)
            sales = sales.withColumn("member", _member_column(dimension)).join(
                members, "member"
            )
        SALES.replace(draft, sales)
    return draft


def refresh_star_schema(updates: DataFrame, location: str) -> Snapshot:
    """Apply the latest update for each order to the star schema. This is idempotent."""
    with scratch_scope():
        return load_star_schema(materialize(latest_updates(updates)), location)


def compact_star_schema(spark: SparkSession, location: str) -> Snapshot:
    """Compact the sales table into one plain Parquet folder for tools that read files directly."""
    with Draft(spark, location) as draft:
        SALES.merge(draft)
    return draft


def dimension_table_name(dimension: str) -> str:
    """Return the table name for a dimension."""
    return f"dim_{dimension}"


def read_dimension(snapshot: Snapshot, dimension: str) -> DataFrame:
    """Read each `member` as a string (dates as YYYY-MM-DD) with its `member_key`."""
    return snapshot.read(dimension_table_name(dimension), _DIMENSION_SCHEMA)


def compute_member_totals(snapshot: Snapshot) -> DataFrame:
    """Return the order count, revenue and margin for every member of every dimension."""
    keys = (
        F.struct(F.lit(dimension).alias("dimension"), F.col(key).alias("member_key"))
        for dimension, key in DIMENSION_KEYS.items()
    )
    money_columns = ("revenue", "margin")
    totals = (
        SALES.read(snapshot)
        .select(F.inline(F.array(*keys)), *money_columns)
        .groupBy("dimension", "member_key")
        .agg(
            F.count("*").alias("orders"),
            *(sum_money(name).alias(name) for name in money_columns),
        )
    )
    members = _read_all_members(snapshot)
    return members.join(totals, ["dimension", "member_key"], "left").select(
        *members.columns,
        F.zeroifnull("orders").alias("orders"),
        *(as_money(F.col(name)).alias(name) for name in money_columns),
    )


def _member_column(dimension: str) -> Column:
    return F.col(dimension).cast("string")


def _read_all_members(snapshot: Snapshot) -> DataFrame:
    dimensions = (
        read_dimension(snapshot, dimension).select(
            F.lit(dimension).alias("dimension"), "*"
        )
        for dimension in DIMENSION_KEYS
    )
    return functools.reduce(DataFrame.union, dimensions)


def _assign_new_member_keys(
    orders: DataFrame, existing_members: DataFrame
) -> DataFrame:
    """Assign surrogate keys to new members in string order, after their dimension's maximum key."""
    members = (
        F.struct(
            F.lit(dimension).alias("dimension"),
            _member_column(dimension).alias("member"),
        )
        for dimension in DIMENSION_KEYS
    )
    incoming_members = orders.select(F.inline(F.array(*members))).distinct()
    new_members = materialize(
        incoming_members.join(existing_members, incoming_members.columns, "left_anti")
    )
    max_keys = existing_members.groupBy("dimension").agg(
        F.max("member_key").alias("last_key")
    )
    return (
        numbered(new_members, "number", ["member"], by=["dimension"])
        .join(F.broadcast(max_keys), "dimension", "left")
        .withColumn("member_key", F.zeroifnull("last_key") + F.col("number"))
    )
