"""Explicit schemas for every table that the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

UNIT_MONEY = DecimalType(12, 2)
TOTAL_MONEY = DecimalType(38, 2)

# Columns required in every source file's header, with their storage types.
_ORDER_TYPES = {
    "order_id": StringType(),
    "order_date": DateType(),
    "store_id": StringType(),
    "product_id": StringType(),
    "category": StringType(),
    "quantity": IntegerType(),
    "unit_price": UNIT_MONEY,
    "unit_cost": UNIT_MONEY,
    "inventory_on_hand": IntegerType(),
    "reorder_level": IntegerType(),
    "fulfillment_days": IntegerType(),
}

ORDER_COLUMNS = tuple(_ORDER_TYPES)
TEXT_COLUMNS = tuple(
    name for name, dtype in _ORDER_TYPES.items() if dtype == StringType()
)
INTEGER_COLUMNS = tuple(
    name for name, dtype in _ORDER_TYPES.items() if dtype == IntegerType()
)
MONEY_COLUMNS = tuple(
    name for name, dtype in _ORDER_TYPES.items() if dtype == UNIT_MONEY
)
VALUE_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "order_id")
STORED_COLUMNS = ("batch_id", *ORDER_COLUMNS)

# Stock is tracked per store and product. The library calls this composite key a pair.
STORE_PRODUCT_KEY = ("store_id", "product_id")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Arrival timestamps are UTC stored without a time zone, so the session time zone never shifts them.
_DELIVERY_FIELDS = {
    "sender": StringType(),
    "file_name": StringType(),
    "received_at": TimestampNTZType(),
}

FACT_ORDERS = schema_of(batch_id=StringType(), **_ORDER_TYPES)
QUALITY_REJECTS = schema_of(
    batch_id=StringType(), order_id=StringType(), reasons=StringType()
)
ORDER_FILES = schema_of(file_id=LongType(), **_DELIVERY_FIELDS, file_bytes=BinaryType())
ORDER_LOADS = schema_of(load_id=LongType(), batch_id=StringType(), **_DELIVERY_FIELDS)
ORDER_ROWS = schema_of(
    load_id=LongType(),
    line_no=LongType(),
    **dict.fromkeys(ORDER_COLUMNS, StringType()),
    extra_cells=ArrayType(StringType()),
)
ORDER_UPDATES = schema_of(
    load_id=LongType(),
    received_at=TimestampNTZType(),
    batch_id=StringType(),
    **_ORDER_TYPES,
)

TABLES = {
    "fact_orders": FACT_ORDERS,
    "quality_rejects": QUALITY_REJECTS,
    "order_files": ORDER_FILES,
    "order_loads": ORDER_LOADS,
    "order_rows": ORDER_ROWS,
    "order_updates": ORDER_UPDATES,
}
