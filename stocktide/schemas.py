"""Explicit schemas. Readers always pass one, so a warehouse id like 007 is never inferred as a number."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

NAME_LENGTH = 45
PRICE = DecimalType(10, 2)
MONEY = DecimalType(38, 2)

QUANTITIES = ("opening_stock", "receipts", "issues")
REPORTED_MEASURES = (*QUANTITIES, "unit_value")
SUMMARY_KEY = ("stock_date", "item_name")
SUMMARY_MEASURES = ("total_rec", *QUANTITIES, "closing_stock", "closing_value")
WAREHOUSE_ITEM_KEY = ("warehouse_id", "item_name")
LAKE_PARTITION_COLUMNS = ("stock_date", "warehouse_id")


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A stock date is the warehouse's local calendar date, so it has no time zone.
LEDGER = build_schema(
    id=LongType(),
    stock_date=TimestampNTZType(),
    warehouse_id=StringType(),
    item_name=StringType(),
    opening_stock=IntegerType(),
    receipts=IntegerType(),
    issues=IntegerType(),
    unit_value=PRICE,
)

LAKE = build_schema(
    **{field.name: field.dataType for field in LEDGER} | {"stock_date": DateType()}
)

# The lake's physical column order: data columns first, then the two partition columns.
LAKE_AS_STORED = StructType(
    sorted(LAKE, key=lambda field: field.name in LAKE_PARTITION_COLUMNS)
)

# Rows with ids local to each warehouse's database. A later copy of a row has a higher `row_no`.
LOCAL_ROWS = StructType(
    [*build_schema(row_no=LongType(), local_id=IntegerType()), *LAKE[1:]]
)

# A lake written by an external system, with upper-case column names and 32-bit ids.
FOREIGN_LAKE = build_schema(
    **{field.name.upper(): field.dataType for field in LAKE_AS_STORED}
    | {"ID": IntegerType()}
)

CHANGES = StructType(
    [
        *build_schema(
            change_id=LongType(), changed_at=TimestampNTZType(), op=StringType()
        ),
        *LEDGER,
    ]
)

SUMMARY = build_schema(
    stock_date=DateType(),
    item_name=StringType(),
    total_rec=LongType(),
    opening_stock=LongType(),
    receipts=LongType(),
    issues=LongType(),
    closing_stock=LongType(),
    closing_value=MONEY,
)

CENTRAL = build_schema(
    id=LongType(),
    stock_date=TimestampNTZType(),
    item_name=StringType(),
    total_rec=IntegerType(),
    opening_stock=IntegerType(),
    receipts=IntegerType(),
    issues=IntegerType(),
    closing_stock=IntegerType(),
    closing_value=PRICE,
)

LINES = build_schema(line_id=LongType(), file_name=StringType(), line_text=StringType())

PRICE_LIST = build_schema(
    item_name=StringType(),
    unit_value=PRICE,
    category=StringType(),
    replaced_by=StringType(),
)

SITES = build_schema(
    warehouse_id=StringType(),
    region_name=StringType(),
    country=StringType(),
    supplied_by=StringType(),
    is_online=BooleanType(),
)

# Visit timestamps are instants; values stored without a time zone are read as UTC.
VISITS = build_schema(
    visit_id=LongType(),
    visitor_id=LongType(),
    visited_at=TimestampType(),
    received_at=TimestampType(),
    last_action=StringType(),
    duration=IntegerType(),
    page_path=StringType(),
)

# The published visit statistics. `interval_timestamp` is the start of the hourly window in UTC.
VISIT_STATS = build_schema(
    id=LongType(),
    interval_timestamp=TimestampNTZType(),
    last_action=StringType(),
    duration=IntegerType(),
)
