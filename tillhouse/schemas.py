"""Schema definitions and validation for the layers and marts."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.errors import SchemaMismatchError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# The shop's local time, stored without a time zone so results don't depend on the session time zone.
TIME = TimestampNTZType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINE = record(
    invoice=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=INT,
    invoice_date=TIME,
    price=PRICE,
    customer_id=LONG,
    country=TEXT,
)
LINE_COLUMNS = LINE.fieldNames()
PRODUCT_KEY = ["stock_code", "description"]
MONTH_KEY = ["year", "month"]

FEED = record(record(delivery_id=LONG, received_at=TIME), LINE)
BRONZE = record(LINE, year=INT, month=INT)
SILVER = record(BRONZE, is_return=BOOLEAN)
# `first_received_at` is the arrival time for lines merged from the feed, and null for all other lines.
MERGED_SILVER = record(SILVER, first_received_at=TIME)
MONTHLY_GOLD = record(
    SILVER,
    revenue=AMOUNT,
    hour=INT,
    day_of_week=INT,
    day_name=TEXT,
    month_name=TEXT,
    basket_size=LONG,
)
GOLD = record(
    MONTHLY_GOLD,
    customer_total_spend=TOTAL,
    popularity_rank=LONG,
    absolute_quantity=INT,
    transaction_type=TEXT,
)

LINE_ITEM = record(
    stock_code=TEXT,
    description=TEXT,
    quantity=INT,
    price=PRICE,
    revenue=AMOUNT,
    is_return=BOOLEAN,
)
FACT_INVOICES = record(
    invoice_id=TEXT,
    customer_id=LONG,
    country=TEXT,
    invoice_date=TIME,
    year=INT,
    month=INT,
    hour=INT,
    day_name=TEXT,
    total_items=LONG,
    total_revenue=TOTAL,
    has_returns=BOOLEAN,
    line_items=ArrayType(LINE_ITEM),
)
MONTHLY_INVOICES = record(
    invoice=TEXT,
    year=INT,
    month=INT,
    customer_id=LONG,
    country=TEXT,
    invoice_date=TIME,
    hour=INT,
    day_name=TEXT,
    total_items=LONG,
    total_revenue=TOTAL,
)
DIM_CUSTOMERS = record(
    customer_id=LONG,
    country=TEXT,
    frequency=LONG,
    total_items_purchased=LONG,
    total_revenue=TOTAL,
    average_basket_value=DOUBLE,
    average_basket_size=DOUBLE,
    first_purchase_date=TIME,
    last_purchase_date=TIME,
    recency_days=INT,
    monetary=TOTAL,
    rfm_score=INT,
    customer_segment=TEXT,
)
DIM_PRODUCTS = record(
    stock_code=TEXT,
    description=TEXT,
    total_quantity_sold=LONG,
    total_revenue=TOTAL,
    total_orders=LONG,
    average_price=DOUBLE,
    total_returns=LONG,
    return_rate=DOUBLE,
    countries_sold=ArrayType(TEXT),
    country_count=INT,
    popularity_rank=LONG,
)

EXPORT_ARCHIVE = record(line_id=LONG, file_name=TEXT, csv_line=TEXT)
DOCUMENT_DUMP = record(document_id=LONG, loaded_at=TIME, json_body=TEXT)
SEARCH_REQUESTS = record(
    request_id=LONG, requested_at=TIME, search_by=TEXT, search_text=TEXT
)
COUNTRY_REGIONS = record(country=TEXT, country_code=TEXT, sales_region=TEXT)

BATCH_COUNTS = record(
    records_extracted=LONG,
    records_cleaned=LONG,
    records_removed=LONG,
    records_loaded=LONG,
)
BATCH_TIMES = record(
    extract_time=DOUBLE,
    clean_time=DOUBLE,
    feature_time=DOUBLE,
    load_time=DOUBLE,
    total_time=DOUBLE,
)
BATCH_ATTEMPTS = record(
    record(
        run_id=LONG,
        batch_number=INT,
        batch_year=INT,
        batch_month=INT,
        started_at=TIME,
        outcome=TEXT,
    ),
    BATCH_COUNTS,
    BATCH_TIMES,
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order. Raise `SchemaMismatchError` on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df if df.columns == schema.fieldNames() else df.select(*schema.fieldNames())
