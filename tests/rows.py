"""Builders for small test datasets. All names and numbers are synthetic."""

from collections.abc import Callable, Collection, Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.jobs import stages
from tillhouse.jobs.lake import Lake
from tillhouse.jobs.marts import MARTS
from tillhouse.plans import bronze, gold, silver
from tillhouse.schemas import FEED, LINE
from tillhouse.sources.tables import TABLES

CSV_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)


def to_datetime(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def line(
    invoice: str | None = "100",
    stock_code: str | None = "A",
    quantity: int | None = 1,
    price: str | None = "2.00",
    *,
    date: str | datetime | None = "2011-03-04 10:15",
    customer: int | None = 1,
    description: str | None = "OAK TRAY",
    country: str | None = "Norvessa",
) -> dict:
    """Build an invoice line. The default values pass all cleaning rules."""
    values = [
        invoice,
        stock_code,
        description,
        quantity,
        to_datetime(date),
        price and Decimal(price),
        customer,
        country,
    ]
    return dict(zip(LINE.fieldNames(), values))


def delivered(
    row: dict, received_at: str | datetime = "2012-01-01 12:00", delivery_id: int = 1
) -> dict:
    return {"delivery_id": delivery_id, "received_at": to_datetime(received_at), **row}


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str = LINE
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_df(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return bronze.with_month(make_df(spark, lines))


def make_gold_df(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Clean the invoice lines and add the feature columns used by marts and reports."""
    return gold.with_amounts(silver.clean(make_df(spark, lines)))


def feed(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return make_df(spark, map(delivered, lines), FEED)


def build_lake(
    spark: SparkSession,
    directory: Path,
    lines: Iterable[dict],
    marts: Collection[str] = MARTS,
    max_quantity: int = silver.MAX_QUANTITY,
) -> Lake:
    """Build a lake containing the Silver layer and the given marts."""
    lake = Lake(spark, str(directory))
    silver_result = stages.replace_silver(lake, make_df(spark, lines), max_quantity)
    stages.write_marts(lake, gold.with_amounts(silver_result.rows), marts)
    return lake


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression for each value and return the results in input order."""
    df = make_df(spark, ((value,) for value in values), f"value {data_type}")
    return [row[0] for row in df.select(expression(df.value)).collect()]


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    records = map(tuple, rows.select(*(columns or ["*"])).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def write_tables(directory: Path, **rows: list) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), directory / f"{name}.parquet"
        )
    return str(directory)


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of each data file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
    }


def corrupt_parquet_rows(path: Path) -> None:
    """Zero out a Parquet file's row data but keep its footer, so only scans that skip the data succeed."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    path.with_name(f".{path.name}.crc").unlink()
