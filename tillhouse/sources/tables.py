"""Input tables, each stored as a `NAME.parquet` file or directory under a common data directory."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse import schemas

TABLES = {
    "invoice_lines": schemas.LINE,
    "invoice_feed": schemas.FEED,
    "csv_exports": schemas.EXPORT_ARCHIVE,
    "invoice_documents": schemas.DOCUMENT_DUMP,
    "batch_runs": schemas.BATCH_ATTEMPTS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "country_regions": schemas.COUNTRY_REGIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, validate_schema: bool = False
) -> DataFrame:
    """Read a table with its declared schema, optionally validating the stored schema against it first."""
    path = table_path(data_dir, name)
    if validate_schema:
        return schemas.conform_to_schema(spark.read.parquet(path), TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
