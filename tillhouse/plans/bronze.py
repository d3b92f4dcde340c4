"""Bronze layer: parse raw CSV exports into typed invoice lines and check the exports' data quality.

Parsing and validation take a DataFrame with a `csv_line` column and pass its other columns through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.csv_fields import (
    INTEGER_PATTERN,
    is_record,
    split_fields,
    cast_fields,
)
from tillhouse.functions.dates import month_columns
from tillhouse.functions.text import full_match
from tillhouse.operators.expand import with_pushdown_barrier
from tillhouse.schemas import LINE_COLUMNS

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
INFERRED_TYPES = ["int", "bigint", "double", "string"]


def with_month(lines: DataFrame) -> DataFrame:
    """Add the `year` and `month` partition columns."""
    return lines.withColumns(month_columns("invoice_date"))


def parse_exports(
    export_lines: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse each CSV record into a Bronze row. Fields that fail to cast become null; the row is kept.

    Dates must match M/d/yy H:mm or one of the additional `date_formats`.
    """
    parsed = _split_records(export_lines).withColumns(
        cast_fields(col("fields"), date_formats)
    )
    return with_month(parsed.drop("csv_line", "fields"))


def find_malformed_lines(export_lines: DataFrame) -> DataFrame:
    """Return records that fail to parse, with a `reason`: 'field_count' or the first invalid column."""
    fields = col("fields")
    cast_errors = [
        when(fields[name].isNotNull() & value.isNull(), name)
        for name, value in cast_fields(fields).items()
    ]
    reason = coalesce(
        when(fields["misshapen"].isNotNull(), "field_count"), *cast_errors
    )
    return (
        _split_records(export_lines)
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .drop("fields")
    )


def infer_types(export_lines: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the empty values for each field in each file."""
    values = [col("fields")[name] for name in LINE_COLUMNS]
    field_stats = [
        struct(
            coalesce(
                get(lit(INFERRED_TYPES), F.max(_narrowest_type_index(value))),
                lit("string"),
            ).alias("type"),
            count_if(value.isNull()).alias("empty"),
        )
        for value in values
    ]
    return (
        _split_records(export_lines)
        .groupBy("file_name")
        .agg(array(*field_stats).alias("findings"))
        .select("file_name", posexplode("findings").alias("index", "finding"))
        .select(
            "file_name",
            (col("index") + 1).alias("field_number"),
            col("finding.type").alias("inferred_type"),
            col("finding.empty").alias("empty_values"),
        )
    )


def _split_records(export_lines: DataFrame) -> DataFrame:
    line = col("csv_line")
    return with_pushdown_barrier(
        export_lines.filter(is_record(line)), "fields", split_fields(line)
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the `INFERRED_TYPES` index of the narrowest type for `value`, or null if it is empty."""
    int_type_index = when(value.try_cast("int").isNotNull(), 0).when(
        value.try_cast("bigint").isNotNull(), 1
    )
    return (
        when(full_match(value, INTEGER_PATTERN), int_type_index.otherwise(2))
        .when(full_match(value, rf"{INTEGER_PATTERN}\.[0-9]+"), 2)
        .when(value.isNotNull(), 3)
    )
