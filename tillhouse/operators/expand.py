"""Helpers for exploding rows and preventing Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, least, lit, sequence

from tillhouse.operators.placement import repartition_for_compute

PAGE_ROWS = 50_000


def explode_range(
    df: DataFrame, end: Column, output_col: str, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Repeat each row with `output_col` running from 1 to `end` inclusive; rows with `end` below 1 are dropped.

    Each range is first split into pages, which are repartitioned so that no single task builds a huge
    array or emits a huge group.
    """
    end = end.cast("long")
    page_starts = sequence(lit(1).cast("long"), end, lit(page_rows).cast("long"))
    pages = df.filter(end >= 1).withColumn("_start", explode(page_starts))
    page_values = sequence("_start", least(end, col("_start") + (page_rows - 1)))
    return (
        repartition_for_compute(pages, *pages.columns)
        .withColumn(output_col, explode(page_values))
        .drop("_start")
    )


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed string, and block predicate pushdown through it.

    Spark inlines a regular column's expression into every filter that references it. It cannot inline
    the output of a generator, so the expression is wrapped in a single-element explode.
    """
    return df.withColumn(output_col, explode(array(expr)))
