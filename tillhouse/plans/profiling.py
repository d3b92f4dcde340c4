"""Data profiling for a layer: record counts, null counts and data quality metrics."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stddev_samp,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import sum_or_zero
from tillhouse.plans.silver import (
    clean,
    pre_dedup_rules,
    is_cancellation,
    is_return,
    passes_rules,
)
from tillhouse.schemas import BRONZE, LINE_COLUMNS, MONTH_KEY

# Maps each entity name to the column used for its distinct count.
_ENTITY_COLUMNS = {
    "invoices": "invoice",
    "products": "stock_code",
    "customers": "customer_id",
}
# 2**15 registers: at most 32 KiB per sketch, and a standard error of about 0.6%.
_SKETCH_PRECISION = 15


def layer_profile(lines: DataFrame) -> DataFrame:
    """Return one row with the record count, date range and exact distinct counts (null counts as one value)."""

    def count_distinct_with_null(name: str) -> Column:
        return count_distinct(name) + (count(name) < count("*")).cast("long")

    return lines.agg(
        count("*").alias("total_records"),
        count_if(col("invoice_date").isNull()).alias("null_dates"),
        F.min("invoice_date").alias("earliest_date"),
        F.max("invoice_date").alias("latest_date"),
        *[
            count_distinct_with_null(column).alias(f"unique_{entity}")
            for entity, column in _ENTITY_COLUMNS.items()
        ],
    )


def records_per_month(df: DataFrame) -> DataFrame:
    """Count the rows in each month partition, listing the null-date partition first."""
    return (
        df.groupBy(*MONTH_KEY).agg(count("*").alias("record_count")).orderBy(*MONTH_KEY)
    )


def null_profile(bronze: DataFrame) -> DataFrame:
    """Count nulls per column before and after cleaning. Only rows containing a null need to be cleaned."""
    rows_with_nulls = bronze.filter(
        reduce(or_, (col(name).isNull() for name in LINE_COLUMNS))
    )
    return null_counts(rows_with_nulls, "bronze").union(
        null_counts(clean(rows_with_nulls), "silver")
    )


def null_counts(df: DataFrame, layer_name: str) -> DataFrame:
    """Count nulls in each Bronze schema column in a single pass, omitting columns with no nulls."""
    column_names = BRONZE.fieldNames()
    return (
        df.agg(*[count_if(col(name).isNull()).alias(name) for name in column_names])
        .unpivot([], column_names, "column_name", "null_count")
        .filter(col("null_count") > 0)
        .select(lit(layer_name).alias("layer"), "*")
    )


def quality_assessment(lines: DataFrame) -> DataFrame:
    """Return one row counting each data quality issue independently; a line may have several issues."""
    row_count = col("count")
    passes_pre_dedup = passes_rules(pre_dedup_rules())

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, row_count))

    return (
        lines.groupBy(*LINE_COLUMNS)
        .count()
        .agg(
            count_rows_where(is_return()).alias("negative_quantities"),
            count_rows_where(is_cancellation()).alias("cancelled_lines"),
            count_rows_where(
                ~pre_dedup_rules()["invalid_price"].eqNullSafe(True)
            ).alias("invalid_prices"),
            sum_or_zero(row_count - 1).alias("duplicate_records"),
            count_rows_where(passes_pre_dedup & is_return()).alias("returns_flagged"),
            count_rows_where(passes_pre_dedup & ~is_return().eqNullSafe(True)).alias(
                "normal_sales"
            ),
        )
    )


def quantity_summary(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Summarize the distribution of quantities that reach the outlier rule, to help choose its threshold."""
    deduplicated = (
        lines.filter(passes_rules(pre_dedup_rules())).select(*LINE_COLUMNS).distinct()
    )
    quartiles = percentile_approx("quantity", [0.25, 0.5, 0.75], accuracy)
    return deduplicated.agg(
        count("quantity").alias("value_count"),
        try_divide(F.sum("quantity"), count("quantity")).alias("mean"),
        stddev_samp("quantity").alias("stddev"),
        F.min("quantity").alias("minimum"),
        *[
            quartiles[index].alias(name)
            for index, name in enumerate(["p25", "p50", "p75"])
        ],
        F.max("quantity").alias("maximum"),
    )


def monthly_sketches(df: DataFrame) -> DataFrame:
    """Return one bounded-size row per month with its record count and a HyperLogLog sketch per entity."""

    def build_sketch(name: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which count as a value here.
        return hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _SKETCH_PRECISION
        )

    return df.groupBy(*MONTH_KEY).agg(
        count("*").alias("record_count"),
        *[
            build_sketch(column).alias(entity)
            for entity, column in _ENTITY_COLUMNS.items()
        ],
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall, using only the output of `monthly_sketches`."""
    month = month_label("year", "month")
    periods = array(
        coalesce(month, lit("undated")), substring_index(month, "-", 1), lit("all")
    )
    return (
        sketches.withColumn("period", explode(array_compact(periods)))
        .groupBy("period")
        .agg(
            F.sum("record_count").alias("record_count"),
            *[
                hll_sketch_estimate(hll_union_agg(entity)).alias(entity)
                for entity in _ENTITY_COLUMNS
            ],
        )
    )
