"""Silver layer: cleaning rules and data quality metrics for the rows each rule rejects.

Cleaning has seven steps: drop null customer ids, cancellations and invalid prices; flag returns;
deduplicate; drop quantity outliers and null descriptions. The order does not affect which lines
are kept, only which rejection reason a removed row is given.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.money import rounded_percent, sum_or_zero
from tillhouse.operators.expand import explode_range
from tillhouse.plans.bronze import with_month
from tillhouse.schemas import LINE_COLUMNS, MONTH_KEY

MAX_QUANTITY = 10_000

CLEAN, DUPLICATE = "clean", "duplicate"

# Maps each quality report metric to its display label, in report order.
REPORT_METRICS = {
    "bronze": "Bronze Layer Total Records",
    "null_customer": "Records with Null Customer ID",
    "cancelled": "Cancelled Invoices",
    "invalid_price": "Invalid Prices",
    DUPLICATE: "Duplicate Records",
    "quantity_outlier": "Quantity Outliers",
    "null_description": "Null Descriptions",
    CLEAN: "Silver Layer Total Records",
    "removed": "Total Records Removed",
    "rate": "Data Quality Rate (%)",
}


def is_cancellation() -> Column:
    return col("invoice").startswith("C")


def is_return() -> Column:
    return col("quantity") < 0


def pre_dedup_rules() -> dict[str, Column]:
    """Return the validation rules applied before deduplication, keyed by rejection reason. A null result fails."""
    return {
        "null_customer": col("customer_id").isNotNull(),
        "cancelled": ~is_cancellation(),
        "invalid_price": col("price") > 0,
    }


def post_dedup_rules(max_quantity: int = MAX_QUANTITY) -> dict[str, Column]:
    """Return the validation rules applied after deduplication, keyed by rejection reason."""
    return {
        "quantity_outlier": col("quantity").between(-max_quantity, max_quantity),
        "null_description": col("description").isNotNull(),
    }


def passes_rules(rules: dict[str, Column]) -> Column:
    return reduce(and_, rules.values())


def orders(lines: DataFrame) -> DataFrame:
    """Filter out cancellations and null invoices. Only the `invoice` column is required."""
    return lines.filter(~is_cancellation())


def valid_rows(lines: DataFrame, max_quantity: int = MAX_QUANTITY) -> DataFrame:
    """Return the rows that pass every rule, including duplicates.

    This needs no shuffle, and is sufficient for results that duplicates cannot affect, such as
    distinct counts or latest dates.
    """
    return lines.filter(
        passes_rules(pre_dedup_rules() | post_dedup_rules(max_quantity))
    )


def clean(
    lines: DataFrame, max_quantity: int = MAX_QUANTITY, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the Silver rows: valid, deduplicated lines with their month and return flag.

    `keep` lists extra columns to retain, which must be identical across all duplicates of a line.
    """
    return with_silver_columns(
        valid_rows(lines, max_quantity).select(*LINE_COLUMNS, *keep).distinct()
    )


def valid_deliveries(feed: DataFrame, max_quantity: int = MAX_QUANTITY) -> DataFrame:
    """Return the `valid_rows` of a feed with the Silver columns and each row's arrival timestamp."""
    valid = valid_rows(feed, max_quantity)
    return with_silver_columns(
        valid.select(*LINE_COLUMNS, col("received_at").alias("first_received_at"))
    )


def with_silver_columns(lines: DataFrame) -> DataFrame:
    return with_month(lines).withColumn("is_return", is_return())


def deduplicate_and_validate(
    lines: DataFrame, max_quantity: int = MAX_QUANTITY
) -> DataFrame:
    """Deduplicate the lines that pass `pre_dedup_rules` and validate them against `post_dedup_rules`.

    Adds each line's occurrence count as `copies` and its validation status as `verdict`.
    """
    line_counts = (
        lines.filter(passes_rules(pre_dedup_rules()))
        .groupBy(*LINE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    return line_counts.withColumn(
        "verdict", _validation_status(post_dedup_rules(max_quantity))
    )


def has_rejected_copies() -> Column:
    """Check whether a line from `deduplicate_and_validate` has duplicates or failed validation."""
    return (col("copies") > 1) | (col("verdict") != CLEAN)


def rejected_rows(lines: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return every row that cleaning removes, with the first step that rejects it as `reason`.

    `deduplicated` is the output of `deduplicate_and_validate` for `lines`, or at least the lines with
    rejected copies. It stores identical rows as one row and a count, which is only expanded here.
    """

    def build_rejection(reason: Column, row_count: Column) -> Column:
        return struct(reason.alias("reason"), row_count.cast("long").alias("rows"))

    pre_dedup_rows = lines.select(
        *LINE_COLUMNS, _validation_status(pre_dedup_rules()).alias("reason")
    )
    rejections = array(
        build_rejection(lit(DUPLICATE), col("copies") - 1),
        build_rejection(col("verdict"), lit(1)),
    )
    exploded_rows = explode_range(
        deduplicated.select(*LINE_COLUMNS, inline(rejections)), col("rows"), "copy"
    )
    return pre_dedup_rows.unionByName(exploded_rows.drop("rows", "copy")).filter(
        col("reason") != CLEAN
    )


def monthly_quality(lines: DataFrame, max_quantity: int = MAX_QUANTITY) -> DataFrame:
    """Return each month's record count, rows removed per cleaning step, and percentage retained."""
    status = col("verdict")
    row_count = col("count")
    dedup_statuses = [*post_dedup_rules(), CLEAN]
    return (
        _count_copies(with_month(lines), max_quantity, dedup_statuses, *MONTH_KEY)
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum(row_count).alias("record_count"),
            *[
                sum_or_zero(when(status == reason, row_count)).alias(reason)
                for reason in pre_dedup_rules()
            ],
            sum_or_zero(when(status.isin(dedup_statuses), row_count - 1)).alias(
                DUPLICATE
            ),
            *[count_if(status == reason).alias(reason) for reason in dedup_statuses],
        )
        .withColumn("quality_pct", rounded_percent(CLEAN, "record_count"))
    )


def quality_report(
    lines: DataFrame, max_quantity: int = MAX_QUANTITY, silver_count: int | None = None
) -> DataFrame:
    """Return ten (position, metric, count) rows reporting the rows removed per step and the percentage retained.

    All metrics come from a single scan. A caller that has just written Silver can pass `silver_count`
    to avoid deduplicating the clean rows again.
    """
    dedup_statuses = [
        *post_dedup_rules(max_quantity),
        *([CLEAN] if silver_count is None else []),
    ]
    status = col("verdict")
    line_counts = _count_copies(lines, max_quantity, dedup_statuses)

    metrics = {"bronze": sum_or_zero("count")}
    metrics |= {
        reason: sum_or_zero(when(status == reason, col("count")))
        for reason in pre_dedup_rules()
    }
    metrics |= {reason: count_if(status == reason) for reason in dedup_statuses}
    metrics.setdefault(CLEAN, lit(silver_count).cast("long"))
    metrics["removed"] = metrics["bronze"] - metrics[CLEAN]
    metrics[DUPLICATE] = metrics["removed"] - sum(
        metrics[r] for r in pre_dedup_rules() | post_dedup_rules()
    )
    metrics["rate"] = rounded_percent(metrics[CLEAN], metrics["bronze"])

    metric_values = array(*[metrics[name].cast("double") for name in REPORT_METRICS])
    return (
        line_counts.agg(metric_values.alias("counts"))
        .select(posexplode("counts").alias("index", "count"))
        .select(
            (col("index") + 1).alias("position"),
            get(lit(list(REPORT_METRICS.values())), "index").alias("metric"),
            "count",
        )
    )


def _count_copies(
    lines: DataFrame, max_quantity: int, dedup_statuses: list[str], *keys: str
) -> DataFrame:
    """Count rows per `keys` and `verdict`, and per distinct line where `verdict` is in `dedup_statuses`.

    Line columns are set to null for all other rows, so partial aggregation combines them before the shuffle.
    """
    needs_dedup = col("verdict").isin(dedup_statuses)
    return (
        lines.withColumn(
            "verdict",
            _validation_status(pre_dedup_rules() | post_dedup_rules(max_quantity)),
        )
        .groupBy(
            *keys, "verdict", *[when(needs_dedup, col(name)) for name in LINE_COLUMNS]
        )
        .count()
    )


def _validation_status(rules: dict[str, Column]) -> Column:
    """Return the rejection reason of the first rule a row fails, or 'clean' if it passes them all."""
    failures = (when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items())
    return coalesce(*failures, lit(CLEAN))
