"""Match cancellations, which are dropped during cleaning, to purchases and measure their revenue impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from tillhouse.functions.money import percent, total
from tillhouse.operators.asof import asof_join
from tillhouse.plans.bronze import with_month
from tillhouse.plans.gold import filter_purchases, with_amounts
from tillhouse.plans.silver import (
    post_dedup_rules,
    pre_dedup_rules,
    is_cancellation,
    passes_rules,
    valid_rows,
)
from tillhouse.schemas import LINE_COLUMNS, MONTH_KEY, TOTAL
from tillhouse.sources.scratch import materialize


def match_cancellations(bronze: DataFrame) -> DataFrame:
    """As-of join each distinct cancelled line to the customer's latest purchase of the same product.

    Quantities are ignored, so one purchase may match several cancellations.
    """
    cancellations = materialize(
        bronze.filter(is_cancellation()).select(*LINE_COLUMNS).distinct()
    )
    purchases = filter_purchases(valid_rows(bronze))
    return asof_join(
        cancellations,
        purchases,
        ["customer_id", "stock_code"],
        "invoice_date",
        "invoice",
    ).select(
        *LINE_COLUMNS,
        col("matched_value").alias("matched_invoice"),
        col("matched_time").alias("matched_date"),
        datediff("invoice_date", "matched_time").alias("days_between"),
    )


def revenue_bridge(bronze: DataFrame) -> DataFrame:
    """Reconcile reported monthly sales to net revenue after returns and cancellations.

    Cleaning drops a cancellation but keeps the original sale, so reports overstate revenue.
    Here a cancelled line counts if it passes all other rules, and is always deducted in its own month.
    """
    rules = {
        reason: rule
        for reason, rule in (pre_dedup_rules() | post_dedup_rules()).items()
        if reason != "cancelled"
    }
    lines = with_amounts(
        with_month(bronze.filter(passes_rules(rules)).select(*LINE_COLUMNS).distinct())
    )

    def sum_abs_revenue(condition: Column) -> Column:
        return total(when(condition, F.abs("revenue")))

    monthly_totals = lines.groupBy(*MONTH_KEY).agg(
        sum_abs_revenue(~is_cancellation() & ~col("is_return")).alias("sales_revenue"),
        sum_abs_revenue(~is_cancellation() & col("is_return")).alias(
            "returned_revenue"
        ),
        sum_abs_revenue(is_cancellation()).alias("cancelled_revenue"),
    )
    deductions = col("returned_revenue") + col("cancelled_revenue")
    return monthly_totals.withColumns(
        {
            "net_revenue": (col("sales_revenue") - deductions).cast(TOTAL),
            "lost_pct": percent(deductions, "sales_revenue"),
        }
    )
