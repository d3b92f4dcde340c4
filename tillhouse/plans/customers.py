"""Customer mart, recency-frequency-monetary (RFM) scoring and customer analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    desc,
    floor,
    lit,
    percentile_approx,
    to_date,
    trunc,
    unix_date,
    when,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import percent, ratio, total
from tillhouse.operators.ranking import with_ntiles, with_running_total
from tillhouse.plans.gold import filter_dated, sales
from tillhouse.plans.invoices import first_line_by
from tillhouse.schemas import DIM_CUSTOMERS
from tillhouse.sources.scratch import materialize_with_metrics

RFM_BUCKETS = 5
SCORE_COLUMNS = ["r_score", "f_score", "m_score"]


def customer_tallies(lines: DataFrame) -> DataFrame:
    """Compute the per-customer sales aggregates used to build the mart.

    Lines are pre-aggregated by order to avoid skew from high-volume customers such as resellers.
    """
    orders = (
        sales(lines)
        .groupBy("customer_id", "invoice", "country")
        .agg(
            F.min("invoice_date").alias("first_purchase_date"),
            F.max("invoice_date").alias("last_purchase_date"),
            count("*").alias("line_count"),
            F.sum("quantity").alias("total_items_purchased"),
            total("revenue").alias("total_revenue"),
        )
    )
    return _aggregate_per_customer(orders, count_distinct("invoice"))


def combine_tallies(partial_aggregates: DataFrame) -> DataFrame:
    """Merge `customer_tallies` results from disjoint sets of invoices into one row per customer."""
    return _aggregate_per_customer(partial_aggregates, F.sum("frequency"))


def customer_totals(lines: DataFrame) -> DataFrame:
    """Compute the mart columns that depend only on each customer's own sales."""
    return _with_averages(customer_tallies(lines))


def with_recency(totals: DataFrame) -> DataFrame:
    """Add `recency_days`, the calendar days from each customer's last purchase to the latest purchase overall.

    The input is checkpointed, so the result is cheap to read multiple times.
    """
    totals, metrics = materialize_with_metrics(
        totals, latest=unix_date(to_date(F.max("last_purchase_date")))
    )
    latest_date = date_from_unix_date(lit(metrics["latest"]).cast("int"))
    return totals.withColumn(
        "recency_days", datediff(latest_date, "last_purchase_date")
    )


def rfm_measures(lines: DataFrame) -> DataFrame:
    """Return customer_id, recency_days, frequency and monetary for every customer with sales."""
    totals = customer_totals(lines).select(
        "customer_id", "last_purchase_date", "frequency", "monetary"
    )
    return with_recency(totals).select(
        "customer_id", "recency_days", "frequency", "monetary"
    )


def with_rfm_scores(customers: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Score each RFM measure by quintile, breaking ties by customer ID, and add the mean as `rfm_score`.

    The best quintile scores 1, or 5 with `best_is_high`. The mean is rounded down.
    """
    scored = with_ntiles(customers, "customer_id", _rfm_sort_keys(), RFM_BUCKETS)
    if best_is_high:
        scored = scored.withColumns(
            {name: RFM_BUCKETS + 1 - col(name) for name in SCORE_COLUMNS}
        )
    return scored.withColumn(
        "rfm_score",
        floor(sum(map(col, SCORE_COLUMNS)) / len(SCORE_COLUMNS)).cast("int"),
    )


def with_segment(customers: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Add the RFM scores and the mart's `customer_segment`, which is 'High Value' for a high score.

    By default the best customers score lowest, as the mart's consumers expect, so the labels are
    inverted. Set `best_is_high` for labels that reflect actual customer value.
    """
    score = col("rfm_score")
    segment = (
        when(score >= 4, "High Value")
        .when(score == 3, "Medium Value")
        .otherwise("Low Value")
    )
    return with_rfm_scores(customers, best_is_high).withColumn(
        "customer_segment", segment
    )


def finish_mart(aggregates: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Build mart rows from customer aggregates by adding averages, recency, RFM scores and segments."""
    return with_segment(with_recency(_with_averages(aggregates)), best_is_high).select(
        *DIM_CUSTOMERS.fieldNames()
    )


def build_dim_customers(lines: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Build the customer mart, with one row per customer with sales."""
    return finish_mart(customer_tallies(lines), best_is_high)


def lifecycle_segments(measures: DataFrame) -> DataFrame:
    """Return each customer's RFM scores (5 is best) and lifecycle segment for loyalty and win-back targeting."""
    segment = (
        when(col("r_score") == 1, "Churned")
        .when(col("r_score") == 2, "At-Risk")
        .when(col("rfm_score") >= 4, "High-Value")
        .otherwise("Regular")
    )
    scored = with_rfm_scores(measures, best_is_high=True)
    return scored.select(
        "customer_id", *SCORE_COLUMNS, "rfm_score", segment.alias("segment")
    )


def with_approximate_scores(measures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Add RFM scores (1 is best) using approximate quintiles, avoiding a global sort.

    A score is 1 plus the number of cutoffs strictly better than the value, so equal values get equal
    scores. Each cutoff has a relative rank error of at most `1 / accuracy`.
    """
    probabilities = [bucket / RFM_BUCKETS for bucket in range(1, RFM_BUCKETS)]
    values = {name: value.cast("double") for name, value in _rfm_sort_keys().items()}
    cutoffs = measures.agg(
        *[
            percentile_approx(v, probabilities, accuracy).alias(n)
            for n, v in values.items()
        ]
    ).first()
    return measures.withColumns(
        {
            name: sum(
                ((value > cutoff).cast("int") for cutoff in cutoffs[name] or []), lit(1)
            )
            for name, value in values.items()
        }
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-purchase month."""
    month = trunc(to_date("invoice_date"), "month").alias("active_month")
    activity = (
        filter_dated(sales(lines))
        .groupBy("customer_id", month)
        .agg(F.sum("revenue").alias("revenue"))
    )
    # In both windows, each partition has at most one row per calendar month.
    months_since = month_index("active_month") - month_index("cohort_month")
    cohort_activity = (
        activity.withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_id")),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            total("revenue").alias("total_revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        percent("active_customers", "cohort_size").alias("retention_pct"),
        "total_revenue",
    )


def revenue_concentration(customers: DataFrame) -> DataFrame:
    """Rank customers by descending revenue, adding cumulative revenue and its percentage of the total."""
    spend = customers.select(
        "customer_id",
        "total_revenue",
        ratio("total_revenue", "frequency").alias("revenue_per_order"),
    )
    ranked = with_running_total(
        spend,
        [desc("total_revenue"), "customer_id"],
        "total_revenue",
        "rank",
        "cumulative_revenue",
    )
    grand_total = ranked.agg(total("total_revenue")).scalar()
    return ranked.withColumn(
        "cumulative_pct", percent("cumulative_revenue", grand_total)
    )


def _aggregate_per_customer(
    partial_aggregates: DataFrame, frequency: Column
) -> DataFrame:
    return partial_aggregates.groupBy("customer_id").agg(
        first_line_by("first_purchase_date", "country")["country"].alias("country"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        frequency.alias("frequency"),
        F.sum("line_count").alias("line_count"),
        F.sum("total_items_purchased").alias("total_items_purchased"),
        total("total_revenue").alias("total_revenue"),
    )


def _rfm_sort_keys() -> dict[str, Column]:
    return dict(
        zip(SCORE_COLUMNS, [col("recency_days"), -col("frequency"), -col("monetary")])
    )


def _with_averages(aggregates: DataFrame) -> DataFrame:
    """Add `monetary` and the "basket" averages, which are computed per line, not per invoice."""
    return aggregates.withColumns(
        {
            "average_basket_value": ratio("total_revenue", "line_count"),
            "average_basket_size": ratio("total_items_purchased", "line_count"),
            "monetary": col("total_revenue"),
        }
    )
