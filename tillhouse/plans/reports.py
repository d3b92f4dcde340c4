"""Business reports over Gold lines.

`avg_order_value` in these reports is the mean revenue of a *line*. For revenue per invoice, see
`dashboard.monthly_invoice_revenue`. Top-N reports break ties by their keys, nulls first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
)

from tillhouse.functions.dates import month_name
from tillhouse.functions.money import ratio, rounded_percent, total
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans.gold import customer_spend, sales
from tillhouse.plans.products import product_sales
from tillhouse.schemas import MONTH_KEY, PRODUCT_KEY


def descending_order(measure: str, *keys: str) -> list[Column | str]:
    """Return the sort order for a top-N report: measure descending, with the keys as tie-breakers."""
    return [desc(measure), *keys]


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and units per month. An invoice that spans months counts in each."""
    return (
        sales(lines)
        .groupBy(*MONTH_KEY)
        .agg(
            month_name(col("month")).alias("month_name"),
            count_distinct("invoice").alias("total_orders"),
            F.sum("revenue").alias("total_revenue"),
            ratio(F.sum("revenue"), count("*")).alias("avg_order_value"),
            F.sum("quantity").alias("total_items_sold"),
        )
        .orderBy(*MONTH_KEY)
    )


def top_customers(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by spend. A customer with several countries is ranked once per country."""
    return (
        sales(lines)
        .groupBy("customer_id", "country")
        .agg(
            count_distinct("invoice").alias("total_orders"),
            F.sum("quantity").alias("total_items"),
            F.sum("revenue").alias("total_spend"),
            ratio(F.sum("revenue"), count("*")).alias("avg_order_value"),
            F.max("invoice_date").alias("last_purchase_date"),
        )
        .orderBy(*descending_order("total_spend", "customer_id", "country"))
        .limit(limit)
    )


def top_products_by_revenue(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, counting distinct customers and countries for those products only."""
    sort_order = descending_order("total_revenue", *PRODUCT_KEY)
    top_products = (
        product_sales(lines)
        .withColumnRenamed("average_price", "avg_price")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return (
        null_safe_join(sales(lines), broadcast(top_products), PRODUCT_KEY)
        .groupBy(*top_products.columns)
        .agg(
            count_distinct("customer_id").alias("unique_customers"),
            count_distinct("country").alias("countries_sold"),
        )
        .orderBy(*sort_order)
    )


def sales_by_country(lines: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top countries by revenue.

    Lines are pre-aggregated to orders because the two distinct counts expand every input row.
    """
    orders = (
        sales(lines)
        .groupBy("country", "customer_id", "invoice")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("quantity").alias("units"),
            count("*").alias("lines"),
        )
    )
    return (
        orders.groupBy("country")
        .agg(
            count_distinct("customer_id").alias("total_customers"),
            count_distinct("invoice").alias("total_orders"),
            total("revenue").alias("total_revenue"),
            ratio(total("revenue"), F.sum("lines")).alias("avg_order_value"),
            F.sum("units").alias("total_items"),
        )
        .orderBy(*descending_order("total_revenue", "country"))
        .limit(limit)
    )


def return_rates(
    lines: DataFrame, limit: int = 15, units_sold_threshold: int = 10
) -> DataFrame:
    """List the products with the highest return rate, among those selling over `units_sold_threshold` units."""
    total_units = col("total_sold") + col("total_returned")
    return (
        lines.groupBy(*PRODUCT_KEY)
        .agg(
            F.sum(greatest("quantity", lit(0))).alias("total_sold"),
            F.sum(greatest(-col("quantity"), lit(0))).alias("total_returned"),
        )
        .filter(col("total_sold") > units_sold_threshold)
        .withColumn("return_rate", rounded_percent("total_returned", total_units))
        .orderBy(*descending_order("return_rate", *PRODUCT_KEY))
        .limit(limit)
    )


def top_spend_combinations(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top distinct (customer, line revenue, customer total spend) combinations by total spend.

    Every customer has at least one combination, so only the top `limit` customers by spend can appear.
    """
    sort_order = descending_order("customer_total_spend", "customer_id")
    top_spenders = customer_spend(lines).orderBy(*sort_order).limit(limit)
    return (
        lines.select("customer_id", "revenue")
        .join(broadcast(top_spenders.drop("weight")), "customer_id")
        .distinct()
        .orderBy(*sort_order, desc("revenue"))
        .limit(limit)
    )
