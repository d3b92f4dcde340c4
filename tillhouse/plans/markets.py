"""Metrics by country and sales region. Country spellings are not normalized, and null forms its own group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.money import percent, rounded_ratio, sum_or_zero, total
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import top_ranked
from tillhouse.plans.gold import filter_dated, sales
from tillhouse.plans.reports import descending_order
from tillhouse.schemas import MONTH_KEY, PRODUCT_KEY
from tillhouse.sources.scratch import materialize


def with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `country_code` and `sales_region`, null for unmatched countries. No rows are dropped or duplicated."""
    return join_lookup(
        df, regions.select("country", "country_code", "sales_region"), ["country"]
    )


def country_line_shares(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by line count, with each one's percentage of all lines."""
    counts = _lines_per_country(lines)
    top_countries = top_ranked(
        counts, descending_order("transactions", "country"), limit
    )
    return top_countries.withColumn("percentage", _percent_of_total(counts))


def top_markets_with_others(
    lines: DataFrame, top_n: int = 5, others_n: int = 5
) -> DataFrame:
    """Return the `top_n` largest markets plus an "Others" row, always present, that sums the next `others_n`."""
    counts = _lines_per_country(lines)
    top_countries = top_ranked(
        counts, descending_order("transactions", "country"), top_n + others_n, "slot"
    )
    others = top_countries.filter(col("slot") > top_n).agg(
        lit(top_n + 1).alias("slot"),
        lit(f"Others ({others_n} countries)").alias("country"),
        sum_or_zero("transactions").alias("transactions"),
    )
    chart_total = F.sum("transactions").over(Window.partitionBy())
    return (
        top_countries.filter(col("slot") <= top_n)
        .unionByName(others)
        .withColumns(
            {
                "percentage": _percent_of_total(counts),
                "slice_pct": percent("transactions", chart_total),
            }
        )
    )


def market_totals(lines: DataFrame, country: str) -> DataFrame:
    """Return one row with a country's line count, order count and net revenue; all 0 if it has no lines."""
    return lines.filter(col("country") == country).agg(
        lit(country).alias("country"),
        count("*").alias("line_count"),
        count_distinct("invoice").alias("total_orders"),
        total("revenue").alias("total_revenue"),
    )


def market_map(invoices: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the code, region, orders, net revenue and revenue per order of every country with invoices."""
    countries = materialize(
        invoices.groupBy("country").agg(
            count("*").alias("total_orders"),
            total("total_revenue").alias("total_revenue"),
        )
    )
    return with_region(countries, regions).select(
        "country",
        "country_code",
        "sales_region",
        "total_orders",
        "total_revenue",
        rounded_ratio("total_revenue", "total_orders").alias("revenue_per_order"),
        percent("total_orders", countries.agg(F.sum("total_orders")).scalar()).alias(
            "share_pct"
        ),
    )


def product_markets(lines: DataFrame) -> DataFrame:
    """Aggregate units sold, revenue and orders by product and country, excluding returns."""
    return (
        sales(lines)
        .groupBy(*PRODUCT_KEY, "country")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            total("revenue").alias("total_revenue"),
            count_distinct("invoice").alias("total_orders"),
        )
    )


def region_growth(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute monthly sales per region, with month-over-month and year-over-year growth."""
    by_country = (
        filter_dated(sales(lines))
        .groupBy("country", *MONTH_KEY)
        .agg(F.sum("revenue").alias("revenue"))
    )
    by_region = (
        with_region(by_country, regions)
        .groupBy("sales_region", *MONTH_KEY)
        .agg(total("revenue").alias("total_revenue"))
    )
    # Use a range frame over the month index; lag() would skip over months without sales.
    month_window = Window.partitionBy("sales_region").orderBy(
        col("year") * 12 + col("month")
    )

    def compute_growth(months_back: int) -> Column:
        prior_revenue = F.max("total_revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return percent(col("total_revenue") - prior_revenue, prior_revenue)

    return by_region.withColumns(
        {"month_growth_pct": compute_growth(1), "year_growth_pct": compute_growth(12)}
    )


def _lines_per_country(lines: DataFrame) -> DataFrame:
    return lines.groupBy("country").agg(count("*").alias("transactions"))


def _percent_of_total(counts: DataFrame) -> Column:
    return percent("transactions", counts.agg(F.sum("transactions")).scalar())
