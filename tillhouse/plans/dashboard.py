"""Dashboard metrics, computed from the invoice, customer and product marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofweek,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions.dates import month_label, month_name
from tillhouse.functions.money import (
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
    total,
)
from tillhouse.operators.ranking import top_ranked
from tillhouse.plans.reports import descending_order
from tillhouse.schemas import INT, LONG, MONTH_KEY, PRODUCT_KEY, TEXT, TOTAL, record

SNAPSHOT = record(
    kpis=record(
        total_orders=LONG,
        active_customers=LONG,
        avg_order_value=TOTAL,
        total_revenue_estimated=TOTAL,
    ),
    geographic_distribution=ArrayType(
        record(rank=INT, country=TEXT, transactions=LONG, share_pct=TOTAL)
    ),
    top_products=ArrayType(
        record(rank=INT, stock_code=TEXT, description=TEXT, quantity_sold=LONG)
    ),
    monthly_revenue=ArrayType(
        record(
            year_month=TEXT,
            month_name=TEXT,
            total_orders=LONG,
            total_revenue=TOTAL,
            avg_order_value=TOTAL,
        )
    ),
)


def kpis(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with orders, active customers, net revenue and average order value; all 0 for empty input."""
    revenue = total("total_revenue")
    return invoices.agg(
        count("*").alias("total_orders"),
        revenue.alias("total_revenue_estimated"),
        coalesce(rounded_ratio(revenue, count("*")), lit(0))
        .cast(TOTAL)
        .alias("avg_order_value"),
    ).select(
        "total_orders",
        customers.agg(count("*")).scalar().alias("active_customers"),
        "total_revenue_estimated",
        "avg_order_value",
    )


def monthly_invoice_revenue(invoices: DataFrame) -> DataFrame:
    """Aggregate orders, net revenue and average order value by the month in which the invoice was opened."""
    return (
        invoices.groupBy(*MONTH_KEY)
        .agg(
            month_label("year", "month").alias("year_month"),
            month_name(col("month")).alias("month_name"),
            count("*").alias("total_orders"),
            total("total_revenue").alias("total_revenue"),
        )
        .withColumn("avg_order_value", rounded_ratio("total_revenue", "total_orders"))
        .orderBy(*MONTH_KEY)
    )


def peak_hours(invoices: DataFrame) -> DataFrame:
    """Aggregate orders and net revenue by the hour in which the invoice was opened."""
    return (
        invoices.groupBy("hour")
        .agg(
            count("*").alias("total_orders"),
            total("total_revenue").alias("total_revenue"),
        )
        .withColumn("avg_basket_value", ratio("total_revenue", "total_orders"))
        .orderBy("hour")
    )


def sales_by_weekday_hour(invoices: DataFrame) -> DataFrame:
    """Aggregate orders and net revenue by weekday and hour, with each hour's share of that weekday's orders."""
    weekday_orders = F.sum("total_orders").over(Window.partitionBy("day_of_week"))
    return (
        invoices.groupBy(
            dayofweek("invoice_date").alias("day_of_week"), "day_name", "hour"
        )
        .agg(
            count("*").alias("total_orders"),
            total("total_revenue").alias("total_revenue"),
        )
        .withColumn("share_of_day_pct", percent("total_orders", weekday_orders))
    )


def basket_by_country(invoices: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by average basket value."""
    return (
        invoices.groupBy("country")
        .agg(
            ratio(F.sum("total_items"), count("*")).alias("avg_basket_size"),
            ratio(total("total_revenue"), count("*")).alias("avg_basket_value"),
            count("*").alias("total_orders"),
        )
        .orderBy(*descending_order("avg_basket_value", "country"))
        .limit(limit)
    )


def top_markets(invoices: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by invoice count, ranked from 1, with each one's share of their combined total."""
    counts = invoices.groupBy("country").agg(count("*").alias("transactions"))
    top_countries = top_ranked(
        counts, descending_order("transactions", "country"), limit
    )
    return top_countries.withColumn(
        "share_pct", rounded_percent("transactions", _grand_total("transactions"))
    )


def best_sellers(products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by units sold, with their combined units as `top_total`."""
    units = products.select(
        *PRODUCT_KEY, col("total_quantity_sold").alias("quantity_sold")
    )
    top_products = top_ranked(
        units, descending_order("quantity_sold", *PRODUCT_KEY), limit
    )
    return top_products.withColumn("top_total", _grand_total("quantity_sold"))


def best_earners(products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, with their rank by units sold."""
    columns = [*PRODUCT_KEY, "total_revenue", "total_quantity_sold", "popularity_rank"]
    return (
        products.select(*columns)
        .orderBy(*descending_order("total_revenue", *PRODUCT_KEY))
        .limit(limit)
    )


def segment_rollup(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, average revenue, average orders and total revenue by segment."""
    return (
        customers.groupBy("customer_segment")
        .agg(
            count("*").alias("customer_count"),
            ratio(total("monetary"), count("*")).alias("avg_revenue"),
            ratio(F.sum("frequency"), count("*")).alias("avg_orders"),
            total("monetary").alias("total_revenue"),
        )
        .orderBy(*descending_order("total_revenue", "customer_segment"))
    )


def retention_metrics(customers: DataFrame) -> DataFrame:
    """Return one row of retention metrics, where a repeat customer has more than one order."""
    customer_count = count("*")
    repeat_count = count_if(col("frequency") > 1)
    return customers.agg(
        customer_count.alias("total_customers"),
        (customer_count - repeat_count).alias("one_time_buyers"),
        repeat_count.alias("repeat_customers"),
        percent(repeat_count, customer_count).alias("repeat_rate"),
        ratio(F.sum("frequency"), customer_count).alias("avg_orders_per_customer"),
        ratio(total("total_revenue"), customer_count).alias("avg_revenue_per_customer"),
    )


def build_snapshot(
    invoices: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the overview page as one row with the `SNAPSHOT` schema. Arrays hold a top ten or one entry per month."""

    def collect_section(section: str, df: DataFrame) -> Column:
        fields = SNAPSHOT[section].dataType.elementType.fieldNames()
        return df.agg(sort_array(collect_list(struct(*fields)))).scalar().alias(section)

    return kpis(invoices, customers).select(
        struct(*SNAPSHOT["kpis"].dataType.fieldNames()).alias("kpis"),
        collect_section("geographic_distribution", top_markets(invoices)),
        collect_section("top_products", best_sellers(products)),
        collect_section("monthly_revenue", monthly_invoice_revenue(invoices)),
    )


def chart_points(snapshots: DataFrame, value_type: str = "double") -> DataFrame:
    """Flatten a snapshot into (section, position, label, value) rows for plotting."""

    def build_point(label: Column, value: Column) -> Column:
        return struct(label.alias("label"), value.cast(value_type).alias("value"))

    def build_series(section: str, label_field: str, value_field: str) -> Column:
        return transform(
            section, lambda entry: build_point(entry[label_field], entry[value_field])
        )

    kpi_points = [
        build_point(lit(name), col("kpis")[name])
        for name in SNAPSHOT["kpis"].dataType.fieldNames()
    ]
    sections = array(
        array(*kpi_points),
        build_series("geographic_distribution", "country", "transactions"),
        build_series("top_products", "stock_code", "quantity_sold"),
        build_series("monthly_revenue", "year_month", "total_revenue"),
    )
    points_by_section = map_from_arrays(lit(SNAPSHOT.fieldNames()), sections)
    return (
        snapshots.select(explode(points_by_section).alias("section", "points"))
        .select("section", posexplode("points").alias("index", "point"))
        .select("section", (col("index") + 1).alias("position"), "point.*")
    )


def _grand_total(measure: str) -> Column:
    return F.sum(measure).over(Window.partitionBy())
