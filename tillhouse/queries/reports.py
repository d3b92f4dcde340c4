"""Business reports on revenue, customers, products and returns."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import publish
from tillhouse.plans import cancellations, reports
from tillhouse.queries import layers
from tillhouse.queries.inputs import gold_lines, gold_lines_by_invoice, raw_lines
from tillhouse.queries.shared_sql import MONTH_SQL, build_clean_lines_sql
from tillhouse.sources.scratch import new_scratch_path


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and units sold per month."""
    return reports.monthly_revenue(gold_lines_by_invoice(spark, data_dir))


MONTHLY_REVENUE_SQL = build_clean_lines_sql("""
    SELECT year, month, monthname(invoice_date) AS month_name, count(DISTINCT invoice) AS total_orders,
        sum(revenue)::DECIMAL(28,2) AS total_revenue, avg(revenue) AS avg_order_value,
        sum(quantity)::BIGINT AS total_items_sold
    FROM sales GROUP BY ALL""")


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross sales and net revenue after returns and cancellations."""
    return cancellations.revenue_bridge(raw_lines(spark, data_dir))


MONTHLY_REVENUE_BRIDGE_SQL = f"""
SELECT {MONTH_SQL},
    coalesce(sum(amount) FILTER (NOT cancelled AND quantity >= 0), 0)::DECIMAL(28,2) AS sales_revenue,
    coalesce(sum(amount) FILTER (NOT cancelled AND quantity < 0), 0)::DECIMAL(28,2) AS returned_revenue,
    coalesce(sum(amount) FILTER (cancelled), 0)::DECIMAL(28,2) AS cancelled_revenue,
    (sales_revenue - returned_revenue - cancelled_revenue)::DECIMAL(28,2) AS net_revenue,
    100 * (returned_revenue + cancelled_revenue) / nullif(sales_revenue, 0) AS lost_pct
FROM (
    SELECT DISTINCT *, invoice LIKE 'C%' AS cancelled, abs(quantity) * price::DECIMAL(28,2) AS amount
    FROM invoice_lines WHERE invoice IS NOT NULL AND customer_id IS NOT NULL AND description IS NOT NULL
        AND price > 0 AND quantity BETWEEN -10000 AND 10000)
GROUP BY year, month"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (customer, country) pairs by total spend."""
    return reports.top_customers(gold_lines_by_invoice(spark, data_dir))


TOP_CUSTOMERS_SQL = build_clean_lines_sql(
    """
    SELECT customer_id, country, count(DISTINCT invoice) AS total_orders, sum(quantity)::BIGINT AS total_items,
        sum(revenue)::DECIMAL(28,2) AS total_spend, avg(revenue) AS avg_order_value,
        max(invoice_date) AS last_purchase_date
    FROM sales GROUP BY ALL ORDER BY total_spend DESC, customer_id, country NULLS FIRST LIMIT 10"""
)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue, with distinct customer and country counts."""
    return reports.top_products_by_revenue(gold_lines(spark, data_dir))


TOP_PRODUCTS_BY_REVENUE_SQL = build_clean_lines_sql(
    """
    SELECT stock_code, description, sum(quantity)::BIGINT AS total_quantity_sold,
        sum(revenue)::DECIMAL(28,2) AS total_revenue, avg(price) AS avg_price,
        count(DISTINCT customer_id) AS unique_customers, count(DISTINCT country) AS countries_sold
    FROM sales GROUP BY ALL ORDER BY total_revenue DESC, stock_code NULLS FIRST, description LIMIT 10"""
)


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by revenue, with customer and order counts."""
    return reports.sales_by_country(gold_lines_by_invoice(spark, data_dir))


SALES_BY_COUNTRY_SQL = build_clean_lines_sql(
    """
    SELECT country, count(DISTINCT customer_id) AS total_customers, count(DISTINCT invoice) AS total_orders,
        sum(revenue)::DECIMAL(28,2) AS total_revenue, avg(revenue) AS avg_order_value,
        sum(quantity)::BIGINT AS total_items
    FROM sales GROUP BY ALL ORDER BY total_revenue DESC, country NULLS FIRST LIMIT 15"""
)


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by unit return rate."""
    return reports.return_rates(gold_lines(spark, data_dir))


RETURN_RATE_BY_PRODUCT_SQL = build_clean_lines_sql("""
    SELECT stock_code, description, sum(greatest(quantity, 0))::BIGINT AS total_sold,
        sum(greatest(-quantity, 0))::BIGINT AS total_returned,
        (round(10000 * total_returned / (total_sold + total_returned)) / 100)::DECIMAL(5,2) AS return_rate
    FROM clean GROUP BY stock_code, description HAVING total_sold > 10
    ORDER BY return_rate DESC, stock_code NULLS FIRST, description LIMIT 15""")


def top_customer_spend_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 distinct (customer, line revenue, total spend) rows by total spend."""
    return reports.top_spend_combinations(gold_lines(spark, data_dir))


TOP_CUSTOMER_SPEND_DISTINCT_SQL = build_clean_lines_sql(
    """
    SELECT DISTINCT customer_id, revenue,
        (sum(revenue) OVER (PARTITION BY customer_id))::DECIMAL(28,2) AS customer_total_spend
    FROM clean ORDER BY customer_total_spend DESC, customer_id, revenue DESC LIMIT 10"""
)


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, register it as a SQL view and export the five reports from it as CSV files."""
    return publish.write_business_reports(
        layers.gold_features(spark, data_dir), new_scratch_path(spark, "reports")
    )


REPORT_PACK_SQL = " UNION ALL ".join(
    f"""SELECT '{report_name}' AS report, count(*) AS row_count,
        coalesce(sum({control_column}), 0)::DECIMAL(28,2) AS control_total FROM ({report_sql})"""
    for report_name, control_column, report_sql in [
        ("monthly_revenue_trends", "total_revenue", MONTHLY_REVENUE_SQL),
        ("top_customers", "total_spend", TOP_CUSTOMERS_SQL),
        ("top_products", "total_revenue", TOP_PRODUCTS_BY_REVENUE_SQL),
        ("sales_by_country", "total_revenue", SALES_BY_COUNTRY_SQL),
        ("return_rate_analysis", "return_rate", RETURN_RATE_BY_PRODUCT_SQL),
    ]
)
