"""Dashboard metrics and searches.

The marts are lazy DataFrames here rather than stored tables, so Spark computes only the columns a metric uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs import publish
from tillhouse.operators.joins import skew_safe_semi_join
from tillhouse.plans import customers, dashboard, gold, invoices, products, search
from tillhouse.queries.inputs import (
    gold_lines,
    gold_lines_by_invoice,
    clean_and_enrich,
    table,
    valid_lines,
)
from tillhouse.queries.shared_sql import build_clean_lines_sql
from tillhouse.sources.scratch import new_scratch_path


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main KPIs: orders, active customers, revenue and average order value."""
    return dashboard.kpis(
        _invoice_summaries(spark, data_dir),
        customers.customer_totals(gold_lines(spark, data_dir)),
    )


KPIS_SQL = build_clean_lines_sql("""
    SELECT count(*) AS total_orders, (SELECT count(*) FROM customers) AS active_customers,
        coalesce(sum(total_revenue), 0)::DECIMAL(28,2) AS total_revenue_estimated,
        coalesce(round(100 * sum(total_revenue) / count(*)) / 100, 0)::DECIMAL(28,2) AS avg_order_value
    FROM invoices""")


def monthly_invoice_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invoice count, net revenue and revenue per invoice for each month."""
    return dashboard.monthly_invoice_revenue(_invoice_summaries(spark, data_dir))


MONTHLY_INVOICE_REVENUE_SQL = build_clean_lines_sql("""
    SELECT year, month, strftime(invoice_date, '%Y-%m') AS year_month, monthname(invoice_date) AS month_name,
        count(*) AS total_orders, sum(total_revenue)::DECIMAL(28,2) AS total_revenue,
        (round(100 * sum(total_revenue) / count(*)) / 100)::DECIMAL(28,2) AS avg_order_value
    FROM invoices GROUP BY ALL""")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by hour of the day."""
    return dashboard.peak_hours(_invoice_summaries(spark, data_dir))


PEAK_HOURS_SQL = build_clean_lines_sql("""
    SELECT hour, count(*) AS total_orders, sum(total_revenue)::DECIMAL(28,2) AS total_revenue,
        avg(total_revenue) AS avg_basket_value
    FROM invoices GROUP BY hour""")


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by weekday and hour, for staffing and campaign planning."""
    return dashboard.sales_by_weekday_hour(_invoice_summaries(spark, data_dir))


WEEKDAY_HOUR_SALES_SQL = build_clean_lines_sql("""
    SELECT *, 100 * total_orders / sum(total_orders) OVER (PARTITION BY day_of_week) AS share_of_day_pct FROM (
        SELECT (dayofweek(invoice_date) + 1)::INT AS day_of_week, day_name, hour, count(*) AS total_orders,
            sum(total_revenue)::DECIMAL(28,2) AS total_revenue
        FROM invoices GROUP BY ALL)""")


def basket_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by average basket value."""
    return dashboard.basket_by_country(_invoice_summaries(spark, data_dir))


BASKET_BY_COUNTRY_SQL = build_clean_lines_sql(
    """
    SELECT country, avg(total_items) AS avg_basket_size,
        sum(total_revenue) * 100 / (count(*) * 100) AS avg_basket_value, count(*) AS total_orders
    FROM invoices GROUP BY country ORDER BY avg_basket_value DESC, country NULLS FIRST LIMIT 10"""
)


def geo_share_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten countries by invoice count (1 is highest), with each one's share of the top-ten total."""
    return dashboard.top_markets(_invoice_summaries(spark, data_dir))


GEO_SHARE_TOP10_SQL = build_clean_lines_sql("""
    SELECT *, (round(10000 * transactions / sum(transactions) OVER ()) / 100)::DECIMAL(5,2) AS share_pct FROM (
        SELECT (row_number() OVER (ORDER BY count(*) DESC, country NULLS FIRST))::INT AS rank, country,
            count(*) AS transactions
        FROM invoices GROUP BY country QUALIFY rank <= 10)""")


def top_products_by_quantity(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top products by units sold, with their combined total."""
    return dashboard.best_sellers(
        products.product_sales(gold_lines(spark, data_dir)), limit
    )


TOP_PRODUCTS_BY_QUANTITY_SQL = build_clean_lines_sql("""
    SELECT popularity_rank::INT AS rank, stock_code, description, total_quantity_sold AS quantity_sold,
        (sum(total_quantity_sold) OVER ())::BIGINT AS top_total
    FROM products WHERE popularity_rank <= 10""")


def top_products_with_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, with their popularity rank by units sold."""
    product_totals = products.product_sales(gold_lines(spark, data_dir)).drop(
        "average_price"
    )
    return dashboard.best_earners(gold.with_popularity_rank(product_totals))


TOP_PRODUCTS_WITH_POPULARITY_SQL = build_clean_lines_sql(
    """
    SELECT stock_code, description, total_revenue, total_quantity_sold, popularity_rank
    FROM products ORDER BY total_revenue DESC, stock_code NULLS FIRST, description LIMIT 10"""
)


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, orders and revenue by customer segment."""
    measures = customers.rfm_measures(gold_lines_by_invoice(spark, data_dir))
    return dashboard.segment_rollup(customers.with_segment(measures))


SEGMENT_ROLLUP_SQL = build_clean_lines_sql("""
    SELECT customer_segment, count(*) AS customer_count, avg(total_revenue) AS avg_revenue,
        avg(frequency) AS avg_orders, sum(total_revenue)::DECIMAL(28,2) AS total_revenue
    FROM customers GROUP BY customer_segment""")


def retention_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-time and repeat customer counts, the repeat rate and per-customer averages."""
    return dashboard.retention_metrics(
        customers.customer_totals(gold_lines_by_invoice(spark, data_dir))
    )


RETENTION_METRICS_SQL = build_clean_lines_sql("""
    SELECT count(*) AS total_customers, count(*) FILTER (frequency = 1) AS one_time_buyers,
        count(*) FILTER (frequency > 1) AS repeat_customers, 100 * avg((frequency > 1)::INT) AS repeat_rate,
        avg(frequency) AS avg_orders_per_customer, avg(total_revenue) AS avg_revenue_per_customer
    FROM customers""")


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview page as one JSON document, and read it back as chart points."""
    lines = gold_lines_by_invoice(spark, data_dir)
    marts = (
        invoices.invoice_summaries(lines),
        customers.customer_totals(lines),
        products.product_sales(lines),
    )
    return dashboard.chart_points(
        publish.write_dashboard_snapshot(*marts, new_scratch_path(spark, "dashboard"))
    )


DASHBOARD_SNAPSHOT_SQL = f"""
SELECT 'kpis' AS section, unnest([1, 2, 3, 4]) AS position,
    unnest(['total_orders', 'active_customers', 'avg_order_value', 'total_revenue_estimated']) AS label,
    unnest([total_orders, active_customers, avg_order_value, total_revenue_estimated])::DOUBLE AS value
FROM ({KPIS_SQL})
UNION ALL SELECT 'geographic_distribution', rank, country, transactions FROM ({GEO_SHARE_TOP10_SQL})
UNION ALL SELECT 'top_products', rank, stock_code, quantity_sold FROM ({TOP_PRODUCTS_BY_QUANTITY_SQL})
UNION ALL SELECT 'monthly_revenue', (row_number() OVER (ORDER BY year_month NULLS FIRST))::INT, year_month,
    total_revenue FROM ({MONTHLY_INVOICE_REVENUE_SQL})"""


def lookup_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer for each search request by customer id."""
    mart = customers.with_recency(
        customers.customer_totals(gold_lines_by_invoice(spark, data_dir)).drop(
            "country"
        )
    )
    return search.lookup_customers(_read_search_requests(spark, data_dir), mart)


LOOKUP_CUSTOMER_SQL = build_clean_lines_sql(r"""
    SELECT request_id, customer_id, frequency, total_revenue, average_basket_value, recency_days
    FROM search_requests LEFT JOIN customers
        ON customer_id = try_cast(regexp_extract(search_text, '^ *([0-9]{1,18})(\.0)? *$', 1) AS BIGINT)
    WHERE search_by = 'Customer ID'""")


def lookup_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the invoice for each search request by invoice id. Only requested invoices are aggregated."""
    requests = _read_search_requests(spark, data_dir)
    requested_ids = requests.select(col("search_text").alias("invoice"))
    lines = clean_and_enrich(
        skew_safe_semi_join(valid_lines(spark, data_dir), requested_ids, ["invoice"])
    )
    return search.lookup_invoices(requests, invoices.invoice_summaries(lines))


LOOKUP_INVOICE_SQL = build_clean_lines_sql(
    """
    SELECT request_id, invoice_id, customer_id, country, invoice_date, total_items, total_revenue, has_returns
    FROM search_requests LEFT JOIN invoices ON invoice_id = search_text WHERE search_by = 'Invoice ID'"""
)


def search_ids_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search request, return the first customer or invoice id that contains the search text."""
    lines = gold_lines(spark, data_dir)
    return search.search_id_substrings(
        _read_search_requests(spark, data_dir),
        customers.customer_totals(lines),
        invoices.invoice_summaries(lines),
    )


_UPPER_SQL = "translate({}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
SEARCH_IDS_CONTAINS_SQL = build_clean_lines_sql(f"""
    SELECT request_id, min(id) AS matched_id
    FROM (SELECT *, trim(search_text, ' ') AS fragment FROM search_requests) LEFT JOIN (
        SELECT 'Customer ID' AS scope, customer_id::VARCHAR AS id FROM sales
        UNION SELECT 'Invoice ID', invoice FROM clean
    ) ON scope = search_by AND contains({_UPPER_SQL.format("id")}, {_UPPER_SQL.format("fragment")})
    GROUP BY request_id""")


def _invoice_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.invoice_summaries(gold_lines_by_invoice(spark, data_dir))


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "search_requests")
