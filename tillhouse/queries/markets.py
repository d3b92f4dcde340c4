"""Sales by country and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import verify_equal
from tillhouse.plans import invoices, markets
from tillhouse.queries.inputs import gold_lines, gold_lines_by_invoice, raw_lines, table
from tillhouse.queries.shared_sql import LINE_SQL, build_clean_lines_sql
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.scratch import cached, materialize

HOME_MARKET = "Norvessa"


def geo_share_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by raw line count, with each one's share of all lines."""
    return markets.country_line_shares(raw_lines(spark, data_dir))


GEO_SHARE_ALL_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, country NULLS FIRST))::INT AS rank, country,
    count(*) AS transactions, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM invoice_lines GROUP BY country QUALIFY rank <= 10"""


def market_share_top5_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five markets and an "Others" row that aggregates the next five."""
    return markets.top_markets_with_others(raw_lines(spark, data_dir))


MARKET_SHARE_TOP5_OTHERS_SQL = f"""
WITH leaders AS ({GEO_SHARE_ALL_SQL})
SELECT *, 100 * transactions / (SELECT nullif(count(*), 0) FROM invoice_lines) AS percentage,
    100 * transactions / nullif(sum(transactions) OVER (), 0) AS slice_pct
FROM (
    SELECT rank AS slot, country, transactions FROM leaders WHERE rank <= 5 UNION ALL
    SELECT 6, 'Others (5 countries)', coalesce(sum(transactions), 0)::BIGINT FROM leaders WHERE rank > 5)"""


def country_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean line with its country code and sales region."""
    lines = gold_lines(spark, data_dir).select(*LINE_COLUMNS, "revenue")
    return markets.with_region(lines, table(spark, data_dir, "country_regions"))


COUNTRY_ENRICH_SQL = build_clean_lines_sql(
    f"""
    SELECT {LINE_SQL}, revenue, country_code, sales_region FROM clean LEFT JOIN country_regions USING (country)"""
)


def country_filter(
    spark: SparkSession, data_dir: str, country: str = HOME_MARKET, num_runs: int = 3
) -> DataFrame:
    """Compute one market's totals repeatedly from cached clean lines, verify that they match, then unpersist."""
    market_lines = gold_lines_by_invoice(spark, data_dir).filter(
        col("country") == country
    )
    with cached(market_lines.select("country", "invoice", "revenue")) as lines:
        totals = materialize(markets.market_totals(lines, country))
        for _ in range(num_runs - 1):
            verify_equal(
                "repeated answer",
                totals.first(),
                markets.market_totals(lines, country).first(),
            )
    return totals


COUNTRY_FILTER_SQL = build_clean_lines_sql(f"""
    SELECT '{HOME_MARKET}' AS country, count(*) AS line_count, count(DISTINCT invoice) AS total_orders,
        coalesce(sum(revenue), 0)::DECIMAL(28,2) AS total_revenue
    FROM clean WHERE clean.country = '{HOME_MARKET}'""")


def market_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return world map metrics for every market, including country code and average revenue per order."""
    summaries = invoices.invoice_summaries(gold_lines_by_invoice(spark, data_dir))
    return markets.market_map(summaries, table(spark, data_dir, "country_regions"))


MARKET_MAP_SQL = build_clean_lines_sql(
    """
    SELECT country, country_code, sales_region, count(*) AS total_orders,
        sum(total_revenue)::DECIMAL(28,2) AS total_revenue,
        (round(100 * sum(total_revenue) / count(*)) / 100)::DECIMAL(28,2) AS revenue_per_order,
        100 * count(*) / (SELECT count(*) FROM invoices) AS share_pct
    FROM invoices LEFT JOIN country_regions USING (country) GROUP BY country, country_code, sales_region"""
)


def product_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and country, the breakdown underlying the product mart's country list."""
    return markets.product_markets(gold_lines_by_invoice(spark, data_dir))


PRODUCT_COUNTRY_SALES_SQL = build_clean_lines_sql("""
    SELECT stock_code, description, country, sum(quantity)::BIGINT AS total_quantity_sold,
        sum(revenue)::DECIMAL(28,2) AS total_revenue, count(DISTINCT invoice) AS total_orders
    FROM sales GROUP BY ALL""")


def region_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per sales region with month-over-month and year-over-year growth."""
    return markets.region_growth(
        gold_lines(spark, data_dir), table(spark, data_dir, "country_regions")
    )


REGION_REVENUE_GROWTH_SQL = build_clean_lines_sql("""
    WITH months AS (
        SELECT sales_region, year, month, sum(revenue)::DECIMAL(28,2) AS total_revenue
        FROM sales LEFT JOIN country_regions USING (country) WHERE year IS NOT NULL GROUP BY ALL)
    SELECT t.*, 100 * (t.total_revenue - m.total_revenue) / nullif(m.total_revenue, 0) AS month_growth_pct,
        100 * (t.total_revenue - y.total_revenue) / nullif(y.total_revenue, 0) AS year_growth_pct
    FROM months t
    LEFT JOIN months m ON m.sales_region IS NOT DISTINCT FROM t.sales_region
        AND m.year * 12 + m.month + 1 = t.year * 12 + t.month
    LEFT JOIN months y ON y.sales_region IS NOT DISTINCT FROM t.sales_region
        AND y.year + 1 = t.year AND y.month = t.month""")
