"""Catalogue analysis, market basket analysis and product models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast
from tillhouse.models.recommendations import Recommender
from tillhouse.plans import baskets, products
from tillhouse.queries.inputs import gold_lines, valid_lines
from tillhouse.queries.shared_sql import build_clean_lines_sql
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)

CONTENTS_SQL = "SELECT DISTINCT invoice, stock_code FROM clean WHERE quantity > 0 AND stock_code IS NOT NULL"


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category, defined as the first word of the product description."""
    return products.category_revenue(
        products.product_sales(gold_lines(spark, data_dir))
    )


_UPPER_NAME_SQL = "translate(trim(description, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
CATEGORY_REVENUE_SQL = build_clean_lines_sql(f"""
    SELECT nullif(split_part({_UPPER_NAME_SQL}, ' ', 1), '') AS category, count(*) AS products,
        sum(total_quantity_sold)::BIGINT AS total_quantity_sold, sum(total_revenue)::DECIMAL(28,2) AS total_revenue,
        100 * sum(total_revenue) / (SELECT nullif(sum(revenue), 0) FROM sales) AS share_pct
    FROM products GROUP BY category""")


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that identify the same product across description or code changes."""
    return products.identity_groups(gold_lines(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = build_clean_lines_sql(
    f"""
    WITH RECURSIVE named AS (
        SELECT stock_code, nullif({_UPPER_NAME_SQL}, '') AS name, sum(greatest(quantity, 0)) AS units
        FROM clean WHERE stock_code IS NOT NULL GROUP BY ALL
    ), reach(stock_code, reached) AS (
        SELECT stock_code, stock_code FROM named
        UNION SELECT r.stock_code, b.stock_code
        FROM reach r JOIN named a ON a.stock_code = r.reached JOIN named b USING (name)
    )
    SELECT stock_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
        (sum(units) OVER (PARTITION BY group_code))::BIGINT AS group_quantity_sold
    FROM (SELECT stock_code, min(reached) AS group_code FROM reach GROUP BY ALL)
    JOIN (SELECT stock_code, sum(units) AS units FROM named GROUP BY ALL) USING (stock_code)"""
)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return baskets.product_pairs(valid_lines(spark, data_dir))


PRODUCT_PAIRS_SQL = build_clean_lines_sql(
    f"""
    WITH contents AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders FROM ({CONTENTS_SQL}))
    SELECT a.stock_code,
        (row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) DESC, b.stock_code))::INT AS rank,
        b.stock_code AS partner_code, count(*) AS shared_baskets, count(*) / a.holders AS confidence,
        count(*) / a.holders / b.holders * (SELECT count(DISTINCT invoice) FROM contents) AS lift
    FROM contents a JOIN contents b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code
    GROUP BY a.stock_code, b.stock_code, a.holders, b.holders HAVING count(*) >= 2 QUALIFY rank <= 5"""
)


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products with at least 0.5% support and at least 20 baskets."""
    return baskets.frequent_bundles(valid_lines(spark, data_dir))


FREQUENT_BUNDLES_SQL = build_clean_lines_sql(f"""
    WITH RECURSIVE contents AS ({CONTENTS_SQL}), everything AS (
        SELECT count(DISTINCT invoice) AS n FROM contents
    ), holds(stock_codes, invoice) AS (
        SELECT [stock_code], invoice FROM contents
        QUALIFY 200 * count(*) OVER (PARTITION BY stock_code) >= (SELECT greatest(n, 4000) FROM everything)
        UNION ALL SELECT list_append(stock_codes, stock_code), invoice
        FROM holds JOIN contents USING (invoice) WHERE stock_code > stock_codes[-1]
        QUALIFY 200 * count(*) OVER (PARTITION BY stock_codes, stock_code)
            >= (SELECT greatest(n, 4000) FROM everything)
    )
    SELECT stock_codes, len(stock_codes)::INT AS bundle_size, count(*) AS baskets,
        count(*) / (SELECT n FROM everything) AS support
    FROM holds WHERE len(stock_codes) > 1 GROUP BY stock_codes""")


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of each month's units sold."""
    return products.monthly_best_sellers(gold_lines(spark, data_dir))


EXACT_MONTHLY_UNITS_SQL = build_clean_lines_sql(
    """
    SELECT year, month, stock_code, sum(quantity)::BIGINT AS units,
        (sum(sum(quantity)) OVER (PARTITION BY year, month))::BIGINT AS month_units
    FROM clean WHERE quantity > 0 AND stock_code IS NOT NULL AND year IS NOT NULL GROUP BY year, month, stock_code"""
)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2011, 10, 1)
) -> DataFrame:
    """Recommend ten previously unpurchased products per customer and log holdout hits for the model and baseline."""
    recommender = Recommender(valid_lines(spark, data_dir), cutoff)
    recommendations = materialize(recommender.recommend())
    logger.info(
        "recommendations: %d held-out hits, against %d for best sellers",
        *recommender.hits(recommendations),
    )
    return recommendations


DATED_PURCHASES_SQL = build_clean_lines_sql(
    """
    SELECT DISTINCT customer_id, stock_code, invoice_date < '2011-10-01' AS in_history
    FROM clean WHERE quantity > 0 AND stock_code IS NOT NULL AND invoice_date IS NOT NULL"""
)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2011, 12, 1)
) -> DataFrame:
    """Forecast units per product for the month starting at `cutoff` and log model and baseline holdout errors."""
    forecasts = forecast.forecast_demand(gold_lines(spark, data_dir), cutoff)
    errors = forecast.forecast_errors(forecasts)
    logger.info(
        "forecast: off by %.0f units, against %.0f for repeating the month before",
        *errors,
    )
    return forecasts


UNITS_SOLD_SQL = build_clean_lines_sql(
    """
    SELECT stock_code, coalesce(sum(quantity) FILTER (year = 2011 AND month = 11), 0)::BIGINT AS previous_units,
        coalesce(sum(quantity) FILTER (year = 2011 AND month = 12), 0)::BIGINT AS actual_units
    FROM clean WHERE quantity > 0 AND stock_code IS NOT NULL GROUP BY ALL HAVING min(invoice_date) < '2011-12-01'"""
)
