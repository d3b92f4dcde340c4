"""Queries that build, write and read the Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs import drills, stages
from tillhouse.plans import bronze, gold, silver
from tillhouse.queries.inputs import (
    bronze_lines,
    gold_lines,
    new_lake,
    raw_lines,
    table,
)
from tillhouse.queries.shared_sql import LINE_SQL, MONTH_SQL, build_clean_lines_sql
from tillhouse.schemas import BRONZE, LINE_COLUMNS
from tillhouse.sources.scratch import materialize

POPULARITY_SQL = """(
    SELECT stock_code, description, sum(quantity)::BIGINT AS total_quantity_sold,
        row_number() OVER (ORDER BY sum(quantity) DESC, stock_code NULLS FIRST, description) AS popularity_rank
    FROM clean WHERE quantity > 0 GROUP BY stock_code, description)"""

TIME_FEATURES_SQL = """hour(invoice_date)::INT AS hour, (dayofweek(invoice_date) + 1)::INT AS day_of_week,
    dayname(invoice_date) AS day_name, monthname(invoice_date) AS month_name"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lines, write Silver and its quality report, and return the stored rows."""
    lines = table(spark, data_dir, "invoice_lines", check=True)
    return stages.write_silver(new_lake(spark), bronze.with_month(lines)).rows


SILVER_CLEAN_SQL = build_clean_lines_sql("SELECT * EXCLUDE (revenue) FROM clean")


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add revenue, time, basket, spend and popularity features, write Gold, and return its rows."""
    lake = new_lake(spark)
    stages.replace_silver(lake, raw_lines(spark, data_dir))
    return stages.write_gold(lake).rows


GOLD_FEATURES_SQL = build_clean_lines_sql(
    f"""
    SELECT c.*, {TIME_FEATURES_SQL}, count(*) OVER (PARTITION BY invoice) AS basket_size,
        (sum(revenue) OVER (PARTITION BY customer_id))::DECIMAL(28,2) AS customer_total_spend, popularity_rank,
        abs(quantity) AS absolute_quantity, if(is_return, 'Return', 'Sale') AS transaction_type
    FROM clean c LEFT JOIN {POPULARITY_SQL} p
        ON c.stock_code IS NOT DISTINCT FROM p.stock_code AND c.description = p.description"""
)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every purchased product by units sold."""
    return gold.product_popularity(silver.clean(raw_lines(spark, data_dir)))


PRODUCT_POPULARITY_SQL = build_clean_lines_sql(POPULARITY_SQL)


def popularity_join_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce legacy Gold tables, where joining ranks on stock code alone caused join fan-out."""
    return gold.with_rank_by_code(
        materialize(silver.clean(raw_lines(spark, data_dir)).select(*LINE_COLUMNS))
    )


POPULARITY_JOIN_BY_CODE_SQL = build_clean_lines_sql(
    f"""
    SELECT {LINE_SQL}, popularity_rank
    FROM clean LEFT JOIN (SELECT stock_code, popularity_rank FROM {POPULARITY_SQL}) USING (stock_code)"""
)


def legacy_gold_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate how much legacy Gold tables overstate monthly line counts and revenue, for reconciliation."""
    return gold.legacy_inflation(gold_lines(spark, data_dir))


LEGACY_GOLD_INFLATION_SQL = build_clean_lines_sql(f"""
    SELECT c.year, c.month, count(*) AS line_count, legacy_line_count, sum(revenue)::DECIMAL(28,2) AS total_revenue,
        legacy_revenue, 100 * (legacy_revenue - total_revenue) / nullif(total_revenue, 0) AS inflation_pct
    FROM clean c JOIN (
        SELECT year, month, count(*) AS legacy_line_count, sum(revenue)::DECIMAL(28,2) AS legacy_revenue
        FROM clean LEFT JOIN {POPULARITY_SQL} USING (stock_code) GROUP BY ALL
    ) l ON c.year IS NOT DISTINCT FROM l.year AND c.month IS NOT DISTINCT FROM l.month
    GROUP BY c.year, c.month, legacy_line_count, legacy_revenue""")


def partition_slice(
    spark: SparkSession, data_dir: str, year: int = 2011, month: int = 12
) -> DataFrame:
    """Write all clean lines partitioned by month, then read one month using partition pruning."""
    silver_lines = stages.replace_silver(
        new_lake(spark), raw_lines(spark, data_dir)
    ).rows
    month_lines = silver_lines.filter((col("year") == year) & (col("month") == month))
    return gold.with_amounts(month_lines).select(*BRONZE.fieldNames(), "revenue")


PARTITION_SLICE_SQL = build_clean_lines_sql(
    "SELECT * EXCLUDE (is_return) FROM clean WHERE year = 2011 AND month = 12"
)


def stage_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarting an interrupted Gold stage and return monthly totals per layer."""
    lake = new_lake(spark)
    drills.simulate_stage_restart(lake, bronze_lines(spark, data_dir))
    return stages.get_monthly_layer_totals(lake)


STAGE_RESTART_SQL = build_clean_lines_sql(
    f"""
    SELECT 'gold' AS layer, year, month, count(*) AS row_count, sum(revenue)::DECIMAL(28,2) AS total_revenue
    FROM clean GROUP BY ALL
    UNION ALL SELECT 'silver', year, month, count(*), NULL FROM clean GROUP BY ALL
    UNION ALL SELECT 'bronze', {MONTH_SQL}, count(*), NULL FROM invoice_lines GROUP BY ALL"""
)
