"""Incremental updates: start from `invoice_lines` and apply the deliveries in `invoice_feed`.

Each update is applied twice to verify idempotency: the second run must write no rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import verify_equal
from tillhouse.jobs import refresh, stages
from tillhouse.jobs.residence import CountryHistory
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans import deliveries, invoices, residence, silver
from tillhouse.queries import inputs
from tillhouse.queries.shared_sql import (
    LINE_SQL,
    LINES_WITH_FEED_SQL,
    MONTH_SQL,
    VALID_SQL,
    build_clean_lines_sql,
)
from tillhouse.schemas import MERGED_SILVER, PRODUCT_KEY, SILVER
from tillhouse.sources.layers import read_month_partitions
from tillhouse.sources.scratch import new_scratch_path


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late-arriving lines into Silver and return all lines with an `is_new` flag."""
    lake = inputs.new_lake(spark)
    feed_df = inputs.feed(spark, data_dir)
    stages.replace_silver(lake, inputs.raw_lines(spark, data_dir))
    _apply_and_verify_idempotent(lambda: lake.history().merge(feed_df))
    merged_df = read_month_partitions(spark, lake.path("silver"), MERGED_SILVER)
    return merged_df.select(
        *SILVER.fieldNames(), col("first_received_at").isNotNull().alias("is_new")
    )


SILVER_MERGE_SQL = f"""
SELECT {LINE_SQL}, {MONTH_SQL}, quantity < 0 AS is_return, bool_and(delivered) AS is_new
FROM (SELECT {LINE_SQL}, false AS delivered FROM invoice_lines UNION ALL SELECT {LINE_SQL}, true FROM invoice_feed)
WHERE {VALID_SQL} GROUP BY ALL"""


def fact_invoices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the invoice mart and label each invoice as inserted, updated or unchanged."""
    return invoices.with_change_type(
        *_mart_before_and_after_refresh(spark, data_dir, "fact_invoices")
    )


FACT_INVOICES_UPSERT_SQL = f"""
SELECT invoice_id, n.customer_id, n.country, n.invoice_date, n.total_items, n.total_revenue, n.has_returns,
    CASE WHEN o.total_items IS NULL THEN 'inserted' WHEN o.total_items < n.total_items THEN 'updated'
        ELSE 'unchanged' END AS change
FROM ({build_clean_lines_sql("SELECT * FROM invoices", LINES_WITH_FEED_SQL)}) n
LEFT JOIN ({build_clean_lines_sql("SELECT * FROM invoices")}) o USING (invoice_id)"""


def dim_customers_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer mart and return each customer's current and previous segment."""
    before_df, after_df = _mart_before_and_after_refresh(
        spark, data_dir, "dim_customers"
    )
    current_df = after_df.select(
        "customer_id",
        "frequency",
        "monetary",
        "recency_days",
        "rfm_score",
        "customer_segment",
    )
    previous_df = before_df.select(
        "customer_id", col("customer_segment").alias("previous_segment")
    )
    return current_df.join(previous_df, "customer_id", "left")


DIM_CUSTOMERS_REFRESH_SQL = f"""
SELECT customer_id, n.frequency, n.monetary, n.recency_days, n.rfm_score, n.customer_segment,
    o.customer_segment AS previous_segment
FROM ({build_clean_lines_sql("SELECT * FROM customers", LINES_WITH_FEED_SQL)}) n
LEFT JOIN ({build_clean_lines_sql("SELECT * FROM customers")}) o USING (customer_id)"""


def dim_products_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product mart and return each product's current and previous popularity rank."""
    before_df, after_df = _mart_before_and_after_refresh(
        spark, data_dir, "dim_products"
    )
    current_df = after_df.select(
        *PRODUCT_KEY,
        "total_quantity_sold",
        "total_revenue",
        "total_orders",
        "country_count",
        "popularity_rank",
    )
    previous_df = before_df.select(
        *PRODUCT_KEY, col("popularity_rank").alias("previous_rank")
    )
    return null_safe_join(current_df, previous_df, PRODUCT_KEY, "left")


DIM_PRODUCTS_REFRESH_SQL = f"""
SELECT n.* EXCLUDE (average_price, countries_sold), o.popularity_rank AS previous_rank
FROM ({build_clean_lines_sql("SELECT * FROM products", LINES_WITH_FEED_SQL)}) n
LEFT JOIN ({build_clean_lines_sql("SELECT * FROM products")}) o
    ON n.stock_code IS NOT DISTINCT FROM o.stock_code AND n.description = o.description"""


def snapshot_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice summaries that differ before and after the deliveries are applied."""
    return deliveries.diff_invoice_summaries(
        inputs.raw_lines(spark, data_dir), inputs.feed(spark, data_dir)
    )


_SUMMARIES_SQL = (
    "SELECT invoice_id, total_items, total_revenue, has_returns FROM invoices"
)
SNAPSHOT_EXCEPT_SQL = f"""
WITH earlier AS ({build_clean_lines_sql(_SUMMARIES_SQL)}),
    later AS ({build_clean_lines_sql(_SUMMARIES_SQL, LINES_WITH_FEED_SQL)})
SELECT 'old' AS side, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT 'new', * FROM (FROM later EXCEPT FROM earlier)"""


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer country history, apply the feed and return each period with its change type."""
    history = CountryHistory(spark, new_scratch_path(spark, "countries"))
    history.rebuild(inputs.valid_lines(spark, data_dir))
    before_df = history.read()
    _apply_and_verify_idempotent(
        lambda: history.revise(silver.valid_rows(inputs.feed(spark, data_dir)))
    )
    return residence.with_change(before_df, history.read())


_PERIODS_SQL = """
    SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
        country
    FROM (
        SELECT customer_id, invoice_date AS valid_from, min(country) AS country
        FROM clean WHERE invoice_date IS NOT NULL AND country IS NOT NULL GROUP BY customer_id, invoice_date
        QUALIFY min(country) IS DISTINCT FROM lag(min(country)) OVER (PARTITION BY customer_id ORDER BY invoice_date)
    )"""
CUSTOMER_COUNTRY_HISTORY_SQL = f"""
SELECT n.*, CASE WHEN o.country IS NULL THEN 'inserted'
    WHEN o.country = n.country AND o.valid_to IS NOT DISTINCT FROM n.valid_to THEN 'unchanged' ELSE 'updated'
    END AS change
FROM ({build_clean_lines_sql(_PERIODS_SQL, LINES_WITH_FEED_SQL)}) n
LEFT JOIN ({build_clean_lines_sql(_PERIODS_SQL)}) o USING (customer_id, valid_from)"""


def _mart_before_and_after_refresh(
    spark: SparkSession, data_dir: str, mart_name: str
) -> tuple[DataFrame, DataFrame]:
    lake = inputs.lake_with_marts(spark, data_dir, [mart_name])
    before_df = lake.current(mart_name)
    _apply_and_verify_idempotent(
        lambda: sum(
            refresh.apply_deliveries(
                lake, inputs.feed(spark, data_dir), [mart_name]
            ).values()
        )
    )
    return before_df, lake.current(mart_name)


def _apply_and_verify_idempotent(apply_update: Callable[[], int]) -> None:
    apply_update()
    verify_equal("rows written by repeating the update", 0, apply_update())
