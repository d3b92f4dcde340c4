"""Data quality: profiles of the raw lines and reports on rows rejected during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import quarantine, stages
from tillhouse.plans import profiling, silver
from tillhouse.queries.inputs import bronze_lines, new_lake, raw_lines
from tillhouse.queries.shared_sql import LINE_SQL, MONTH_SQL, build_clean_lines_sql
from tillhouse.sources.scratch import new_scratch_path

VERDICTS_SQL = f"""(
    SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer'
        WHEN invoice IS NULL OR invoice LIKE 'C%' THEN 'cancelled'
        WHEN price IS NULL OR price <= 0 THEN 'invalid_price'
        WHEN row_number() OVER (PARTITION BY {LINE_SQL}) > 1 THEN 'duplicate'
        WHEN quantity IS NULL OR quantity NOT BETWEEN -10000 AND 10000 THEN 'quantity_outlier'
        WHEN description IS NULL THEN 'null_description' END AS reason
    FROM invoice_lines)"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report of the number of rows removed by each cleaning step and return the stored report."""
    return stages.write_quality_report(
        new_lake(spark), silver.quality_report(raw_lines(spark, data_dir))
    )


QUALITY_REPORT_SQL = f"""
SELECT unnest(range(1, 11))::INT AS position, unnest({list(silver.REPORT_METRICS.values())}) AS metric,
    unnest([
        count(*), count(*) FILTER (reason = 'null_customer'), count(*) FILTER (reason = 'cancelled'),
        count(*) FILTER (reason = 'invalid_price'), count(*) FILTER (reason = 'duplicate'),
        count(*) FILTER (reason = 'quantity_outlier'), count(*) FILTER (reason = 'null_description'),
        count(*) - count(reason), count(reason),
        round(10000 * (count(*) - count(reason)) / nullif(count(*), 0)) / 100]) AS count
FROM {VERDICTS_SQL}"""


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics by month to show when a source began to degrade."""
    return silver.monthly_quality(raw_lines(spark, data_dir))


MONTHLY_QUALITY_TREND_SQL = f"""
SELECT {MONTH_SQL}, count(*) AS record_count, count(*) FILTER (reason = 'null_customer') AS null_customer,
    count(*) FILTER (reason = 'cancelled') AS cancelled, count(*) FILTER (reason = 'invalid_price') AS invalid_price,
    count(*) FILTER (reason = 'duplicate') AS duplicate,
    count(*) FILTER (reason = 'quantity_outlier') AS quantity_outlier,
    count(*) FILTER (reason = 'null_description') AS null_description, count(*) - count(reason) AS clean,
    (round(10000 * clean / record_count) / 100)::DECIMAL(5,2) AS quality_pct
FROM {VERDICTS_SQL} GROUP BY year, month"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every row removed during cleaning, with its rejection reason."""
    return quarantine.quarantine_rejected_rows(
        raw_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


REJECTED_LINES_SQL = f"SELECT * FROM {VERDICTS_SQL} WHERE reason IS NOT NULL"


def quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by type in the raw lines, before cleaning."""
    return profiling.quality_assessment(raw_lines(spark, data_dir))


QUALITY_ASSESSMENT_SQL = """
SELECT count(*) FILTER (quantity < 0) AS negative_quantities,
    count(*) FILTER (invoice LIKE 'C%') AS cancelled_lines,
    count(*) FILTER (price IS NULL OR price <= 0) AS invalid_prices,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_records,
    count(*) FILTER (admitted AND quantity < 0) AS returns_flagged,
    count(*) FILTER (admitted AND (quantity IS NULL OR quantity >= 0)) AS normal_sales
FROM (SELECT *, customer_id IS NOT NULL AND invoice NOT LIKE 'C%' AND price > 0 AS admitted FROM invoice_lines)"""


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and exact distinct counts of the raw lines."""
    return profiling.layer_profile(raw_lines(spark, data_dir))


LAYER_PROFILE_SQL = """
SELECT count(*) AS total_records, count(*) - count(invoice_date) AS null_dates,
    min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date,
    count(DISTINCT [invoice]) AS unique_invoices, count(DISTINCT [stock_code]) AS unique_products,
    count(DISTINCT [customer_id]) AS unique_customers
FROM invoice_lines"""


def records_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze's monthly partitions with their row counts."""
    return profiling.records_per_month(bronze_lines(spark, data_dir))


RECORDS_PER_MONTH_SQL = (
    f"SELECT {MONTH_SQL}, count(*) AS record_count FROM invoice_lines GROUP BY ALL"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after cleaning."""
    return profiling.null_profile(bronze_lines(spark, data_dir))


NULL_PROFILE_SQL = build_clean_lines_sql(f"""
    SELECT layer, column_name, null_count FROM (
        UNPIVOT (
            SELECT 'bronze' AS layer, count(*) - count(COLUMNS(*)) FROM (SELECT *, {MONTH_SQL} FROM invoice_lines)
            UNION ALL SELECT 'silver', count(*) - count(COLUMNS(* EXCLUDE (is_return, revenue))) FROM clean
        ) ON COLUMNS(* EXCLUDE (layer)) INTO NAME column_name VALUE null_count)
    WHERE null_count > 0""")


def quantity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, spread and approximate quartiles of the quantities passed to the outlier filter."""
    return profiling.quantity_summary(raw_lines(spark, data_dir))


SORTED_QUANTITIES_SQL = """
SELECT quantity FROM (SELECT DISTINCT * FROM invoice_lines)
WHERE customer_id IS NOT NULL AND invoice NOT LIKE 'C%' AND price > 0 AND quantity IS NOT NULL ORDER BY quantity"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact monthly cardinality sketches and use them to estimate distinct counts for every period."""
    sketch_dir = new_scratch_path(spark, "sketches")
    sketches = profiling.monthly_sketches(bronze_lines(spark, data_dir))
    sketches.write.parquet(sketch_dir)
    return profiling.estimate_distinct_counts(
        spark.read.schema(sketches.schema).parquet(sketch_dir)
    )


EXACT_DISTINCT_COUNTS_SQL = """
SELECT period, count(*) AS record_count, count(DISTINCT invoice) AS invoices,
    count(DISTINCT stock_code) AS products, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, unnest([coalesce(strftime(invoice_date, '%Y-%m'), 'undated'), strftime(invoice_date, '%Y'), 'all'])
        AS period
    FROM invoice_lines)
WHERE period IS NOT NULL GROUP BY period"""
