"""The monthly batch load and its run history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import drills
from tillhouse.jobs.monthly import MonthlyLoad, write_monthly_features
from tillhouse.plans import invoices, load_history
from tillhouse.queries.inputs import bronze_lines, gold_lines_by_invoice, table
from tillhouse.queries.layers import TIME_FEATURES_SQL
from tillhouse.queries.shared_sql import MONTH_SQL, build_clean_lines_sql
from tillhouse.schemas import BRONZE, MONTH_KEY
from tillhouse.sources.layers import rebalance_by_month, read_month_partitions
from tillhouse.sources.scratch import new_scratch_path


def monthly_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month as a separate batch and return the collection of invoice summaries."""
    return _run_monthly_load(spark, data_dir).collection()


MONTHLY_BATCH_LOAD_SQL = build_clean_lines_sql(
    """
    SELECT invoice, year, month, customer_id, country, invoice_date, hour(invoice_date)::INT AS hour,
        dayname(invoice_date) AS day_name, count(*) OVER own AS total_items,
        (sum(revenue) OVER own)::DECIMAL(28,2) AS total_revenue
    FROM clean WHERE year IS NOT NULL WINDOW own AS (PARTITION BY invoice, year, month)
    QUALIFY row_number() OVER (PARTITION BY invoice, year, month ORDER BY invoice_date, customer_id, country) = 1"""
)


def monthly_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every month and return the CSV log of row counts and durations per batch."""
    return _run_monthly_load(spark, data_dir).log().drop("completed_in_run")


BATCH_COUNTS_SQL = build_clean_lines_sql(
    f"""
    SELECT (row_number() OVER (ORDER BY year, month))::INT AS batch_number, year, month, records_extracted,
        count(invoice) AS records_cleaned, records_extracted - count(invoice) AS records_removed,
        count(DISTINCT invoice) AS records_loaded
    FROM (SELECT {MONTH_SQL}, count(*) AS records_extracted FROM invoice_lines GROUP BY ALL)
    LEFT JOIN clean USING (year, month) WHERE year IS NOT NULL GROUP BY year, month, records_extracted"""
)


def monthly_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features with no cross-month dependencies to one Gold directory per month, and read them back."""
    return write_monthly_features(
        bronze_lines(spark, data_dir), new_scratch_path(spark, "monthly-gold")
    )


MONTHLY_BATCH_FEATURES_SQL = build_clean_lines_sql(f"""
    SELECT *, {TIME_FEATURES_SQL}, count(*) OVER (PARTITION BY invoice, year, month) AS basket_size
    FROM clean WHERE year IS NOT NULL""")


def monthly_batch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate resuming a load interrupted in its fourth month and return progress per month."""
    load = MonthlyLoad(spark, new_scratch_path(spark, "monthly"))
    drills.simulate_monthly_resume(load, _partitioned_bronze(spark, data_dir))
    return load.progress()


MONTHLY_BATCH_RESUME_SQL = build_clean_lines_sql(f"""
    SELECT year, month, if(row_number() OVER (ORDER BY year, month) <= 3, 1, 2) AS completed_in_run,
        count(DISTINCT invoice) AS documents, coalesce(sum(revenue), 0)::DECIMAL(28,2) AS total_revenue
    FROM (SELECT DISTINCT {MONTH_SQL} FROM invoice_lines WHERE invoice_date IS NOT NULL)
    LEFT JOIN clean USING (year, month) GROUP BY year, month""")


def monthly_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that differ between the monthly collection and the full invoice mart."""
    return invoices.monthly_load_gaps(gold_lines_by_invoice(spark, data_dir))


MONTHLY_LOAD_RECONCILE_SQL = build_clean_lines_sql(
    """
    SELECT invoice AS invoice_id,
        CASE WHEN count(year) = 0 THEN 'missing' WHEN count(year) < count(*) THEN 'incomplete'
            ELSE 'split' END AS finding,
        count(*) AS full_items, sum(revenue)::DECIMAL(28,2) AS full_revenue,
        count(DISTINCT year * 12 + month) AS monthly_documents, count(year) AS monthly_items,
        coalesce(sum(revenue) FILTER (year IS NOT NULL), 0)::DECIMAL(28,2) AS monthly_revenue
    FROM clean GROUP BY invoice HAVING monthly_documents > 1 OR monthly_items < full_items"""
)


ATTEMPTS_SQL = """(
    SELECT DISTINCT *, outcome = 'ok' AS ok, if(outcome = 'ok' AND NOT isnan(total_time), total_time, NULL) AS took
    FROM batch_runs)"""


def batch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past run of the monthly load from its log."""
    return load_history.summarize_runs(table(spark, data_dir, "batch_runs"))


BATCH_RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*) FILTER (ok) AS batches_processed, count(*) FILTER (NOT ok) AS failed_attempts,
    coalesce(sum(records_extracted) FILTER (ok), 0)::BIGINT AS records_extracted,
    coalesce(sum(records_cleaned) FILTER (ok), 0)::BIGINT AS records_cleaned,
    coalesce(sum(records_loaded) FILTER (ok), 0)::BIGINT AS records_loaded,
    sum(took) AS total_seconds, avg(took) AS average_seconds
FROM {ATTEMPTS_SQL} GROUP BY run_id"""


def batch_monitor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for past batches that failed, had mismatched row counts, or were unusually slow."""
    return load_history.alerts(table(spark, data_dir, "batch_runs"))


BATCH_MONITOR_ALERTS_SQL = f"""
SELECT run_id, batch_number, started_at, unnest(list_distinct([
        CASE WHEN NOT ok THEN if(last_success > started_at, 'recovered', 'failed') END,
        CASE WHEN ok AND (records_extracted = records_cleaned + records_removed) IS NOT TRUE
            THEN 'count_mismatch' END,
        CASE WHEN took > 2 * usual THEN 'slow' END])) AS alert, batch_year, batch_month
FROM (
    SELECT *, max(started_at) FILTER (ok) OVER (PARTITION BY run_id, batch_number) AS last_success,
        quantile_disc(took, 0.5) OVER (PARTITION BY batch_year, batch_month) AS usual
    FROM {ATTEMPTS_SQL})"""


def _run_monthly_load(spark: SparkSession, data_dir: str) -> MonthlyLoad:
    load = MonthlyLoad(spark, new_scratch_path(spark, "monthly"))
    load.run(_partitioned_bronze(spark, data_dir))
    return load


def _partitioned_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze partitioned by month and read it back, so monthly extracts can use partition pruning."""
    bronze_dir = new_scratch_path(spark, "bronze")
    rebalance_by_month(bronze_lines(spark, data_dir)).write.parquet(
        bronze_dir, partitionBy=MONTH_KEY
    )
    return read_month_partitions(spark, bronze_dir, BRONZE)
