"""Streaming queries that replay archived input.

The input is replayed in batches. After each batch the stream starts, processes all available data
and stops, so every run also exercises checkpoint recovery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.queries.archive import DOCUMENT_LINE_ITEMS_SQL, DOCUMENTS_SQL
from tillhouse.queries.exports import PARSED_SQL
from tillhouse.queries.inputs import feed, table
from tillhouse.queries.shared_sql import (
    LINE_SQL,
    MONTH_SQL,
    VALID_SQL,
    build_clean_lines_sql,
)
from tillhouse.sources.replay import replay_exports, replay_feed, replay_rows
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.base import Stream
from tillhouse.streaming.corrections import CorrectionStream
from tillhouse.streaming.ingest import BronzeStream, SilverStream
from tillhouse.streaming.lateness import LateLinesStream
from tillhouse.streaming.monitor import StreamMonitor
from tillhouse.streaming.summaries import (
    CustomerStream,
    DailyRevenueStream,
    InvoiceStream,
    TrendingStream,
)

REPLAY_BATCHES = 3


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Ingest CSV exports into Bronze as they arrive, and count the stored rows per file and month."""
    stream = BronzeStream(spark, *_new_stream_paths(spark))
    for _ in replay_exports(
        table(spark, data_dir, "csv_exports"), stream.landing, num_batches
    ):
        stream.catch_up()
    return (
        stream.read()
        .groupBy("file_name", "year", "month")
        .agg(count("*").alias("record_count"))
    )


STREAM_BRONZE_INGEST_SQL = f"SELECT file_name, {MONTH_SQL}, count(*) AS record_count FROM {PARSED_SQL} GROUP BY ALL"


def stream_silver_clean(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Clean incoming lines into Silver, deduplicating across deliveries."""
    # A replay batch's files are not in arrival order, so read them all at once to find the earliest duplicate.
    return _replay_and_read(
        SilverStream(spark, *_new_stream_paths(spark), batch_bytes=None),
        data_dir,
        num_batches,
    )


STREAM_SILVER_CLEAN_SQL = f"""
SELECT {LINE_SQL}, {MONTH_SQL}, quantity < 0 AS is_return, min(received_at) AS first_received_at
FROM invoice_feed WHERE {VALID_SQL} GROUP BY ALL"""


def stream_invoice_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Upsert one summary row per invoice as its lines arrive."""
    return _replay_and_read(
        InvoiceStream(spark, *_new_stream_paths(spark)), data_dir, num_batches
    )


STREAM_INVOICE_UPSERT_SQL = build_clean_lines_sql(
    "SELECT * EXCLUDE (year, month, hour, day_name) FROM invoices", "invoice_feed"
)


def stream_customer_totals(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Incrementally update each customer's spend, order count and purchase dates."""
    return _replay_and_read(
        CustomerStream(spark, *_new_stream_paths(spark)), data_dir, num_batches
    )


STREAM_CUSTOMER_TOTALS_SQL = build_clean_lines_sql(
    """
    SELECT customer_id, customer_total_spend, coalesce(frequency, 0) AS frequency,
        coalesce(monetary, 0)::DECIMAL(28,2) AS monetary, first_purchase_date, last_purchase_date
    FROM (SELECT customer_id, sum(revenue)::DECIMAL(28,2) AS customer_total_spend FROM clean GROUP BY ALL)
    LEFT JOIN customer_totals USING (customer_id)""",
    "invoice_feed",
)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Incrementally update daily revenue per sales region, accepting lines up to one day late."""
    regions_df = table(spark, data_dir, "country_regions")
    return _replay_and_read(
        DailyRevenueStream(spark, *_new_stream_paths(spark), regions_df),
        data_dir,
        num_batches,
    )


STREAM_DAILY_REVENUE_SQL = build_clean_lines_sql(
    """
    SELECT invoice_date::DATE AS invoice_day, sales_region, count(*) AS line_count,
        sum(greatest(revenue, 0))::DECIMAL(28,2) AS sales_revenue, sum(revenue)::DECIMAL(28,2) AS net_revenue
    FROM clean LEFT JOIN country_regions USING (country) GROUP BY ALL""",
    "(SELECT * FROM invoice_feed WHERE received_at BETWEEN invoice_date AND invoice_date + INTERVAL 24 HOUR)",
)


def stream_late_lines(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Compute daily lateness metrics and quarantine lines that arrive more than one day late."""
    return _replay_and_read(
        LateLinesStream(spark, *_new_stream_paths(spark)), data_dir, num_batches
    )


STREAM_LATE_LINES_SQL = """
SELECT received_at::DATE AS received_day, count(*) AS total_lines, count(*) - count(delay) AS undated_lines,
    count(*) FILTER (delay < 0) AS early_lines, count(*) FILTER (delay BETWEEN 0 AND 86400) AS on_time_lines,
    count(*) FILTER (delay > 86400) AS late_lines, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(invoice_date)) / 1000000 AS delay FROM invoice_feed)
GROUP BY ALL"""


def stream_trending_products(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Maintain the top 10 products by units sold for each seven-day sliding window."""
    return _replay_and_read(
        TrendingStream(spark, *_new_stream_paths(spark)), data_dir, num_batches
    )


STREAM_TRENDING_PRODUCTS_SQL = build_clean_lines_sql(
    """
    SELECT window_start,
        (row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, stock_code))::INT AS rank,
        stock_code, sum(quantity)::BIGINT AS quantity_sold
    FROM (SELECT *, invoice_date::DATE - unnest(range(7))::INT AS window_start FROM clean)
    WHERE quantity > 0 AND stock_code IS NOT NULL AND window_start IS NOT NULL
    GROUP BY window_start, stock_code QUALIFY rank <= 10""",
    "invoice_feed",
)


def stream_invoice_corrections(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Incrementally update product totals as reloaded invoice documents correct or retract lines."""
    stream = CorrectionStream(spark, *_new_stream_paths(spark))
    for _ in replay_rows(
        table(spark, data_dir, "invoice_documents"),
        "document_id",
        stream.landing,
        num_batches,
    ):
        stream.catch_up()
    return stream.read()


STREAM_INVOICE_CORRECTIONS_SQL = f"""
SELECT stock_code, description, count(*) FILTER (is_current) AS line_count,
    count(DISTINCT invoice_id) FILTER (is_current) AS total_orders,
    coalesce(sum(quantity) FILTER (is_current), 0)::BIGINT AS net_quantity,
    coalesce(sum(revenue) FILTER (is_current), 0)::DECIMAL(28,2) AS net_revenue,
    count(DISTINCT invoice_id) - total_orders AS withdrawn_orders
FROM ({DOCUMENT_LINE_ITEMS_SQL}) JOIN (
    SELECT document_id,
        row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC, document_id DESC) = 1 AS is_current
    FROM {DOCUMENTS_SQL} WHERE invoice_id IS NOT NULL AND items IS NOT NULL) USING (document_id)
GROUP BY stock_code, description"""


def stream_progress_monitor(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Monitor the invoice stream and return the event log of batches, failures and stalls."""
    stream = InvoiceStream(spark, *_new_stream_paths(spark))
    monitor = StreamMonitor(spark, f"{stream.home}/events")
    for _ in replay_feed(feed(spark, data_dir), stream.landing, num_batches):
        monitor.watch(stream.start())
    return monitor.events()


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    """Return new paths for a stream's landing directory and working directory."""
    scratch_dir = new_scratch_path(spark, "stream")
    return f"{scratch_dir}/landing", f"{scratch_dir}/home"


def _replay_and_read(stream: Stream, data_dir: str, num_batches: int) -> DataFrame:
    for _ in replay_feed(feed(stream.spark, data_dir), stream.landing, num_batches):
        stream.catch_up()
    return stream.read()
