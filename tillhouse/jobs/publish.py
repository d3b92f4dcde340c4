"""Publish results for downstream consumers: document collections, JSON exports, reports and sorted copies."""

import logging
import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    from_json,
    lit,
    row_number,
    struct,
    to_json,
)

from tillhouse.errors import verify_equal
from tillhouse.functions.json_fields import DOCUMENT_FORMAT
from tillhouse.functions.money import total
from tillhouse.jobs.concurrency import run_in_parallel
from tillhouse.jobs.mart_collections import MartCollections
from tillhouse.jobs.marts import MARTS
from tillhouse.operators.ranking import with_row_number
from tillhouse.operators.transit import compress_and_checkpoint
from tillhouse.plans import dashboard, reports, search
from tillhouse.plans.reports import descending_order
from tillhouse.schemas import LONG, MONTH_KEY, PRODUCT_KEY, TEXT, TOTAL, record
from tillhouse.sources.access_paths import (
    ACCESS_PATHS,
    AccessPath,
    read_with_places,
    write_sorted,
)
from tillhouse.sources.csv_files import write_report
from tillhouse.sources.documents import (
    BATCH_DOCUMENTS,
    DocumentStore,
    FolderStore,
    read_document,
    write_document,
)
from tillhouse.sources.tables import union_all

logger = logging.getLogger(__name__)

GOLD_VIEW = "transactions"
# An export collects one boundary ID per range of chunks. Ranges grow as needed to keep their count within this limit.
MAX_EXPORT_RUNS = 200_000


class ReportSpec(NamedTuple):
    """A report's builder, its sort order, and the column summed as a control total to verify the file."""

    build: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column | str]]
    control_column: str


REPORTS = {
    "monthly_revenue_trends": ReportSpec(
        reports.monthly_revenue, lambda: MONTH_KEY, "total_revenue"
    ),
    "top_customers": ReportSpec(
        reports.top_customers,
        lambda: descending_order("total_spend", "customer_id", "country"),
        "total_spend",
    ),
    "top_products": ReportSpec(
        reports.top_products_by_revenue,
        lambda: descending_order("total_revenue", *PRODUCT_KEY),
        "total_revenue",
    ),
    "sales_by_country": ReportSpec(
        reports.sales_by_country,
        lambda: descending_order("total_revenue", "country"),
        "total_revenue",
    ),
    "return_rate_analysis": ReportSpec(
        reports.return_rates,
        lambda: descending_order("return_rate", *PRODUCT_KEY),
        "return_rate",
    ),
}


def write_business_reports(gold: DataFrame, folder: str) -> DataFrame:
    """Register Gold as the temp view `transactions` and write each business report from it as a CSV file.

    Returns the row count and control total of each file, computed by reading it back.
    """
    spark = gold.sparkSession
    gold.createOrReplaceTempView(GOLD_VIEW)
    transactions = spark.table(GOLD_VIEW)

    def export_report(name: str) -> DataFrame:
        spec = REPORTS[name]
        return write_report(
            spec.build(transactions), f"{folder}/{name}", spec.order()
        ).agg(
            lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total(spec.control_column).alias("control_total"),
        )

    return union_all(run_in_parallel(spark, export_report, REPORTS))


def write_mart_reports(
    invoices: DataFrame, customers: DataFrame, products: DataFrame, folder: str
) -> None:
    """Write a CSV file for each report that can be built from the marts without reading Gold."""
    for name, report, order in [
        (
            "basket_by_country",
            dashboard.basket_by_country(invoices),
            descending_order("avg_basket_value", "country"),
        ),
        (
            "customer_segments",
            dashboard.segment_rollup(customers),
            descending_order("total_revenue", "customer_segment"),
        ),
        (
            "best_earners",
            dashboard.best_earners(products),
            descending_order("total_revenue", *PRODUCT_KEY),
        ),
        ("peak_hours", dashboard.peak_hours(invoices), ["hour"]),
        ("retention", dashboard.retention_metrics(customers), ["total_customers"]),
    ]:
        write_report(report, f"{folder}/{name}", order)


def write_dashboard_snapshot(
    invoices: DataFrame, customers: DataFrame, products: DataFrame, folder: str
) -> DataFrame:
    """Write the overview page as a single JSON document that a dashboard can render without Spark."""
    write_document(dashboard.build_snapshot(invoices, customers, products), folder)
    return read_document(invoices.sparkSession, folder, dashboard.SNAPSHOT)


def publish_marts(
    marts: Mapping[str, DataFrame], store: DocumentStore
) -> dict[str, int]:
    """Overwrite each mart's collection, then verify and return the document counts."""

    def publish(name: str) -> int:
        published_count = MartCollections(store).replace(name, marts[name])
        verify_equal(f"documents in {name}", published_count, store.count(name))
        logger.info("published %d documents to %s", published_count, name)
        return published_count

    return dict(zip(marts, run_in_parallel(_get_spark_session(marts), publish, marts)))


def query_live_dashboard(store: DocumentStore, requests: DataFrame) -> DataFrame:
    """Return the overview chart points and the records matching the search requests, using only the store.

    Each record is serialized as JSON, and its `position` is the ID of the first request that matched it.
    """
    collections = MartCollections(store)

    def fetch_section(section: str, name: str, requested_ids: DataFrame) -> DataFrame:
        records, (key,) = collections.fetch(name, requested_ids), MARTS[name].keys
        return records.join(requested_ids, key).select(
            lit(section).alias("section"),
            col("request_id").alias("position"),
            col(key).cast(TEXT).alias("label"),
            col("total_revenue").alias("value"),
            to_json(struct(*records.columns), DOCUMENT_FORMAT).alias("record"),
        )

    sections = [
        fetch_section(
            "customer", "dim_customers", search.requested_customer_ids(requests)
        ),
        fetch_section(
            "invoice", "fact_invoices", search.requested_invoice_ids(requests)
        ),
        dashboard.chart_points(
            dashboard.build_snapshot(*map(collections.summaries, MARTS)),
            TOTAL.simpleString(),
        ),
    ]
    return union_all(sections, fill_missing=True)


def get_collection_totals(store: FolderStore) -> DataFrame:
    """Return the document count and total revenue of each mart collection in the store."""
    return union_all(
        store.read(name, record(total_revenue=TOTAL)).agg(
            lit(name).alias("collection"),
            F.count("*").alias("documents"),
            total("total_revenue").alias("total_revenue"),
        )
        for name in store.collections()
        if name in MARTS
    )


def export_invoice_chunks(
    invoices: DataFrame,
    folder: str,
    chunk_size: int = BATCH_DOCUMENTS,
    compression: str = "none",
) -> DataFrame:
    """Export the persisted invoice mart to a new folder as JSON Lines chunks, and return the written rows.

    Chunks are ordered by `invoice_id`, so the output is deterministic and a consumer can resume from
    any chunk. Only the IDs are numbered globally, to find range boundaries that align with whole chunks.
    The documents are then shuffled once, by range. For large exports, set a `compression` such as 'gzip'.
    """
    count = invoices.count()
    range_size = chunk_size * max(math.ceil(count / chunk_size / MAX_EXPORT_RUNS), 1)
    ids = with_row_number(invoices.select("invoice_id"), ["invoice_id"], "position")
    boundary_ids = np.sort(
        ids.filter(col("position") % range_size == 0).toArrow()["invoice_id"]
    )

    @arrow_udf(LONG)
    def get_range_index(invoice_ids: pa.Array) -> pa.Array:
        return pa.array(
            boundary_ids.searchsorted(invoice_ids.to_numpy(zero_copy_only=False))
        )

    position = col("run") * range_size + row_number().over(
        Window.partitionBy("run").orderBy("invoice_id")
    )
    chunks = invoices.withColumn("run", get_range_index("invoice_id")).select(
        to_json(struct(*invoices.columns), DOCUMENT_FORMAT).alias("document"),
        ceil(position / chunk_size).alias("chunk_number"),
    )
    chunks.write.partitionBy("chunk_number").text(folder, compression)

    written_df = invoices.sparkSession.read.schema(
        record(document=TEXT, chunk_number=LONG)
    ).text(folder)
    verify_equal("exported documents", count, written_df.count())
    totals = from_json(
        "document", record(invoice_id=TEXT, total_items=LONG, total_revenue=TOTAL)
    )
    return written_df.withColumn("totals", totals).select(
        "totals.invoice_id",
        "chunk_number",
        "totals.total_items",
        "totals.total_revenue",
        "document",
    )


def write_sorted_copies(
    marts: Mapping[str, DataFrame], folder: str, file_count: int | None = None
) -> DataFrame:
    """Write a sorted mart copy for each access path, and return each record's file and position."""
    spark = _get_spark_session(marts)
    compressed_marts = {
        name: compress_and_checkpoint(marts[name])
        for name in {path.mart for path in ACCESS_PATHS}
    }

    def write_copy(path: AccessPath) -> DataFrame:
        mart = MARTS[path.mart]
        target = f"{folder}/{path.name}"
        write_sorted(
            marts[path.mart],
            path,
            mart.keys,
            target,
            file_count,
            compressed_marts[path.mart],
        )
        return read_with_places(spark, target, mart.schema).select(
            lit(path.name).alias("access_path"),
            "position",
            col(mart.keys[0]).cast(TEXT).alias("record_id"),
            (
                col("description")
                if "description" in mart.keys
                else lit(None).cast(TEXT)
            ).alias("description"),
            concat(lit(f"{path.name}/"), "file_name").alias("file_name"),
        )

    return union_all(run_in_parallel(spark, write_copy, ACCESS_PATHS))


def _get_spark_session(marts: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(marts.values())).sparkSession
