"""Queries that build and publish the invoice, customer and product marts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import publish
from tillhouse.jobs.marts import MARTS
from tillhouse.operators.placement import place
from tillhouse.plans import invoices, silver
from tillhouse.queries.inputs import (
    gold_lines_by_invoice,
    lake_with_marts,
    new_lake,
    new_store,
    raw_lines,
    clean_and_enrich,
)
from tillhouse.queries.shared_sql import build_clean_lines_sql
from tillhouse.schemas import LINE_ITEM
from tillhouse.sources.scratch import materialize, new_scratch_path


def fact_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invoice mart: one document per invoice with its totals and embedded line items."""
    lines, is_balanced = place(silver.orders(raw_lines(spark, data_dir)), "invoice")
    return (
        new_lake(spark)
        .mart("fact_invoices")
        .rebuild(clean_and_enrich(lines), known_even=is_balanced)
        .rows
    )


FACT_INVOICES_SQL = build_clean_lines_sql("""
    SELECT * FROM invoices JOIN (
        SELECT invoice AS invoice_id,
            list(struct_pack(stock_code, description, quantity, price, revenue, is_return)
                ORDER BY stock_code NULLS FIRST, description, quantity, price) AS line_items
        FROM clean GROUP BY invoice) USING (invoice_id)""")


def fact_invoice_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each invoice's line items to support invoices too large for a single document."""
    lines = gold_lines_by_invoice(spark, data_dir).select(
        "invoice", *LINE_ITEM.fieldNames()
    )
    return invoices.paginate_invoices(materialize(lines))


_ITEM_ORDER_SQL = "ORDER BY stock_code NULLS FIRST, description, quantity, price"
FACT_INVOICE_PAGES_SQL = build_clean_lines_sql(f"""
    SELECT invoice AS invoice_id, page_number, max(page_number) OVER (PARTITION BY invoice) AS page_count,
        count(*) AS page_items, sum(revenue)::DECIMAL(28,2) AS page_revenue,
        list(struct_pack(stock_code, description, quantity, price, revenue, is_return) {_ITEM_ORDER_SQL}) AS line_items
    FROM (
        SELECT *, ceil(row_number() OVER (PARTITION BY invoice {_ITEM_ORDER_SQL}) / {invoices.PAGE_ITEMS})::BIGINT
            AS page_number
        FROM clean)
    GROUP BY invoice, page_number""")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer mart: purchase totals, RFM score and segment."""
    return (
        new_lake(spark)
        .mart("dim_customers")
        .rebuild(gold_lines_by_invoice(spark, data_dir))
        .rows
    )


DIM_CUSTOMERS_SQL = build_clean_lines_sql("SELECT * FROM customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product mart: sales, returns, countries sold and popularity rank."""
    return (
        new_lake(spark)
        .mart("dim_products")
        .rebuild(gold_lines_by_invoice(spark, data_dir))
        .rows
    )


PRODUCT_ROWS_SQL = """
    SELECT stock_code, description, total_quantity_sold, total_revenue, total_orders, average_price,
        coalesce(returned, 0)::BIGINT AS total_returns,
        100 * total_returns / nullif(total_quantity_sold + total_returns, 0) AS return_rate,
        countries_sold, country_count, popularity_rank
    FROM products LEFT JOIN (
        SELECT stock_code, -sum(quantity) AS returned FROM clean WHERE is_return GROUP BY ALL) USING (stock_code)"""
DIM_PRODUCTS_SQL = build_clean_lines_sql(PRODUCT_ROWS_SQL)


def mart_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts as JSON collections twice to exercise idempotency, and return totals per collection."""
    marts = _build_stored_marts(spark, data_dir)
    store = new_store(spark)
    publish.publish_marts(marts, store)
    publish.publish_marts(marts, store)
    return publish.get_collection_totals(store)


MART_DOCUMENT_LOAD_SQL = build_clean_lines_sql("""
    SELECT collection, documents, coalesce(revenue, 0)::DECIMAL(28,2) AS total_revenue FROM (
        SELECT 'fact_invoices' AS collection, count(*) AS documents, sum(total_revenue) AS revenue FROM invoices
        UNION ALL SELECT 'dim_customers', count(*), sum(total_revenue) FROM customers
        UNION ALL SELECT 'dim_products', count(*), sum(total_revenue) FROM products)""")


def mart_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts sorted for lookups by customer, date and revenue, and return each record's position."""
    return publish.write_sorted_copies(
        _build_stored_marts(spark, data_dir), new_scratch_path(spark, "layout")
    )


RECORD_POSITIONS_SQL = build_clean_lines_sql("""
    SELECT 'invoices_by_customer' AS access_path, row_number() OVER (ORDER BY customer_id, invoice_id) AS position,
        invoice_id AS record_id, NULL AS description FROM invoices
    UNION ALL SELECT 'invoices_by_date', row_number() OVER (ORDER BY invoice_date NULLS FIRST, invoice_id),
        invoice_id, NULL FROM invoices
    UNION ALL SELECT 'customers_by_revenue', row_number() OVER (ORDER BY total_revenue DESC, customer_id),
        customer_id::VARCHAR, NULL FROM customers
    UNION ALL SELECT 'products_by_revenue',
        row_number() OVER (ORDER BY total_revenue DESC, stock_code NULLS FIRST, description),
        stock_code, description FROM products""")


def invoice_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invoice mart as JSON documents in deterministic, numbered chunks."""
    mart = fact_invoices(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    return publish.export_invoice_chunks(mart, export_dir, compression="gzip")


INVOICE_TOTALS_SQL = build_clean_lines_sql(
    "SELECT invoice_id, total_items, total_revenue FROM invoices"
)


def _build_stored_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    lake = lake_with_marts(spark, data_dir)
    return {name: lake.current(name) for name in MARTS}
