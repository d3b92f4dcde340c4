"""Queries over the dump of stored invoice documents."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import archive
from tillhouse.operators.placement import ensure_parallelism
from tillhouse.queries.inputs import table
from tillhouse.sources.scratch import new_scratch_path


def _cast_integer_sql(expression: str, sql_type: str) -> str:
    return f"CASE WHEN try_cast({expression} AS DECIMAL(38,10)) % 1 = 0 THEN try_cast({expression} AS {sql_type}) END"


DOCUMENTS_SQL = f"""(
    SELECT *, coalesce(body ->> 'invoice_id', body ->> 'Invoice') AS invoice_id,
        {_cast_integer_sql("body ->> 'total_items'", "BIGINT")} AS total_items,
        try_cast(body ->> 'total_revenue' AS DECIMAL(28,2)) AS total_revenue,
        CASE WHEN json_type(body -> 'line_items') = 'ARRAY' THEN body -> '$.line_items[*]' END AS items
    FROM (
        SELECT *, CASE WHEN json_valid(json_body) AND regexp_matches(json_body, '^\\s*[{{]') THEN json_body END AS body
        FROM invoice_documents))"""


def document_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored documents back into invoice lines."""
    return archive.flatten_documents(_read_document_dump(spark, data_dir))


DOCUMENT_LINE_ITEMS_SQL = f"""
SELECT document_id, item_number::INT AS item_number, invoice_id,
    {_cast_integer_sql("body ->> 'customer_id'", "BIGINT")} AS customer_id,
    CASE WHEN regexp_full_match((body ->> 'invoice_date'), '[0-9-]+([T ][0-9:.]+)?')
        THEN try_cast(body ->> 'invoice_date' AS TIMESTAMP) END AS invoice_date,
    item ->> 'stock_code' AS stock_code, item ->> 'description' AS description,
    {_cast_integer_sql("item ->> 'quantity'", "INT")} AS quantity, try_cast(item ->> 'price' AS DECIMAL(12,2)) AS price,
    try_cast(item ->> 'revenue' AS DECIMAL(18,2)) AS revenue,
    CASE item ->> 'is_return' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_return
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_number FROM {DOCUMENTS_SQL})"""


def document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each document parses, has an invoice id and has totals that match its line items."""
    return archive.audit_documents(_read_document_dump(spark, data_dir))


DOCUMENT_AUDIT_SQL = f"""
SELECT document_id, invoice_id,
    CASE WHEN body IS NULL THEN 'unreadable' WHEN invoice_id IS NULL THEN 'no_key'
        WHEN items IS NULL THEN 'summary_only' WHEN total_items IS DISTINCT FROM len(items) THEN 'count_mismatch'
        WHEN total_revenue IS DISTINCT FROM coalesce(
            list_sum(list_transform(items, lambda item: try_cast(item ->> 'revenue' AS DECIMAL(18,2)))), 0)
        THEN 'revenue_mismatch' ELSE 'ok' END AS verdict,
    nullif(count(invoice_id) OVER (PARTITION BY invoice_id), 0) AS copies
FROM {DOCUMENTS_SQL}"""


def document_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents appended by reruns, keeping the latest document for each invoice."""
    return archive.compact_documents(
        _read_document_dump(spark, data_dir), new_scratch_path(spark, "compaction")
    ).drop("json_body")


DOCUMENT_COMPACTION_SQL = f"""
SELECT invoice_id, document_id, loaded_at, total_items, total_revenue,
    count(*) OVER (PARTITION BY invoice_id) - 1 AS versions_dropped
FROM {DOCUMENTS_SQL} WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC, document_id DESC) = 1"""


def _read_document_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(table(spark, data_dir, "invoice_documents"))
