"""Raw CSV exports: ingestion, validation and the end-to-end pipeline to the marts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import quarantine, stages
from tillhouse.operators.placement import ensure_parallelism
from tillhouse.plans import bronze
from tillhouse.queries.inputs import write_export_files, new_lake, table
from tillhouse.queries.shared_sql import LINE_SQL, MONTH_SQL, build_clean_lines_sql
from tillhouse.sources.scratch import new_scratch_path

FIELDS_SQL = r"""(
    SELECT *, list_transform(
        regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%'
            THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE x END, '')) AS f
    FROM csv_exports WHERE csv_line <> '' AND csv_line NOT LIKE 'Invoice,%')"""

PARSED_SQL = rf"""(
    SELECT *, f[1] AS invoice, f[2] AS stock_code, f[3] AS description,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INT) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9] [0-9][0-9]?:[0-9][0-9]')
            THEN try_strptime(regexp_replace(f[5], '/([0-9][0-9]) ', '/20\1 '), '%m/%d/%Y %H:%M')
        END AS invoice_date,
        CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9][0-9]?)?') THEN try_cast(f[6] AS DECIMAL(12,2)) END AS price,
        CASE WHEN regexp_full_match(f[7], '[0-9]+(\.0)?')
            THEN try_cast(split_part(f[7], '.', 1) AS BIGINT) END AS customer_id,
        f[8] AS country
    FROM {FIELDS_SQL})"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into a typed Bronze layer and return the stored rows."""
    return stages.ingest_bronze(
        new_lake(spark), write_export_files(spark, data_dir)
    ).rows


BRONZE_INGEST_SQL = f"SELECT {LINE_SQL}, {MONTH_SQL} FROM {PARSED_SQL}"


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from the CSV exports to the marts and return row counts and revenue per dataset."""
    lake = stages.run_stages(
        spark, new_scratch_path(spark, "lake"), write_export_files(spark, data_dir)
    )
    return stages.get_dataset_totals(lake)


FULL_REFRESH_SQL = build_clean_lines_sql(
    f"""
    SELECT dataset, row_count, total_revenue::DECIMAL(28,2) AS total_revenue FROM (
        SELECT 'bronze' AS dataset, count(*) AS row_count, NULL AS total_revenue FROM {PARSED_SQL}
        UNION ALL SELECT 'silver', count(*), NULL FROM clean
        UNION ALL SELECT 'gold', count(*), coalesce(sum(revenue), 0) FROM clean
        UNION ALL SELECT 'fact_invoices', count(*), coalesce(sum(total_revenue), 0) FROM invoices
        UNION ALL SELECT 'dim_customers', count(*), coalesce(sum(total_revenue), 0) FROM customers
        UNION ALL SELECT 'dim_products', count(*), coalesce(sum(total_revenue), 0) FROM products)""",
    PARSED_SQL,
)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that do not match the declared schema and return them with the rejection reason."""
    exports = ensure_parallelism(table(spark, data_dir, "csv_exports"))
    quarantined_lines = quarantine.quarantine_malformed_lines(
        exports, new_scratch_path(spark, "quarantine")
    )
    return quarantined_lines.select("line_id", "file_name", "reason", "csv_line")


CSV_QUARANTINE_SQL = f"""
SELECT line_id, file_name,
    CASE WHEN len(f) <> 8 THEN 'field_count'
        WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
        WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
        WHEN f[6] IS NOT NULL AND price IS NULL THEN 'price'
        WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END AS reason,
    csv_line
FROM {PARSED_SQL} WHERE reason IS NOT NULL"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from all its lines to detect schema drift."""
    return bronze.infer_types(ensure_parallelism(table(spark, data_dir, "csv_exports")))


CSV_TYPE_INFERENCE_SQL = rf"""
SELECT file_name, field_number::INT AS field_number,
    CASE WHEN count(v) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) - count(v) AS empty_values
FROM (SELECT file_name, unnest(range(1, 9)) AS field_number, unnest(list_resize(f, 8)) AS v FROM {FIELDS_SQL})
GROUP BY file_name, field_number"""
