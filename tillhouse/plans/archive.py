"""Parse, audit and compact a dump of stored invoice documents.

A dump has one row per insert: a unique `document_id`, `loaded_at` and the `json_body`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.json_fields import convert, is_one_object, parse_as_text
from tillhouse.operators.expand import with_pushdown_barrier
from tillhouse.operators.joins import join_back
from tillhouse.schemas import AMOUNT, LINE_ITEM, LONG, TEXT, TIME, TOTAL, record

# The fields each job needs in addition to the key; other fields are not cast.
ITEM_FIELDS = record(
    customer_id=LONG, invoice_date=TIME, line_items=ArrayType(LINE_ITEM)
)
TOTAL_FIELDS = record(total_items=LONG, total_revenue=TOTAL)
AUDIT_FIELDS = record(TOTAL_FIELDS, line_items=ArrayType(record(revenue=AMOUNT)))

UNREADABLE, NO_KEY = "unreadable", "no_key"


def parse_documents(dump: DataFrame, fields: StructType) -> DataFrame:
    """Parse `json_body`, adding `invoice_id`, the given fields and a `defect` that is null for valid documents.

    Fields that are missing or fail to cast are null. Monthly loads store the key as `Invoice`.
    """
    schema = record(record(invoice_id=TEXT, Invoice=TEXT), fields)
    body, parsed = col("json_body"), col("parsed")
    key = coalesce(
        convert(parsed["invoice_id"], TEXT), convert(parsed["Invoice"], TEXT)
    )
    return with_pushdown_barrier(
        dump, "parsed", when(is_one_object(body), parse_as_text(body, schema))
    ).select(
        *dump.columns,
        when(parsed.isNull(), UNREADABLE).when(key.isNull(), NO_KEY).alias("defect"),
        key.alias("invoice_id"),
        *[
            convert(parsed[field.name], field.dataType).alias(field.name)
            for field in fields
        ],
    )


def line_items(documents: DataFrame) -> DataFrame:
    """Explode documents parsed with `ITEM_FIELDS` into one row per line item, with values as stored."""
    header_columns = ["invoice_id", "customer_id", "invoice_date"]
    return documents.select(
        "document_id", *header_columns, posexplode("line_items").alias("index", "item")
    ).select(
        "document_id",
        (col("index") + 1).alias("item_number"),
        *header_columns,
        "item.*",
    )


def audit(documents: DataFrame) -> DataFrame:
    """Return the first failed check, or 'ok', for each document parsed with `AUDIT_FIELDS`."""
    zero = lit(0).cast(TOTAL)
    item_revenue = aggregate(
        "line_items",
        zero,
        lambda acc, item: (acc + coalesce(item["revenue"], zero)).cast(TOTAL),
    )
    status = (
        when(col("line_items").isNull(), "summary_only")
        .when(~col("total_items").eqNullSafe(size("line_items")), "count_mismatch")
        .when(~col("total_revenue").eqNullSafe(item_revenue), "revenue_mismatch")
        .otherwise("ok")
    )
    return documents.select(
        "document_id", "invoice_id", coalesce("defect", status).alias("verdict")
    )


def with_version_count(documents: DataFrame) -> DataFrame:
    """Add `copies`, the number of documents with the same `invoice_id`, or null if the key is missing."""
    version_counts = documents.groupBy("invoice_id").agg(
        nullif(count("invoice_id"), lit(0)).alias("copies"), count("*").alias("weight")
    )
    return join_back(documents, version_counts, ["invoice_id"])


def latest_documents(documents: DataFrame) -> DataFrame:
    """Return the most recently loaded document for each invoice, with a `versions_dropped` count.

    Partial aggregation keeps only each task's latest version of an invoice before the shuffle.
    """
    value_columns = [
        name for name in documents.columns if name not in ("invoice_id", "defect")
    ]
    return (
        documents.filter(col("defect").isNull())
        .groupBy("invoice_id")
        .agg(
            max_by(struct(*value_columns), struct("loaded_at", "document_id")).alias(
                "latest"
            ),
            (count("*") - 1).alias("versions_dropped"),
        )
        .select("invoice_id", "latest.*", "versions_dropped")
    )
