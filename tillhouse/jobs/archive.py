"""Jobs that process a dump of invoice documents. Each job parses the JSON only once."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillhouse.plans import archive
from tillhouse.sources.scratch import materialize, materialize_with_metrics, store

logger = logging.getLogger(__name__)


def flatten_documents(dump_df: DataFrame) -> DataFrame:
    """Flatten nested items into invoice lines. Unreadable documents are counted, logged and skipped."""
    documents_df, metrics = materialize_with_metrics(
        archive.parse_documents(dump_df, archive.ITEM_FIELDS).drop("json_body"),
        documents=count("*"),
        unreadable=count_if(col("defect") == archive.UNREADABLE),
    )
    logger.info(
        "%d of %d documents are unreadable", metrics["unreadable"], metrics["documents"]
    )
    return archive.line_items(documents_df)


def audit_documents(dump_df: DataFrame) -> DataFrame:
    """Return each document's audit result and the number of times its invoice was loaded."""
    return archive.with_version_count(
        materialize(
            archive.audit(archive.parse_documents(dump_df, archive.AUDIT_FIELDS))
        )
    )


def compact_documents(dump_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each invoice's latest document to `collection` and quarantine invalid documents in `set_aside`.

    Return the new collection as read back from storage. Bodies are preserved byte for byte, so it is also a
    valid dump. Neither directory may already exist, so the only copy of a collection is never overwritten.
    """
    documents_df = store(archive.parse_documents(dump_df, archive.TOTAL_FIELDS))
    documents_df.dropna(subset="defect").select(
        *dump_df.columns, "defect"
    ).write.parquet(f"{output_dir}/set_aside")
    latest_df = archive.latest_documents(documents_df)
    latest_df.write.parquet(f"{output_dir}/collection")
    return dump_df.sparkSession.read.schema(latest_df.schema).parquet(
        f"{output_dir}/collection"
    )
