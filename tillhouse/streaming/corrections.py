"""Maintain product totals as invoice documents are reloaded with corrected or withdrawn lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import join_back, skew_safe_semi_join
from tillhouse.operators.key_ranges import key_range_predicate
from tillhouse.plans import archive
from tillhouse.schemas import DOCUMENT_DUMP, LONG, PRODUCT_KEY, TEXT, TOTAL, record
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.base import Stream

_MEASURES_SCHEMA = record(
    line_count=LONG,
    total_orders=LONG,
    net_quantity=LONG,
    net_revenue=TOTAL,
    withdrawn_orders=LONG,
)
_TOTALS_SCHEMA = record(
    record(stock_code=TEXT, description=TEXT), _MEASURES_SCHEMA, batch=LONG
)


class CorrectionStream(Stream):
    """Maintain product totals from the most recently loaded version of each invoice, regardless of arrival order.

    Each batch stores its invoice version aggregates, retracts those invoices' previous contributions from
    the totals and adds their new ones. Each total records its last batch ID, so replays are not double-counted.
    """

    source = DOCUMENT_DUMP

    def writer(self) -> DataStreamWriter:
        return self.deliveries().writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        path = f"{self.home}/listings"
        versions_df = _aggregate_invoice_versions(batch_df)
        versions_df.sortWithinPartitions("invoice_id").write.parquet(
            f"{path}/batch={batch_id}", "overwrite"
        )
        stored_df = spark.read.schema(record(versions_df.schema, batch=LONG)).parquet(
            path
        )
        new_df = stored_df.filter(col("batch") == batch_id)
        affected_df = skew_safe_semi_join(
            stored_df.filter(key_range_predicate(new_df, "invoice_id")),
            new_df,
            ["invoice_id"],
        )
        signs = when(col("batch") < batch_id, lit([1, -1])).otherwise(lit([1]))
        deltas_df = materialize(
            _compute_product_deltas(
                materialize(affected_df.withColumn("sign", explode(signs)))
            )
        )

        table = self._table(spark)
        combined_df = skew_safe_semi_join(
            table.read(), deltas_df, PRODUCT_KEY
        ).unionByName(deltas_df, allowMissingColumns=True)
        sums = [
            F.sum(measure.name).cast(measure.dataType).alias(measure.name)
            for measure in _MEASURES_SCHEMA
        ]
        totals_df = combined_df.groupBy(*PRODUCT_KEY).agg(
            *sums, F.max("batch").alias("batch")
        )
        pending_df = totals_df.filter(~col("batch").eqNullSafe(batch_id))
        table.upsert(pending_df.withColumn("batch", lit(batch_id).cast(LONG)))

    def read(self) -> DataFrame:
        return self._table(self.spark).read().drop("batch")

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.home}/table", _TOTALS_SCHEMA, PRODUCT_KEY)


def _aggregate_invoice_versions(documents_df: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue by invoice version and product. Empty versions yield a row with zero lines."""
    versions_df = archive.parse_documents(documents_df, archive.ITEM_FIELDS).dropna(
        subset=["invoice_id", "line_items"]
    )
    version = struct("loaded_at", "document_id").alias("version")
    return (
        versions_df.select(
            "invoice_id", version, posexplode_outer("line_items").alias("index", "item")
        )
        .select("*", "item.*")
        .groupBy("invoice_id", "version", *PRODUCT_KEY)
        .agg(
            count("index").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _compute_product_deltas(versions_df: DataFrame) -> DataFrame:
    """Compute per-product deltas: the measures for rows with `sign` 1 minus those for rows with `sign` -1."""
    invoice_keys = ["sign", "invoice_id"]
    latest_df = versions_df.groupBy(*invoice_keys).agg(
        F.max("version").alias("current"), count("*").alias("weight")
    )
    is_current = col("version") == col("current")
    per_invoice_df = (
        join_back(versions_df.filter(col("lines") > 0), latest_df, invoice_keys)
        .groupBy(*invoice_keys, *PRODUCT_KEY)
        .agg(
            *[
                sum_or_zero(when(is_current, col(name))).alias(name)
                for name in ("lines", "units", "revenue")
            ]
        )
    )
    has_lines = (col("lines") > 0).cast("int")
    measures = [
        col("lines"),
        has_lines,
        col("units"),
        col("revenue").cast(TOTAL),
        1 - has_lines,
    ]
    signed_sums = [
        F.sum(when(col("sign") > 0, measure).otherwise(-measure))
        for measure in measures
    ]
    return (
        per_invoice_df.groupBy(*PRODUCT_KEY)
        .agg(*signed_sums)
        .toDF(*PRODUCT_KEY, *_MEASURES_SCHEMA.fieldNames())
    )
