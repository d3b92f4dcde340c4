"""Streams that incrementally maintain summary tables.

Running totals are kept in Spark's state store, so a batch's cost depends on its size rather than on history.
Each batch upserts the new totals for the keys it changed. Writing totals rather than increments
makes batch replays idempotent.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.functions.money import total
from tillhouse.operators.joins import skew_safe_semi_join, null_safe_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.repeats import drop_duplicates, fingerprint
from tillhouse.plans import gold, invoices, markets, silver
from tillhouse.schemas import (
    DATE,
    FACT_INVOICES,
    INT,
    LINE_COLUMNS,
    LONG,
    TEXT,
    TIME,
    TOTAL,
    record,
)
from tillhouse.sources import files
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.layers import append_rows
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.streaming.base import Stream
from tillhouse.streaming.lateness import is_on_time


class SummaryStream(Stream):
    """Aggregate valid feed records and upsert the results by `keys` into a table with `schema`."""

    schema: StructType
    keys: list[str]

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Build the streaming aggregation. `df` is validated but may contain duplicates."""

    def writer(self) -> DataStreamWriter:
        valid_df = gold.with_amounts(
            silver.valid_rows(self.deliveries(), self.max_quantity)
        )
        return (
            self.summarize(valid_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table(updates_df.sparkSession).upsert(updates_df)

    def read(self) -> DataFrame:
        return self._table(self.spark).read()

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.home}/table", self.schema, self.keys)


class InvoiceStream(SummaryStream):
    """Maintain one summary row per invoice. An invoice's lines may span batches and arrive out of order."""

    schema = StructType([FACT_INVOICES[name] for name in invoices.SUMMARY_COLUMNS])
    keys = ["invoice_id"]

    def summarize(self, df: DataFrame) -> DataFrame:
        by_invoice = _deduplicate_lines(df).groupBy(col("invoice").alias("invoice_id"))
        return by_invoice.agg(*invoices.summary_aggregates(lit(1)))


class CustomerStream(SummaryStream):
    """Maintain each customer's net spend, order count, total order value, and first and last purchase dates."""

    schema = record(
        customer_id=LONG,
        customer_total_spend=TOTAL,
        frequency=LONG,
        monetary=TOTAL,
        first_purchase_date=TIME,
        last_purchase_date=TIME,
    )
    keys = ["customer_id"]

    def summarize(self, df: DataFrame) -> DataFrame:
        # Streaming does not support exact distinct counts. Instead, each sale emits a (customer, invoice)
        # key alongside its line key, so a single step deduplicates both lines and orders.
        is_sale = ~col("is_return")
        dedup_keys = array(
            fingerprint(LINE_COLUMNS),
            when(is_sale, fingerprint(["customer_id", "invoice"])),
        )
        value_cols = ["customer_id", "invoice_date", "revenue", "is_return"]
        exploded_df = df.select(
            *value_cols, posexplode(dedup_keys).alias("kind", "fact")
        ).dropna(subset="fact")
        deduplicated_df = drop_duplicates(exploded_df, "fact")
        is_line = col("kind") == 0
        sale_date = when(is_line & is_sale, col("invoice_date"))
        return deduplicated_df.groupBy("customer_id").agg(
            total(when(is_line, col("revenue"))).alias("customer_total_spend"),
            count_if(~is_line).alias("frequency"),
            total(when(is_line & is_sale, col("revenue"))).alias("monetary"),
            F.min(sale_date).alias("first_purchase_date"),
            F.max(sale_date).alias("last_purchase_date"),
        )


class DailyRevenueStream(Stream):
    """Maintain revenue by day and sales region from lines received within a day of their invoice date.

    Files can arrive out of order and arbitrarily late, so a watermark cannot tell when a day is complete.
    Instead of using the state store, lines are stored by day and each batch reads only the affected partitions.
    """

    schema = record(
        invoice_day=DATE,
        sales_region=TEXT,
        line_count=LONG,
        sales_revenue=TOTAL,
        net_revenue=TOTAL,
    )
    keys = ["invoice_day", "sales_region"]

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        home: str,
        regions: DataFrame,
        **options: int | None,
    ):
        super().__init__(spark, landing, home, **options)
        self.regions, self.table = regions, KeyedTable(
            spark, f"{home}/table", self.schema, self.keys
        )

    def writer(self) -> DataStreamWriter:
        on_time_df = gold.with_amounts(
            silver.valid_rows(self.deliveries(), self.max_quantity)
        ).filter(is_on_time())
        key_cols = fingerprint(LINE_COLUMNS).alias("line"), to_date(
            "invoice_date"
        ).alias("invoice_day")
        lines_df = markets.with_region(on_time_df, self.regions).select(
            *key_cols, "sales_region", "revenue"
        )
        return lines_df.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append lines that are not already stored, then recompute totals for the affected days."""
        spark = batch_df.sparkSession
        base_path = f"{self.home}/lines"
        batch_df, metrics = materialize_with_metrics(
            batch_df.distinct(), days=collect_set("invoice_day")
        )

        def read_affected_partitions() -> DataFrame:
            paths = [
                path
                for day in metrics["days"]
                if files.exists(spark, path := f"{base_path}/invoice_day={day}")
            ]
            return (
                spark.read.schema(batch_df.schema)
                .option("basePath", base_path)
                .parquet(*paths)
                if paths
                else batch_df.limit(0)
            )

        existing_df = skew_safe_semi_join(
            read_affected_partitions().select("line"), batch_df, ["line"]
        )
        append_rows(
            null_safe_join(batch_df, existing_df, ["line"], "left_anti"),
            base_path,
            by=["invoice_day"],
        )
        totals_df = (
            read_affected_partitions()
            .groupBy(*self.keys)
            .agg(
                count("*").alias("line_count"),
                total(when(col("revenue") > 0, col("revenue"))).alias("sales_revenue"),
                total("revenue").alias("net_revenue"),
            )
        )
        self.table.upsert(totals_df)

    def read(self) -> DataFrame:
        return self.table.read()


class TrendingStream(SummaryStream):
    """Maintain the top-selling products per sliding window of days. Late lines update past windows."""

    schema = record(window_start=DATE, rank=INT, stock_code=TEXT, quantity_sold=LONG)
    keys = ["window_start", "rank"]

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        home: str,
        days: int = 7,
        limit: int = 10,
        **options: int,
    ):
        super().__init__(spark, landing, home, **options)
        self.days, self.limit = days, limit

    def summarize(self, df: DataFrame) -> DataFrame:
        """Sum quantities by product and window. Windows starting in the same block of `days` days share a state row.

        Each line therefore updates at most two state rows, regardless of how many windows contain it.
        """
        purchases_df = _deduplicate_lines(
            gold.filter_purchases(df).dropna(subset=["stock_code", "invoice_date"])
        )
        day = to_date("invoice_date")
        window_start_bounds = date_sub(day, self.days - 1), day
        block_starts = [
            date_sub(start, pmod(unix_date(start), lit(self.days)))
            for start in window_start_bounds
        ]
        window_totals = [
            F.sum(
                when(
                    datediff(day, "block").between(offset, offset + self.days - 1),
                    col("quantity"),
                )
            )
            for offset in range(self.days)
        ]
        return (
            purchases_df.withColumn(
                "block", explode(array_distinct(array(*block_starts)))
            )
            .groupBy("block", "stock_code")
            .agg(array(*window_totals).alias("totals"))
            .select(
                "block",
                "stock_code",
                posexplode("totals").alias("offset", "quantity_sold"),
            )
            .select(
                date_add("block", "offset").alias("window_start"),
                "stock_code",
                "quantity_sold",
            )
            .dropna(subset="quantity_sold")
        )

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert each window's top N. Totals only increase, so only the previous top N and updated products can rank."""
        table = self._table(updates_df.sparkSession)
        candidates_df = (
            table.read()
            .drop("rank")
            .unionByName(updates_df)
            .groupBy("window_start", "stock_code")
            .agg(F.max("quantity_sold").alias("quantity_sold"))
        )
        table.upsert(
            top_per_group(
                candidates_df,
                ["window_start"],
                [desc("quantity_sold"), "stock_code"],
                self.limit,
            )
        )


def _deduplicate_lines(df: DataFrame) -> DataFrame:
    """Deduplicate lines by fingerprint. Duplicates can arrive arbitrarily late, so state is retained indefinitely."""
    return drop_duplicates(
        df.withColumn("line", fingerprint(LINE_COLUMNS)).drop("description"), "line"
    )
