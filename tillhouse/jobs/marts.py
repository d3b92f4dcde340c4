"""Persisted data marts: fully built from cleaned lines, then refreshed incrementally per delivery.

A refresh processes only the invoices affected by new deliveries. The mart's Silver version is
committed last, so a refresh that fails partway is not recorded and can safely be retried.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructType

from tillhouse import schemas
from tillhouse.jobs.history import SilverVersion, read_silver_version
from tillhouse.operators.adjacent import gather_adjacent
from tillhouse.operators.census import ShuffleStats, collect_shuffle_stats
from tillhouse.operators.joins import skew_safe_semi_join, null_safe_join
from tillhouse.operators.placement import place
from tillhouse.plans import customers, invoices, products
from tillhouse.sources import files
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.layers import WriteResult
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import union_all

logger = logging.getLogger(__name__)

_FULL_BUILD = 0


class SyncCheckpoint(NamedTuple):
    """A mart's build ID and table version, from which a replica can be synced incrementally."""

    build: str
    version: int


class Mart(ABC):
    """A keyed table stored in `folder`, with its refresh state under `folder/_state`."""

    name: str
    schema: StructType
    keys: list[str]
    # Maximum number of refresh deltas to merge on read.
    max_changes: int

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._table = KeyedTable(
            spark, folder, self.schema, self.keys, self.max_changes
        )

    @staticmethod
    @abstractmethod
    def describe(lines: DataFrame) -> DataFrame:
        """Build the mart rows from the given Gold lines without writing them."""

    @abstractmethod
    def _replace(
        self, lines: DataFrame, known_even: bool, census: ShuffleStats | None
    ) -> WriteResult:
        """Overwrite the table, which also deletes everything else under `folder`."""

    @abstractmethod
    def _replace_from_stored(
        self, lines: DataFrame, census: ShuffleStats | None
    ) -> WriteResult:
        """Like `_replace`, for persisted lines with no skewed invoice key."""

    @abstractmethod
    def _changed_rows(self, affected_lines: DataFrame, merges: int) -> DataFrame:
        """Return the rows to upsert to reach merge count `merges`, given all lines of the affected invoices."""

    def exists(self) -> bool:
        return files.is_complete(self.spark, self.folder)

    def read(self) -> DataFrame:
        files.require_complete(self.spark, self.folder)
        return self._table.read()

    def version(self) -> SilverVersion | None:
        """Return the Silver version the mart reflects, or None if it was built from another source."""
        files.require_complete(self.spark, self.folder)
        return read_silver_version(self.spark, self.folder)

    def rebuild(
        self,
        lines: DataFrame,
        version: SilverVersion | None = None,
        known_even: bool = False,
        census: ShuffleStats | None = None,
    ) -> WriteResult:
        """Rebuild the mart from the given Gold lines and verify its document count.

        Set `known_even` to skip a pass over the data when every invoice is known to fit in one task.
        Passing the result of `collect_line_stats` as `census` also skips a pass.
        """
        return self._begin(self._replace(lines, known_even, census), version)

    def rebuild_from_stored(
        self,
        lines: DataFrame,
        version: SilverVersion | None,
        is_balanced: bool,
        census: ShuffleStats | None = None,
    ) -> WriteResult:
        """Like `rebuild`, for lines that are cheap to rescan. Collecting stats first avoids most shuffles."""
        if not is_balanced:
            return self.rebuild(lines, version, census=census)
        return self._begin(self._replace_from_stored(lines, census), version)

    def _begin(self, stored: WriteResult, version: SilverVersion | None) -> WriteResult:
        files.write_metadata(
            self.spark,
            self.folder,
            build=uuid.uuid4().hex,
            refresh=_FULL_BUILD,
            silver=version,
        )
        logger.info("%s: %d documents", self.name, stored.row_count)
        return stored

    def refresh(self, affected_lines: DataFrame, version: SilverVersion) -> int:
        """Apply the checkpointed `affected_invoice_lines` since the mart's version and return the changed row count.

        The refreshed mart is equivalent to a full build from the given Silver `version`.
        """
        upserted_count = self._table.upsert(
            self._changed_rows(affected_lines, version.merges)
        )
        files.write_metadata(
            self.spark,
            self.folder,
            build=self._note()["build"],
            refresh=version.merges,
            silver=version,
        )
        logger.info("%s: %d documents changed", self.name, upserted_count)
        return upserted_count

    def mark(self) -> SyncCheckpoint:
        return SyncCheckpoint(self._note()["build"], self._table.version())

    def changed_since(self, checkpoint: SyncCheckpoint) -> DataFrame | None:
        """Return the rows upserted since `checkpoint`, or None if the mart has been rebuilt."""
        return (
            self._table.changed_since(checkpoint.version)
            if checkpoint.build == self._note()["build"]
            else None
        )

    def _note(self) -> dict:
        return files.read_latest_metadata(self.spark, self.folder)


class InvoiceMart(Mart):
    """One document per invoice. A refresh rewrites only the invoices that have new lines."""

    name, schema, keys = "fact_invoices", schemas.FACT_INVOICES, ["invoice_id"]
    max_changes = 24
    describe = staticmethod(invoices.build_fact_invoices)

    def _replace(
        self, lines: DataFrame, known_even: bool, census: ShuffleStats | None
    ) -> WriteResult:
        return self._table.replace(
            invoices.build_fact_invoices(lines, known_even, census and census.groups)
        )

    def _replace_from_stored(
        self, lines: DataFrame, census: ShuffleStats | None
    ) -> WriteResult:
        """The layers store most invoices' lines contiguously, so only the remaining invoices are shuffled."""
        grouped = gather_adjacent(
            invoices.document_parts(lines), (census and census.groups) or "invoice"
        )
        if grouped:
            result = self._table.replace(invoices.documents_from_parts(grouped))
            if result.row_count == grouped.group_count:
                return result
            logger.warning(
                "%s: the lines were not read as they were measured; shuffling them all",
                self.name,
            )
        return self._replace(*place(lines, "invoice"), census)

    def _changed_rows(self, affected_lines: DataFrame, merges: int) -> DataFrame:
        return self.describe(
            skew_safe_semi_join(
                affected_lines, affected_lines.filter("is_new"), ["invoice"]
            )
        )


class DimensionMart(Mart):
    """A mart derived from partial aggregates that can be merged across invoices.

    The aggregates are persisted with the mart. A refresh subtracts the affected invoices' old contribution
    and adds the new one, which avoids re-aggregating the full history of a best seller or reseller.
    Scores and ranks are relative and are recomputed for all rows, so a refresh changes most rows.
    """

    max_changes = 2

    @staticmethod
    @abstractmethod
    def tally(lines: DataFrame) -> DataFrame:
        """Aggregate lines into one row of counts, sums and min/max values per key."""

    @staticmethod
    @abstractmethod
    def combine(aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    @staticmethod
    @abstractmethod
    def finish(aggregates: DataFrame) -> DataFrame:
        """Build the final mart rows from the aggregates of all keys."""

    @classmethod
    def describe(cls, lines: DataFrame) -> DataFrame:
        return cls.finish(cls.tally(lines))

    def _replace(
        self, lines: DataFrame, known_even: bool, census: ShuffleStats | None
    ) -> WriteResult:
        return self._store(self.tally(lines))

    def _replace_from_stored(
        self, lines: DataFrame, census: ShuffleStats | None
    ) -> WriteResult:
        return self._store(self.tally(lines))

    def _store(self, aggregates: DataFrame) -> WriteResult:
        aggregates = materialize(aggregates)
        result = self._table.replace(self.finish(aggregates))
        aggregates.write.parquet(self._tallies(_FULL_BUILD))
        return result

    def _changed_rows(self, affected_lines: DataFrame, merges: int) -> DataFrame:
        old_path = self._tallies(self._note()["refresh"])
        new_path = self._tallies(merges)
        files.require_complete(self.spark, old_path)
        new_aggs = self.tally(affected_lines)
        old_aggs = self.tally(affected_lines.filter(~col("is_new")))
        additive_columns = [
            f.name
            for f in old_aggs.schema
            if isinstance(f.dataType, NumericType) and f.name not in self.keys
        ]
        reader = self.spark.read.schema(new_aggs.schema)
        partials = [
            reader.parquet(old_path),
            new_aggs,
            old_aggs.withColumns({name: -col(name) for name in additive_columns}),
        ]
        self.combine(union_all(partials)).write.parquet(new_path, "overwrite")
        return null_safe_join(
            self.finish(reader.parquet(new_path)),
            self.read(),
            self.schema.fieldNames(),
            "left_anti",
        )

    def _tallies(self, refresh: int) -> str:
        return f"{self.folder}/_state/tallies/{refresh}"


class CustomerMart(DimensionMart):
    """One row per customer with sales: totals, RFM score and segment."""

    name, schema, keys = "dim_customers", schemas.DIM_CUSTOMERS, ["customer_id"]
    tally = staticmethod(customers.customer_tallies)
    combine = staticmethod(customers.combine_tallies)
    finish = staticmethod(customers.finish_mart)


class ProductMart(DimensionMart):
    """One row per product with sales: totals, returns, countries and popularity rank."""

    name, schema, keys = "dim_products", schemas.DIM_PRODUCTS, schemas.PRODUCT_KEY
    tally = staticmethod(products.product_tallies)
    combine = staticmethod(products.combine_tallies)
    finish = staticmethod(products.finish_mart)

    def _replace_from_stored(
        self, lines: DataFrame, census: ShuffleStats | None
    ) -> WriteResult:
        return self._store(products.stored_product_tallies(lines, census))


MARTS: dict[str, type[Mart]] = {
    mart.name: mart for mart in (InvoiceMart, CustomerMart, ProductMart)
}


def collect_line_stats(lines: DataFrame, names: Collection[str]) -> ShuffleStats:
    """Collect the shuffle stats needed to build the named marts, in a single scan of the persisted lines."""
    other_keys = [ProductMart.keys] if ProductMart.name in names else []
    return collect_shuffle_stats(
        lines, "invoice", other_keys, with_groups=InvoiceMart.name in names
    )
