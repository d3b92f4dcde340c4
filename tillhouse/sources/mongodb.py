"""MongoDB document store. Requires this package and the optional `pymongo` dependency on every node."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from importlib import import_module
from itertools import islice
from types import ModuleType
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, sha2, struct, to_json
from pyspark.sql.types import StructType

from tillhouse.functions.json_fields import DOCUMENT_FORMAT
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.placement import task_count
from tillhouse.sources.access_paths import ACCESS_PATHS
from tillhouse.sources.documents import BATCH_DOCUMENTS

# IDs are hex digests, so ranges over a prefix of this length split a collection evenly across tasks.
_ID_DIGITS = 8


def import_pymongo() -> ModuleType:
    try:
        return import_module("pymongo")
    except ImportError as error:
        raise ImportError(
            "using MongoDB needs pymongo: install tillhouse[mongodb]"
        ) from error


@dataclass(frozen=True)
class MongoStore:
    """Document store that replaces a collection by loading a staging collection in parallel and renaming it.

    The rename is atomic, so readers never see a partially loaded collection. Each `_id` is derived from
    the document's key, which makes task retries idempotent.
    """

    uri: str = field(repr=False)
    database: str
    client_library: Callable[[], ModuleType] = import_pymongo
    batch_documents: int = BATCH_DOCUMENTS
    has_indexes: ClassVar[bool] = True

    @property
    def location(self) -> str:
        return f"{self.uri.rpartition('@')[2].partition('?')[0]}/{self.database}"

    def replace(self, collection: str, df: DataFrame, keys: list[str]) -> int:
        with self._connected() as database:
            staging = database.create_collection(
                f"{collection}_loading_{uuid.uuid4().hex}"
            )
            try:
                written_count = self.upsert(staging.name, df, keys)
                for access_path in ACCESS_PATHS:
                    if access_path.mart == collection:
                        staging.create_index(
                            [(access_path.column, -1 if access_path.descending else 1)]
                        )
            except Exception:
                staging.drop()
                raise
            staging.rename(collection, dropTarget=True)
        return written_count

    def upsert(self, collection: str, df: DataFrame, keys: list[str]) -> int:
        def upsert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            replace_one = self.client_library().ReplaceOne
            with self._connected() as database:
                for rows in self._in_batches(
                    row for batch in batches for row in batch.to_pylist()
                ):
                    requests = [
                        replace_one(
                            {"_id": row["id"]}, json.loads(row["body"]), upsert=True
                        )
                        for row in rows
                    ]
                    database[collection].bulk_write(requests, ordered=False)
                    yield pa.record_batch({"sent": [len(requests)]})

        serialized_df = df.select(
            _document_id(keys), to_json(struct("*"), DOCUMENT_FORMAT).alias("body")
        )
        return (
            serialized_df.mapInArrow(upsert_partition, "sent long")
            .agg(sum_or_zero("sent"))
            .first()[0]
        )

    def replace_matching(
        self,
        collection: str,
        df: DataFrame,
        keys: list[str],
        filters: dict[str, object],
    ) -> int:
        """Replace the documents matching `filters` (for example, one month) with the rows of `df`."""
        load_id = uuid.uuid4().hex
        written_count = self.upsert(
            collection, df.withColumn("_load", lit(load_id)), keys
        )
        with self._connected() as database:
            database[collection].create_index([(name, 1) for name in filters])
            database[collection].delete_many({**filters, "_load": {"$ne": load_id}})
        return written_count

    def count(self, collection: str) -> int:
        with self._connected() as database:
            return database[collection].count_documents({})

    def read(self, collection: str, schema: StructType) -> DataFrame:
        spark = SparkSession.active()
        num_tasks = task_count(spark.range(0))

        def build_id_range_filter(task_ids: list[int]) -> dict:
            low, high = (
                task_id * 16**_ID_DIGITS // num_tasks
                for task_id in (task_ids[0], task_ids[-1] + 1)
            )
            return {
                "$gte": f"{low:0{_ID_DIGITS}x}",
                "$lt": f"{high - 1:0{_ID_DIGITS}x}g",
            }

        return self._find(
            collection,
            schema,
            spark.range(num_tasks, numPartitions=num_tasks),
            build_id_range_filter,
        )

    def fetch(
        self, collection: str, schema: StructType, keys_df: DataFrame
    ) -> DataFrame:
        ids_df = keys_df.select(_document_id(keys_df.columns)).distinct()
        return self._find(collection, schema, ids_df, lambda ids: {"$in": ids})

    def _find(
        self,
        collection: str,
        schema: StructType,
        ids_df: DataFrame,
        build_filter: Callable[[list], dict],
    ) -> DataFrame:
        """Query the collection in parallel, building `_id` filters from each partition's `id` values."""
        projection = {"_id": False, **dict.fromkeys(schema.fieldNames(), True)}

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self._connected() as database:
                for ids in self._in_batches(
                    value for batch in batches for value in batch["id"].to_pylist()
                ):
                    for documents in self._in_batches(
                        database[collection].find(
                            {"_id": build_filter(ids)}, projection
                        )
                    ):
                        yield pa.record_batch(
                            {"body": list(map(json.dumps, documents))}
                        )

        parsed = from_json("body", schema, {**DOCUMENT_FORMAT, "mode": "FAILFAST"})
        return ids_df.mapInArrow(read_partition, "body string").select(
            inline(array(parsed))
        )

    def _in_batches(self, values: Iterable) -> Iterator[list]:
        iterator = iter(values)
        while batch := list(islice(iterator, self.batch_documents)):
            yield batch

    @contextmanager
    def _connected(self) -> Iterator[Any]:
        with self.client_library().MongoClient(self.uri) as client:
            yield client[self.database]


def _document_id(keys: list[str]) -> Column:
    return sha2(to_json(struct(*keys), DOCUMENT_FORMAT), 256).alias("id")
