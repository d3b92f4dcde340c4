import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from tests.rows import make_df, collect_sorted
from tests.sources import file_mongo
from tillhouse.schemas import TEXT, TIME, TOTAL, record
from tillhouse.sources.mongodb import MongoStore

SCHEMA = record(invoice_id=TEXT, country=TEXT, invoice_date=TIME, total_revenue=TOTAL)
NAME, KEYS = "fact_invoices", ["invoice_id"]
FIRST_DOCUMENT = {
    "invoice_id": "0",
    "country": None,
    "invoice_date": "2011-03-04T10:15:00.000",
    "total_revenue": 2.5,
}


def invoices(spark, count: int, revenue: str = "2.50"):
    rows = [
        (str(i), None, datetime(2011, 3, 4, 10, 15), Decimal(revenue))
        for i in range(count)
    ]
    return make_df(spark, rows, SCHEMA).coalesce(2)


@pytest.fixture
def mongo(tmp_path) -> MongoStore:
    return MongoStore(str(tmp_path), "shop", file_mongo.library, batch_documents=4)


def test_replace_overwrites_collection_in_batches_and_creates_indexes(
    spark, mongo, tmp_path
):
    mongo.replace(NAME, invoices(spark, 30), KEYS)

    assert mongo.replace(NAME, invoices(spark, 21), KEYS) == mongo.count(NAME) == 21

    collection = file_mongo.FakeCollection(tmp_path / NAME)
    assert any(
        FIRST_DOCUMENT.items() < document.items() for document in collection.documents()
    )
    assert max(collection.notes("batches")) == 4
    assert collection.notes("indexes") == [[["customer_id", 1]], [["invoice_date", 1]]]


def test_upsert_replaces_existing_documents_without_duplicates(spark, mongo):
    mongo.upsert(NAME, invoices(spark, 5), KEYS)
    mongo.upsert(NAME, invoices(spark, 90, revenue="3.10"), KEYS)

    assert mongo.count(NAME) == 90
    assert collect_sorted(mongo.read(NAME, SCHEMA)) == collect_sorted(
        invoices(spark, 90, revenue="3.10")
    )
    keys_df = make_df(spark, [("7",), ("7",), ("unknown",)], "invoice_id string")
    assert collect_sorted(mongo.fetch(NAME, SCHEMA, keys_df), "invoice_id") == [("7",)]


def test_failed_replace_preserves_existing_collection(spark, mongo, tmp_path):
    mongo.replace(NAME, invoices(spark, 5), KEYS)

    with pytest.raises(PythonException, match="write errors"):
        mongo.replace(NAME, invoices(spark, 1, revenue="-1.00"), KEYS)

    assert mongo.count(NAME) == 5
    assert [folder.name for folder in tmp_path.iterdir()] == [NAME]


def test_repr_and_location_do_not_expose_password():
    # The host and credentials are dummy values.
    store = MongoStore("mongodb://user:made-up@db.example", "shop")

    assert "made-up" not in repr(store) + store.location
