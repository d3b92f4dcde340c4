"""Tests for queries that read deliberately malformed CSV lines and JSON documents."""

from datetime import datetime

import pytest

from tests.rows import collect_sorted, write_tables
from tillhouse.queries import archive, exports, streams

LINE_WITH_TOO_MANY_FIELDS = "1,A,TRAY,2,1/2/11 3:04,1.50,7,Norvessa" + "," * 25_000
LINE_WITH_CARRIAGE_RETURNS = '2,B,"TEA\rSET",1,1/2/11 3:04,4.00,7,Ostmark\r'
JSON_BODIES = [
    '{"invoice_id":"9","total_items":0,"total_revenue":0,"line_items":[]}',
    """{"invoice_id":'9',"total_items":0,"total_revenue":0,"line_items":[{}]}""",
    '{"invoice_id":"a\tb","line_items":[{}]}',
    '{"invoice_id":{"a":1},"Invoice":"5","line_items":[{"stock_code":[1],"description":"[1]"}]}',
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("faulty"),
        csv_exports=[
            (1, "a.csv", LINE_WITH_TOO_MANY_FIELDS),
            (2, "a.csv", LINE_WITH_CARRIAGE_RETURNS),
        ],
        invoice_documents=[
            (doc_id, datetime(2010, 1, doc_id), body)
            for doc_id, body in enumerate(JSON_BODIES, 1)
        ],
    )


def test_each_csv_line_produces_one_bronze_row(spark, tables):
    assert collect_sorted(
        exports.bronze_ingest(spark, tables), "invoice", "description", "country"
    ) == [
        ("1", "TRAY", "Norvessa"),
        ("2", "TEA\rSET", "Ostmark\r"),
    ]
    assert collect_sorted(streams.stream_bronze_ingest(spark, tables)) == [
        ("a.csv", 2011, 1, 2)
    ]
    assert ("fact_invoices", 2, 7) in collect_sorted(
        exports.full_refresh(spark, tables)
    )


def test_line_with_too_many_fields_is_quarantined_intact_and_types_are_still_inferred(
    spark, tables
):
    assert collect_sorted(exports.csv_quarantine(spark, tables)) == [
        (1, "a.csv", "field_count", LINE_WITH_TOO_MANY_FIELDS)
    ]
    assert ("a.csv", 6, "double", 0) in collect_sorted(
        exports.csv_type_inference(spark, tables)
    )


def test_invalid_json_is_flagged_unreadable_and_does_not_replace_valid_documents(
    spark, tables
):
    assert collect_sorted(
        archive.document_audit(spark, tables), "document_id", "invoice_id", "verdict"
    ) == [
        (1, "9", "ok"),
        (2, None, "unreadable"),
        (3, None, "unreadable"),
        (4, "5", "count_mismatch"),
    ]
    assert collect_sorted(
        archive.document_compaction(spark, tables), "invoice_id", "document_id"
    ) == [("5", 4), ("9", 1)]
    items_df = archive.document_line_items(spark, tables)
    assert collect_sorted(items_df, "invoice_id", "stock_code", "description") == [
        ("5", None, "[1]")
    ]
