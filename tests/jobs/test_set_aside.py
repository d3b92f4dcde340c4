"""Tests for the jobs that quarantine invalid rows. All malformed input is synthetic."""

from datetime import datetime

from tests.rows import make_df, line, collect_sorted
from tillhouse.jobs.archive import compact_documents
from tillhouse.jobs.quarantine import (
    quarantine_malformed_lines,
    quarantine_rejected_rows,
)
from tillhouse.schemas import DOCUMENT_DUMP, EXPORT_ARCHIVE


def test_rejection_reason_is_first_failed_cleaning_step(spark, tmp_path):
    lines = (
        [line("outlier", quantity=10_001)] * 3
        + [line("C guest", customer=None)] * 2
        + [line("good")] * 2
    )

    quarantined_df = quarantine_rejected_rows(
        make_df(spark, lines), f"{tmp_path}/rejected"
    )

    assert collect_sorted(quarantined_df.groupBy("invoice", "reason").count()) == [
        ("C guest", "null_customer", 2),
        ("good", "duplicate", 1),
        ("outlier", "duplicate", 2),
        ("outlier", "quantity_outlier", 1),
    ]
    assert (tmp_path / "rejected/reason=quantity_outlier").is_dir()


def test_malformed_csv_line_is_quarantined_verbatim_with_first_error(spark, tmp_path):
    csv_lines = [
        "1,A,OK,-1,,0,,",
        '1,A,"OPEN,1,1/2/11 3:04,1,1,X',
        "1,A, TWO FAULTS ,many,1/2/11 3:04,free,1,X",
    ]
    exports_df = make_df(
        spark,
        [(number, "a.csv", text) for number, text in enumerate(csv_lines)],
        EXPORT_ARCHIVE,
    )

    quarantined_df = quarantine_malformed_lines(exports_df, f"{tmp_path}/faulty")

    assert collect_sorted(quarantined_df, "reason", "csv_line") == [
        ("field_count", csv_lines[1]),
        ("quantity", csv_lines[2]),
    ]


def test_compaction_preserves_json_bodies_and_is_idempotent(spark, tmp_path):
    earlier = datetime(2010, 1, 1)
    later = datetime(2010, 1, 2)
    dump = [
        (9, earlier, '{"invoice_id": "1", "line_items": []}'),
        (2, later, '{"invoice_id": "1"}'),
        (3, later, '{ "Invoice" : "1", "note": "caf\\u00e9" }'),
        (4, later, '{"invoice_id": "1", "total_'),
        (5, later, '{"invoice_id": null}'),
    ]

    compacted_df = compact_documents(
        make_df(spark, dump, DOCUMENT_DUMP), f"{tmp_path}/once"
    )
    recompacted_df = compact_documents(
        compacted_df.select(*DOCUMENT_DUMP.fieldNames()), f"{tmp_path}/twice"
    )

    assert collect_sorted(compacted_df, "json_body", "versions_dropped") == [
        (dump[2][2], 2)
    ]
    assert collect_sorted(recompacted_df, "json_body", "versions_dropped") == [
        (dump[2][2], 0)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/once/set_aside")
    assert collect_sorted(quarantined_df, "document_id", "defect") == [
        (4, "unreadable"),
        (5, "no_key"),
    ]
