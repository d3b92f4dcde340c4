"""Check that replaying a written but uncommitted batch after a crash causes no data loss or duplicates."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    CSV_HEADER,
    make_arrow_table,
    delivered,
    make_df,
    line,
    collect_sorted,
)
from tillhouse.schemas import BRONZE, COUNTRY_REGIONS, DOCUMENT_DUMP, FEED
from tillhouse.sources.layers import read_layer
from tillhouse.streaming.corrections import CorrectionStream
from tillhouse.streaming.ingest import BronzeStream, SilverStream
from tillhouse.streaming.lateness import LateLinesStream
from tillhouse.streaming.summaries import (
    CustomerStream,
    DailyRevenueStream,
    InvoiceStream,
    TrendingStream,
)

SALE = line("1", "A", 3, date="2012-01-10 10:00", customer=7)
RETURN = line("2", "A", -1, date="2012-01-10 11:00", customer=7)
LATE_HEADER = line("1", "B", 5, date="2012-01-09 09:00", customer=8)


@pytest.fixture
def run_with_crash(site):
    def run(stream):
        site.deliver(delivered(SALE, "2012-01-10 12:00"))
        stream.catch_up()
        site.deliver(
            *(
                delivered(row, "2012-01-11 10:00")
                for row in (SALE, RETURN, RETURN, LATE_HEADER)
            )
        )
        stream.catch_up()
        site.lose_commit(1)
        stream.catch_up()
        return stream.read()

    return run


def test_silver_deduplicates_lines_and_keeps_first_arrival_time(
    spark, site, run_with_crash
):
    result_df = run_with_crash(SilverStream(spark, *site.folders))

    assert collect_sorted(
        result_df.selectExpr("quantity", "day(first_received_at)")
    ) == [(-1, 11), (3, 10), (5, 11)]


def test_late_arriving_line_updates_invoice_header(spark, site, run_with_crash):
    result_df = run_with_crash(InvoiceStream(spark, *site.folders))

    assert collect_sorted(
        result_df, "invoice_id", "customer_id", "total_items", "total_revenue"
    ) == [
        ("1", 8, 2, 16),
        ("2", 7, 1, -2),
    ]


def test_return_reduces_spend_but_does_not_count_as_order(spark, site, run_with_crash):
    result_df = run_with_crash(CustomerStream(spark, *site.folders))

    assert collect_sorted(
        result_df, "customer_id", "customer_total_spend", "frequency", "monetary"
    ) == [
        (7, 4, 1, 6),
        (8, 10, 1, 10),
    ]


def test_daily_revenue_excludes_lines_more_than_one_day_late(
    spark, site, run_with_crash
):
    regions_df = make_df(spark, [("Norvessa", "NV", "Home")], COUNTRY_REGIONS)

    result_df = run_with_crash(DailyRevenueStream(spark, *site.folders, regions_df))

    assert collect_sorted(result_df) == [(date(2012, 1, 10), "Home", 2, 6, 4)]


def test_late_line_updates_top_product_of_earlier_window(spark, site, run_with_crash):
    result_df = run_with_crash(TrendingStream(spark, *site.folders, days=2, limit=1))

    assert collect_sorted(
        result_df.selectExpr("day(window_start)", "stock_code", "quantity_sold")
    ) == [
        (8, "B", 5),
        (9, "B", 5),
        (10, "A", 3),
    ]


def test_late_rows_are_counted_and_quarantined_exactly_once(
    spark, site, run_with_crash
):
    stream = LateLinesStream(spark, *site.folders)

    assert collect_sorted(
        run_with_crash(stream), "total_lines", "on_time_lines", "late_lines"
    ) == [(1, 1, 0), (4, 3, 1)]
    assert collect_sorted(stream.late_rows()) == collect_sorted(
        make_df(spark, [delivered(LATE_HEADER, "2012-01-11 10:00")], FEED)
    )


def test_reloaded_invoice_retracts_old_lines_once_and_stale_version_is_ignored(
    spark, site
):
    def ingest_documents(*documents: tuple[int, int, str, list[str]]) -> None:
        rows = []
        for doc_id, day, invoice, stock_codes in documents:
            items = [
                {"stock_code": code, "quantity": 2, "revenue": 1.5}
                for code in stock_codes
            ]
            rows.append(
                (
                    doc_id,
                    datetime(2010, 1, day),
                    json.dumps({"invoice_id": invoice, "line_items": items}),
                )
            )
        pq.write_table(
            make_arrow_table(rows, DOCUMENT_DUMP),
            site.landing / f"{documents[0][0]}.parquet",
        )
        stream.catch_up()

    stream = CorrectionStream(spark, *site.folders)
    ingest_documents(
        (1, 5, "x", ["A", "A", "B"]), (2, 5, "y", ["A"]), (3, 5, "z", ["B"])
    )
    ingest_documents((4, 6, "x", ["B", "B"]), (5, 4, "y", ["C"]), (6, 5, "z", []))
    site.lose_commit(1)
    stream.catch_up()

    expected = [("A", 1, 1, 2, 1.5, 1), ("B", 2, 1, 4, 3, 1), ("C", 0, 0, 0, 0, 1)]
    assert collect_sorted(stream.read().drop("description")) == expected


def test_bronze_ingests_each_export_exactly_once(spark, site):
    stream = BronzeStream(spark, *site.folders)
    for file_name in ("first.csv", "second.csv"):
        (site.landing / file_name).write_text(
            f"{CSV_HEADER}\n1,A,TRAY,1,1/2/11 3:04,1,1,X\n"
        )
        stream.catch_up()
    site.lose_commit(1)

    stream.catch_up()

    assert collect_sorted(stream.read(), "file_name", "year") == [
        ("first.csv", 2011),
        ("second.csv", 2011),
    ]
    assert read_layer(spark, stream.layer, BRONZE).count() == 2
