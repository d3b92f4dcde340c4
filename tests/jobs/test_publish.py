import csv
import json
import random
from decimal import Decimal
from itertools import groupby

import pytest

from tests.odd_shop import generate_lines
from tests.rows import make_gold_df, collect_sorted
from tests.shuffles import count_rows_read
from tillhouse.jobs import publish, stages
from tillhouse.jobs.lake import Lake
from tillhouse.sources.csv_files import write_report
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def lines(spark):
    return materialize(make_gold_df(spark, generate_lines(random.Random(9), 500)))


@pytest.fixture(scope="module")
def marts(spark, lines, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("marts")))
    return {
        name: write_result.rows
        for name, write_result in stages.write_marts(lake, lines).items()
    }


@pytest.mark.parametrize("most_runs", [publish.MAX_EXPORT_RUNS, 2])
def test_exported_chunks_are_ordered_by_id_and_round_trip(
    marts, tmp_path, many_partitions, monkeypatch, most_runs
):
    monkeypatch.setattr(publish, "MAX_EXPORT_RUNS", most_runs)
    invoices = [
        row.asDict(recursive=True)
        for row in marts["fact_invoices"].orderBy("invoice_id").collect()
    ]
    for invoice in invoices:
        invoice["invoice_date"] = (
            invoice["invoice_date"]
            and f"{invoice['invoice_date']:%Y-%m-%dT%H:%M:%S}.000"
        )

    exported_df = publish.export_invoice_chunks(
        marts["fact_invoices"], f"{tmp_path}/export", chunk_size=7
    )

    rows = exported_df.orderBy("invoice_id").collect()
    assert [json.loads(row.document, parse_float=Decimal) for row in rows] == invoices
    assert [row.chunk_number for row in rows] == [
        index // 7 + 1 for index in range(len(invoices))
    ]
    second_chunk = {
        text
        for file in tmp_path.glob("*/chunk_number=2/part-*")
        for text in file.read_text().splitlines()
    }
    assert second_chunk == {row.document for row in rows[7:14]}


def test_sorted_copies_store_one_contiguous_range_per_file(marts, tmp_path):
    invoices, customers, products = marts.values()
    sort_keys_by_path = {
        "invoices_by_customer": collect_sorted(invoices, "customer_id", "invoice_id"),
        "invoices_by_date": collect_sorted(invoices, "invoice_date", "invoice_id"),
        "customers_by_revenue": collect_sorted(
            customers.select(-customers.total_revenue, "customer_id")
        ),
        "products_by_revenue": collect_sorted(
            products.select(-products.total_revenue, "stock_code", "description")
        ),
    }

    locations = (
        publish.write_sorted_copies(marts, str(tmp_path), file_count=3)
        .orderBy("position")
        .collect()
    )

    for name, sort_keys in sort_keys_by_path.items():
        path_rows = [row for row in locations if row.access_path == name]
        assert [row.position for row in path_rows] == list(range(1, len(sort_keys) + 1))
        assert [row.record_id for row in path_rows] == [
            None if key[1] is None else str(key[1]) for key in sort_keys
        ]
        file_names = [file for file, _ in groupby(row.file_name for row in path_rows)]
        assert len(file_names) == 3 and all(
            (tmp_path / file).is_file() for file in file_names
        )


def test_sorted_invoice_copies_are_complete_and_share_one_scan(spark, marts, tmp_path):
    invoice_count, customer_count, product_count = (
        mart.count() for mart in marts.values()
    )

    rows_read = count_rows_read(
        spark, lambda: publish.write_sorted_copies(marts, str(tmp_path), file_count=2)
    )

    # At this size, priming the compressor reads every invoice. Each copy is also scanned to build its two-row index.
    assert rows_read <= 4 * invoice_count + 3 * (customer_count + product_count) + 4 * 2
    for name in ("invoices_by_customer", "invoices_by_date"):
        assert collect_sorted(
            spark.read.parquet(str(tmp_path / name))
        ) == collect_sorted(marts["fact_invoices"])


def test_reports_overwrite_existing_files_and_preserve_sort_order(
    spark, lines, tmp_path
):
    write_report(spark.range(3), str(tmp_path / "top_products"), ["id"])

    row_counts = dict(
        collect_sorted(
            publish.write_business_reports(lines, str(tmp_path)), "report", "row_count"
        )
    )

    assert (
        sorted(file.parent.name for file in tmp_path.glob("*/*.csv"))
        == sorted(row_counts)
        == sorted(publish.REPORTS)
    )
    records = csv.DictReader(
        next(tmp_path.glob("top_products/*.csv")).read_text().splitlines()
    )
    revenues = [Decimal(record["total_revenue"]) for record in records]
    assert len(revenues) == row_counts["top_products"] == 10 and revenues == sorted(
        revenues, reverse=True
    )
    assert spark.sql("SELECT count(*) FROM transactions").first()[0] == lines.count()


def test_dashboard_snapshot_is_single_json_document(marts, tmp_path):
    publish.write_dashboard_snapshot(*marts.values(), str(tmp_path))

    (file,) = tmp_path.glob("part-*")
    snapshot = json.loads(file.read_text())
    assert list(snapshot) == [
        "kpis",
        "geographic_distribution",
        "top_products",
        "monthly_revenue",
    ]
    assert snapshot["kpis"]["total_orders"] == sum(
        month["total_orders"] for month in snapshot["monthly_revenue"]
    )
