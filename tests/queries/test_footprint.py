"""Tests for the shuffle and intermediate storage footprint of jobs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import physical_plan
from tests.rows import build_lake, line, collect_sorted, write_tables
from tillhouse.jobs import marts
from tillhouse.queries.catalog import all_queries
from tillhouse.sources import scratch

LINES = [line(str(i), code, customer=i % 7) for i in range(60) for code in "ABC"]
LINES += [line("7", "D", date="2011-05-01 09:00"), line("8", "D", date=None)]


@pytest.fixture
def shared(tmp_path, scratch_folder, monkeypatch) -> Path:
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


@pytest.fixture
def run(spark, tmp_path, shared):
    return lambda name: all_queries()[name](
        spark, write_tables(tmp_path, invoice_lines=LINES)
    )


@pytest.fixture
def shuffles_before(spark, monkeypatch):
    """Return a function that lists the shuffles in the plan of the first DataFrame written with a given column."""
    written_dfs = []
    write_spy = property(lambda df: written_dfs.append(df) or DataFrameWriter(df))
    monkeypatch.setattr(type(spark.range(0)), "write", write_spy)

    def get_shuffles(column: str) -> list[str]:
        return re.findall(
            r"- Exchange (.*)",
            physical_plan(next(df for df in written_dfs if column in df.columns)),
        )

    return get_shuffles


def test_invoice_split_across_partitions_produces_one_document(
    spark, tmp_path, monkeypatch
):
    original_gather = marts.gather_adjacent

    def gather_partially(df, key):
        return original_gather(df.filter("item.stock_code != 'A'"), key)._replace(
            rest=df.filter("item.stock_code = 'A'")
        )

    monkeypatch.setattr(marts, "gather_adjacent", gather_partially)

    lake = build_lake(spark, tmp_path, LINES[:6], ["fact_invoices"])

    assert collect_sorted(
        lake.current("fact_invoices"), "invoice_id", "total_items"
    ) == [("0", 3), ("1", 3)]


def test_loaded_collections_are_compressed(run, shared):
    assert collect_sorted(run("mart_document_load"), "documents") == [(4,), (7,), (60,)]

    assert (
        0
        < sum(file.stat().st_size for file in shared.glob("documents-*/*/part-*"))
        < 40 * len(LINES)
    )


def test_exported_chunks_are_compressed(run, shared):
    json_text = "".join(row.document for row in run("invoice_json_export").collect())

    (chunk,) = shared.glob("export-*/chunk_number=1/part-*.gz")
    assert chunk.stat().st_size < len(json_text) / 5


def test_gold_lines_are_shuffled_once_and_baskets_span_months(run, shuffles_before):
    basket_sizes = dict(collect_sorted(run("gold_features"), "invoice", "basket_size"))

    assert basket_sizes == {str(i): 4 if i in (7, 8) else 3 for i in range(60)}
    assert len(shuffles_before("basket_size")) == 1


def test_report_pack_builds_gold_with_one_shuffle(run, shuffles_before):
    assert ("sales_by_country", 1, 2 * len(LINES)) in collect_sorted(run("report_pack"))

    assert len(shuffles_before("basket_size")) == 1
