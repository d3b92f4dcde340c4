"""Check that larger inputs produce more tasks rather than larger ones, even with a low configured partition count."""

import pytest

from tests.rows import delivered, line, collect_sorted, write_tables
from tillhouse import session
from tillhouse.queries.catalog import all_queries

QUERIES = [
    "popularity_join_by_code",
    "quantity_summary",
    "quality_report",
    "quality_assessment",
    "product_country_sales",
    "frequent_bundles",
    "rejected_lines",
    "dim_customers_refresh",
]


@pytest.mark.parametrize("name", QUERIES)
def test_scan_and_shuffle_partition_counts_scale_with_input_size(
    spark, tmp_path, monkeypatch, name
):
    lines = [line(str(i), code) for i in range(300) for code in "ABB"]
    tables = write_tables(
        tmp_path, invoice_lines=lines, invoice_feed=[delivered(line("new"))]
    )
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "2")
    isolated_spark.conf.set("spark.sql.files.minPartitionNum", "2")
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(
        session,
        "TASK_BYTES",
        (tmp_path / "invoice_lines.parquet").stat().st_size // 5 + 1,
    )

    assert collect_sorted(all_queries()[name](isolated_spark, tables))

    lines_df = isolated_spark.read.parquet(f"{tables}/invoice_lines.parquet")
    assert (
        lines_df.rdd.getNumPartitions() >= 5
        and session.get_shuffle_partitions(isolated_spark) == 5
    )
