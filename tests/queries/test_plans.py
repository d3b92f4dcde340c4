"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import physical_plan
from tests.rows import line, collect_sorted, write_tables
from tillhouse.operators import ranking
from tillhouse.queries import dashboard, layers, markets, marts, quality, reports
from tillhouse.queries.catalog import all_queries


def test_cleaning_filters_are_pushed_down_to_scan(spark, small_tables, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    plan = physical_plan(reports.monthly_revenue(spark, small_tables))

    pushed_filters = plan.partition("PushedFilters")[2]
    for predicate in (
        "IsNotNull(customer_id)",
        "Not(StringStartsWith(invoice,C))",
        "GreaterThan(price,0.00)",
    ):
        assert predicate in pushed_filters


def test_profile_query_prunes_unused_columns(spark, small_tables):
    plan = physical_plan(quality.records_per_month(spark, small_tables))

    assert "ReadSchema: struct<invoice_date:timestamp_ntz>" in plan


@pytest.mark.parametrize(
    "name",
    ["monthly_revenue", "top_customers", "basket_by_country", "retention_metrics"],
)
def test_cleaning_and_invoice_aggregation_share_one_shuffle(spark, small_tables, name):
    plan = physical_plan(all_queries()[name](spark, small_tables))

    assert len(re.findall(r"Exchange hashpartitioning\(.*invoice#", plan)) == 1


def test_null_invoices_dropped_by_cleaning_do_not_count_as_hot_key(
    spark, tmp_path, as_if_huge
):
    tables = write_tables(
        tmp_path,
        invoice_lines=[line(invoice) for n in range(800) for invoice in (str(n), None)],
    )

    plan = physical_plan(dashboard.basket_by_country(spark, tables))

    assert len(re.findall(r"Exchange hashpartitioning\(.*invoice#", plan)) == 1


def test_skewed_invoice_is_sorted_across_partitions_and_keeps_all_items(
    spark, tmp_path, as_if_huge, monkeypatch
):
    lines = [line("hot", quantity=quantity) for quantity in range(1, 1500)] + [
        line(str(n)) for n in range(50)
    ]
    original_sort = ranking._sorted_slices
    sorted_dfs = []
    monkeypatch.setattr(
        ranking,
        "_sorted_slices",
        lambda *args: sorted_dfs.append(original_sort(*args)) or sorted_dfs[-1],
    )

    invoices_df = marts.fact_invoices(
        spark, write_tables(tmp_path, invoice_lines=lines[::-1])
    )

    assert (
        max(
            count
            for _, count in sorted_dfs[0]
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 400
    )
    assert collect_sorted(invoices_df, "line_items.quantity") == [([1],)] * 50 + [
        (list(range(1, 1500)),)
    ]


def test_skewed_input_is_partially_aggregated_before_every_shuffle(
    spark, odd_tables, as_if_huge
):
    plan = physical_plan(dashboard.basket_by_country(spark, odd_tables))

    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and all("Aggregate" in node for node in shuffle_inputs)


def test_top_n_query_avoids_global_sort(spark, small_tables):
    plan = physical_plan(reports.return_rate_by_product(spark, small_tables))

    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_country_lookup_uses_broadcast_join(spark, small_tables):
    plan = physical_plan(markets.country_enrich(spark, small_tables))

    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_single_month_read_uses_partition_pruning(spark, odd_tables, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    plan = physical_plan(layers.partition_slice(spark, odd_tables))

    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2011\), \(month#\d+ = 12\)", plan
    )
