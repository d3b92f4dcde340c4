"""Check queries that have no SQL equivalent against exact results, within their documented error bounds."""

import json
from bisect import bisect_left
from itertools import pairwise
from statistics import mean, stdev

import pytest

from tests.compare import assert_matches_sql, sql_rows
from tests.rows import collect_sorted
from tillhouse.queries import customers, marts, monthly, products, quality, streams


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_tolerance(spark, tables):
    values = [
        row["quantity"] for row in sql_rows(tables, quality.SORTED_QUANTITIES_SQL)
    ]

    summary = quality.quantity_summary(spark, tables).first()

    assert (summary.value_count, summary.minimum, summary.maximum) == (
        len(values),
        values[0],
        values[-1],
    )
    assert (summary.mean, summary.stddev) == pytest.approx(
        (mean(values), stdev(values))
    )
    tolerance = 0.001 * len(values) + 1
    for quartile, fraction in [
        (summary.p25, 0.25),
        (summary.p50, 0.5),
        (summary.p75, 0.75),
    ]:
        assert quartile in [
            v
            for rank, v in enumerate(values, start=1)
            if abs(rank - fraction * len(values)) <= tolerance
        ]


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact = {
        row["period"]: row
        for row in sql_rows(tables, quality.EXACT_DISTINCT_COUNTS_SQL)
    }

    estimates = quality.approx_distinct_profile(spark, tables).collect()

    assert sorted(row.period for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.record_count == exact[row.period]["record_count"]
        for column in ("invoices", "products", "customers"):
            assert row[column] == pytest.approx(exact[row.period][column], rel=0.05)


def test_approx_best_sellers_include_all_top_sellers_and_no_slow_sellers(spark, tables):
    monthly_units = sql_rows(tables, products.EXACT_MONTHLY_UNITS_SQL)
    exact = {
        (row["year"], row["month"], row["stock_code"]): row for row in monthly_units
    }

    estimates = {
        row[:3]: row for row in products.approx_best_sellers(spark, tables).collect()
    }

    def get_frequent_keys(min_share: float) -> set:
        return {
            key
            for key, row in exact.items()
            if row["units"] >= min_share * row["month_units"]
        }

    assert (
        set() < get_frequent_keys(0.005) <= estimates.keys() <= get_frequent_keys(0.003)
    )
    for key, row in estimates.items():
        assert row.month_units == exact[key]["month_units"]
        assert abs(row.estimated_units - exact[key]["units"]) <= 0.001 * row.month_units


def test_approx_rfm_scores_match_quintiles_within_tolerance(spark, tables):
    scores_df = customers.approx_rfm_scores(spark, tables)

    assert_matches_sql(
        scores_df.drop("r_score", "f_score", "m_score"),
        tables,
        customers.RFM_MEASURES_SQL,
    )
    for score_col, metric_expr in [
        ("r_score", "recency_days"),
        ("f_score", "-frequency"),
        ("m_score", "-monetary"),
    ]:
        rows = collect_sorted(scores_df.selectExpr(metric_expr, score_col))
        assert len(set(rows)) == len(dict(rows))
        assert all(better[1] <= worse[1] for better, worse in pairwise(rows))
        for value, bucket in rows:
            relative_rank = bisect_left(rows, (value,)) / len(rows)
            tolerance = 0.01 + 1 / len(rows)
            assert (
                (bucket - 1) / 5 - tolerance <= relative_rank < bucket / 5 + tolerance
            )


def test_approx_queries_handle_empty_tables(spark, empty_tables):
    assert collect_sorted(quality.quantity_summary(spark, empty_tables)) == [
        (0, *[None] * 7)
    ]
    for query in (
        quality.approx_distinct_profile,
        products.approx_best_sellers,
        customers.approx_rfm_scores,
    ):
        assert collect_sorted(query(spark, empty_tables)) == []


def test_batch_log_has_counts_for_every_month(spark, odd_tables):
    log_df = monthly.monthly_batch_log(spark, odd_tables)

    assert_matches_sql(
        log_df.select(log_df.columns[:7]), odd_tables, monthly.BATCH_COUNTS_SQL
    )


def test_mart_record_positions_match_each_sort_order(spark, odd_tables):
    assert_matches_sql(
        marts.mart_layout(spark, odd_tables).drop("file_name"),
        odd_tables,
        marts.RECORD_POSITIONS_SQL,
    )


def test_json_export_contains_one_complete_document_per_invoice(spark, odd_tables):
    export_df = marts.invoice_json_export(spark, odd_tables)

    assert_matches_sql(
        export_df.drop("chunk_number", "document"), odd_tables, marts.INVOICE_TOTALS_SQL
    )
    assert all(
        len(json.loads(row.document)["line_items"]) == row.total_items
        for row in export_df.collect()
    )


def test_progress_monitor_counts_every_input_row(spark, odd_tables):
    events = streams.stream_progress_monitor(spark, odd_tables).collect()

    assert [(row.event, row.batch_id) for row in events] == [
        ("batch", i) for i in range(streams.REPLAY_BATCHES)
    ]
    assert sum(row.input_rows for row in events) == len(
        sql_rows(odd_tables, "SELECT * FROM invoice_feed")
    )
