from datetime import datetime

from tests.compare import physical_plan
from tests.rows import delivered, make_df, line, collect_sorted
from tillhouse.plans import deliveries, silver
from tillhouse.schemas import FEED


def test_drops_duplicate_and_existing_lines_in_one_shuffle(spark):
    existing_line = line("1", None)
    new_line = line("1", "B")
    feed_df = make_df(
        spark,
        [
            delivered(existing_line),
            delivered(new_line, "2012-01-03"),
            delivered(new_line, "2012-01-02"),
        ],
        FEED,
    )

    new_lines_df = deliveries.find_new_lines(
        make_df(spark, [existing_line, line("2")]), silver.valid_deliveries(feed_df)
    )

    assert physical_plan(new_lines_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted(new_lines_df, "stock_code", "first_received_at") == [
        ("B", datetime(2012, 1, 2))
    ]


def test_affected_lines_include_all_lines_of_new_and_updated_invoices(spark):
    new_lines = [line("1", "B"), line("3", "A"), line("3", None)]

    affected_df = deliveries.affected_lines_after_merge(
        make_df(spark, [line("1"), line("2"), *new_lines]), make_df(spark, new_lines)
    )

    expected = [
        ("1", "A", False),
        ("1", "B", True),
        ("3", None, True),
        ("3", "A", True),
    ]
    assert collect_sorted(affected_df, "invoice", "stock_code", "is_new") == expected
