import random
from datetime import datetime

import pytest

from tests.odd_shop import generate_lines
from tests.rows import make_gold_df, line, collect_sorted
from tillhouse.plans import customers, invoices, products, search
from tillhouse.sources.scratch import materialize


def test_invoice_header_comes_from_earliest_line(spark):
    lines = [
        line(date=None, customer=1, country="Undated"),
        line(date="2011-01-02", customer=2, country="Later"),
        line(date="2011-01-01", customer=4, country="Greater id"),
        line(date="2011-01-01", customer=3, country=None),
        line(date="2011-01-01", customer=3, country="Winner"),
    ]

    for build in (invoices.invoice_summaries, invoices.build_fact_invoices):
        header = collect_sorted(
            build(make_gold_df(spark, lines)),
            "invoice_date",
            "customer_id",
            "country",
            "total_items",
        )
        assert header == [(datetime(2011, 1, 1), 3, "Winner", 5)]


@pytest.mark.usefixtures("at_either_size")
def test_pagination_preserves_all_line_items_in_order(spark):
    lines_df = materialize(make_gold_df(spark, generate_lines(random.Random(1), 300)))
    expected = []
    for invoice_id, items in collect_sorted(
        invoices.build_fact_invoices(lines_df), "invoice_id", "line_items"
    ):
        pages = [items[start : start + 4] for start in range(0, len(items), 4)]
        expected += [
            (invoice_id, page_number, len(pages), page)
            for page_number, page in enumerate(pages, start=1)
        ]

    pages_df = invoices.paginate_invoices(lines_df, page_items=4)

    assert (
        collect_sorted(
            pages_df, "invoice_id", "page_number", "page_count", "line_items"
        )
        == expected
    )
    assert max(row[2] for row in expected) > 5


@pytest.mark.parametrize(
    ("best_is_high", "worst", "best"),
    [
        (False, (5, "High Value"), (1, "Low Value")),
        (True, (1, "Low Value"), (5, "High Value")),
    ],
)
def test_rfm_score_direction_is_configurable(spark, best_is_high, worst, best):
    """Customer n orders on each of the first n days, so customer 5 is best on every RFM metric."""
    lines = [
        line(f"{n}-{day}", date=datetime(2011, 1, day), customer=n)
        for n in range(6)
        for day in range(1, n + 1)
    ]

    dim_customers_df = customers.build_dim_customers(
        make_gold_df(spark, lines), best_is_high
    )

    scores = collect_sorted(
        dim_customers_df, "customer_id", "rfm_score", "customer_segment"
    )
    assert (scores[0], scores[-1]) == ((1, *worst), (5, *best))


@pytest.mark.parametrize(
    ("per_product", "returns"), [(False, [(4, 50), (4, 40)]), (True, [(1, 20), (0, 0)])]
)
def test_returns_are_aggregated_per_stock_code_or_per_product(
    spark, per_product, returns
):
    transactions = [("NEW", 4), ("NEW", -1), ("OLD", 6), ("ONLY RETURNED", -3)]
    lines = [
        line(quantity=quantity, description=description)
        for description, quantity in transactions
    ]

    dim_products_df = products.build_dim_products(
        make_gold_df(spark, lines), per_product
    )

    assert collect_sorted(
        dim_products_df, "description", "total_returns", "return_rate"
    ) == [("NEW", *returns[0]), ("OLD", *returns[1])]


def test_exact_and_substring_id_lookups(spark):
    lines_df = make_gold_df(
        spark,
        [line("a90", customer=12), line("A19", customer=112), line("19", customer=7)],
    )
    customers_df = materialize(customers.customer_totals(lines_df))
    invoices_df = materialize(invoices.invoice_summaries(lines_df))

    assert collect_sorted(
        search.find_customer(customers_df, " 012.0 "), "customer_id"
    ) == [(12,)]
    assert collect_sorted(search.find_customer(customers_df, "twelve")) == []
    assert collect_sorted(search.find_invoice(invoices_df, "19"), "customer_id") == [
        (7,)
    ]
    assert collect_sorted(search.find_invoice(invoices_df, " 19")) == []
    assert collect_sorted(
        search.find_containing(customers_df, "customer_id", "12"), "customer_id"
    ) == [(112,)]
    assert collect_sorted(
        search.find_containing(invoices_df, "invoice_id", " A9"), "invoice_id"
    ) == [("a90",)]
