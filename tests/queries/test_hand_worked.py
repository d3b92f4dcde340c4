"""Compare query results on a small synthetic dataset with manually calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import delivered, line, collect_sorted, write_tables
from tillhouse.queries.catalog import all_queries

# Monday 3 January, Tuesday 1 February and Tuesday 3 January of the next year.
JANUARY = "2011-01-03 10:15"
FEBRUARY = "2011-02-01 10:30"
NEXT_JANUARY = "2012-01-03 14:00"
OAK = {"description": "OAK TRAY"}
ASH = {"description": "ASH TRAY"}
CUP = {"description": " oak cup"}
FOREIGN_CUSTOMER = {"customer": 2, "country": "Ostmark"}
LINES = [
    line("1", "A", 10, "2.00", date=JANUARY, **OAK),
    line("1", "A", 10, "2.00", date=JANUARY, **OAK),
    line("1", "B", 5, "6.00", date=FEBRUARY, **CUP),
    line("2", "A", 5, "4.00", date=JANUARY, **ASH, **FOREIGN_CUSTOMER),
    line("2", "A", -1, "4.00", date=JANUARY, **ASH, **FOREIGN_CUSTOMER),
    line("C2", "A", -3, "2.00", date=JANUARY, **ASH, **FOREIGN_CUSTOMER),
    line("3", "A", 5, "2.00", date=NEXT_JANUARY, **OAK),
    line("3", "B", 2, "6.00", date=None, **CUP),
    line("4", "A", 4, "2.00", date=None, **OAK, customer=3),
    line("5", "A", 1, "2.00", date=FEBRUARY, customer=None),
    line("5", "A", 1, "0.00", date=FEBRUARY),
    line("5", "A", 10_001, "2.00", date=FEBRUARY),
    line("5", "A", 1, "2.00", date=FEBRUARY, description=None),
]
FEED = [
    LINES[0],
    line("2", "B", 1, "6.00", date=FEBRUARY),
    line("6", "A", -1, "2.00"),
    line("C7"),
]

EXPECTED = {
    "legacy_gold_inflation": [
        (None, None, 2, 3, 20, 28, 40),
        (2011, 1, 3, 6, 36, 72, 100),
        (2011, 2, 1, 1, 30, 30, 0),
        (2012, 1, 1, 2, 10, 20, 100),
    ],
    "market_map": [
        ("Norvessa", "NV", "Home", 3, 80, Decimal("26.67"), 75),
        ("Ostmark", None, None, 1, 16, 16, 25),
    ],
    "monthly_quality_trend": [
        (None, None, 2, 0, 0, 0, 0, 0, 0, 2, 100),
        (2011, 1, 5, 0, 1, 0, 1, 0, 0, 3, 60),
        (2011, 2, 5, 1, 0, 1, 0, 1, 1, 1, 20),
        (2012, 1, 1, 0, 0, 0, 0, 0, 0, 1, 100),
    ],
    "monthly_revenue_bridge": [
        (None, None, 20, 0, 0, 20, 0),
        (2011, 1, 40, 4, 6, 30, 25),
        (2011, 2, 30, 0, 0, 30, 0),
        (2012, 1, 10, 0, 0, 10, 0),
    ],
    "product_country_sales": [
        ("A", "ASH TRAY", "Ostmark", 5, 20, 1),
        ("A", "OAK TRAY", "Norvessa", 19, 38, 3),
        ("B", " oak cup", "Norvessa", 7, 42, 2),
    ],
    "weekday_hour_sales": [
        (None, None, None, 1, 8, 100),
        (2, "Monday", 10, 2, 66, 100),
        (3, "Tuesday", 14, 1, 22, 100),
    ],
    "region_revenue_growth": [
        (None, 2011, 1, 20, None, None),
        ("Home", 2011, 1, 20, None, None),
        ("Home", 2011, 2, 30, 50, None),
        ("Home", 2012, 1, 10, None, -50),
    ],
    "cohort_retention": [
        (date(2011, 1, 1), 0, 2, 2, 100, 40),
        (date(2011, 1, 1), 1, 1, 2, 50, 30),
        (date(2011, 1, 1), 12, 1, 2, 50, 10),
    ],
    "category_revenue": [("ASH", 1, 5, 20, 20), ("OAK", 2, 26, 80, 80)],
    "monthly_load_reconcile": [
        ("1", "split", 2, 50, 2, 2, 50),
        ("3", "incomplete", 2, 22, 1, 1, 10),
        ("4", "missing", 1, 8, 0, 0, 0),
    ],
    "snapshot_except": [
        ("new", "2", 3, 22, True),
        ("new", "6", 1, -2, True),
        ("old", "2", 2, 16, True),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        invoice_lines=LINES,
        invoice_feed=list(map(delivered, FEED)),
        country_regions=[("Norvessa", "NV", "Home")],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert collect_sorted(all_queries()[name](spark, shop)) == EXPECTED[name]
