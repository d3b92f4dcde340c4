import random

import pytest

from tests.compare import assert_same_rows
from tests.odd_shop import generate_lines
from tests.rows import build_lake, line
from tests.shuffles import count_rows_read
from tillhouse.jobs import stages
from tillhouse.jobs.marts import MARTS
from tillhouse.operators import joins
from tillhouse.plans import gold

SKEWED_INVOICE_LINES = [line("7", "A", quantity) for quantity in range(300)]


@pytest.mark.parametrize(
    ("names", "more_lines", "scans"),
    [(MARTS, [], 5), (MARTS, SKEWED_INVOICE_LINES, 5), (["dim_products"], [], 2)],
)
def test_marts_share_one_scan_for_input_statistics(
    spark, tmp_path, monkeypatch, names, more_lines, scans
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    lake = build_lake(
        spark, tmp_path, generate_lines(random.Random(4), 300) + more_lines, marts=[]
    )
    lines = gold.with_amounts(lake.read("silver"))

    rows_read = count_rows_read(spark, lambda: stages.write_marts(lake, lines, names))

    mart_row_count = sum(lake.current(name).count() for name in names)
    assert rows_read <= scans * lines.count() + mart_row_count
    for name in names:
        assert_same_rows(lake.current(name), MARTS[name].describe(lines))
