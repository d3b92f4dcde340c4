import random
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    build_lake,
    delivered,
    feed,
    get_file_mtimes,
    make_df,
    line,
    collect_sorted,
)
from tests.shuffles import count_rows_read
from tillhouse.jobs import history
from tillhouse.jobs.lake import Lake
from tillhouse.jobs.marts import MARTS
from tillhouse.plans import gold, silver
from tillhouse.schemas import FEED

INVOICE_MART_NAMES = ["fact_invoices"]


def assert_matches_full_build(lake: Lake, clean_lines) -> None:
    assert collect_sorted(gold.with_amounts(lake.read("silver"))) == collect_sorted(
        clean_lines
    )
    for name, mart in MARTS.items():
        assert_same_rows(lake.current(name), mart.describe(clean_lines))


def test_merge_appends_files_only_to_partitions_with_new_lines(spark, tmp_path):
    existing_lines = [
        line("1", date="2011-01-05"),
        line("2", None, date="2011-02-05"),
        line("3", date=None),
    ]
    new_lines = [
        line("4", date="2011-01-06"),
        line("5", date=None),
        line("6", date="2012-01-01"),
    ]
    lake = build_lake(spark, tmp_path, existing_lines, marts=[])
    mtimes_before = get_file_mtimes(lake.base)
    feed_df = feed(spark, existing_lines + new_lines + new_lines)

    assert lake.history().merge(feed_df) == 3
    mtimes_after = get_file_mtimes(lake.base)
    assert lake.history().merge(feed_df) == 0

    assert (
        mtimes_before.items() < mtimes_after.items()
        and get_file_mtimes(lake.base) == mtimes_after
    )
    assert not any(
        "month=2/" in name for name in mtimes_after.keys() - mtimes_before.keys()
    )
    assert collect_sorted(lake.read("silver")) == collect_sorted(
        silver.clean(make_df(spark, existing_lines + new_lines))
    )


def test_touched_between_scans_silver_once(spark, tmp_path):
    existing_lines = [line("1", quantity=quantity) for quantity in range(100)]
    layer = build_lake(spark, tmp_path, existing_lines, marts=[]).history()
    layer.merge(make_df(spark, [delivered(line("1", "B"), "2012-01-01")], FEED))
    start_version = layer.version()
    layer.merge(make_df(spark, [delivered(line("1", "C"), "2012-01-02")], FEED))

    rows_read = count_rows_read(
        spark, lambda: layer.touched_between(start_version, layer.version()).collect()
    )

    assert len(existing_lines) < rows_read < 2 * len(existing_lines)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("2012-03-25 02:30:00.000001", "2012-03-25 02:30:00.000002"),
        ("2012-01-01", "2012-01-01"),
        ("2012-01-02", "2012-01-01"),
        (None, "2012-01-01"),
        ("2012-01-01", None),
    ],
)
def test_flags_new_lines_regardless_of_arrival_time(
    spark, tmp_path, configure, first, second
):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    existing = line("1", None, date=None)
    merged = line("1", "B", country=None)
    late = line("1", "C")
    layer = build_lake(
        spark, tmp_path, [existing, existing, line("2")], marts=[]
    ).history()
    layer.merge(make_df(spark, [delivered(merged, first)], FEED))
    start_version = layer.version()
    duplicates = [delivered(row, second) for row in (existing, merged, late, late)]
    layer.merge(
        make_df(spark, [*duplicates, delivered(line("3", None), "2013-01-01")], FEED)
    )

    affected_df = layer.touched_between(start_version, layer.version())

    expected = [
        ("1", None, False),
        ("1", "B", False),
        ("1", "C", True),
        ("3", None, True),
    ]
    assert collect_sorted(affected_df, "invoice", "stock_code", "is_new") == expected
