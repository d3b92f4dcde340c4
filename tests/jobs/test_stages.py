import csv
from decimal import Decimal
from pathlib import Path

import pytest

from tests.rows import make_bronze_df, get_file_mtimes, line, collect_sorted
from tests.worked_example import CSV_EXPORT
from tillhouse.errors import IncompleteDatasetError, VerificationError
from tillhouse.jobs import stages
from tillhouse.jobs.lake import Lake
from tillhouse.plans import gold


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    base_dir = tmp_path_factory.mktemp("worked")
    (base_dir / "export.csv").write_text(CSV_EXPORT)
    return stages.run_stages(
        spark, str(base_dir / "lake"), str(base_dir / "export.csv")
    )


def test_dataset_totals_match_worked_example(lake):
    assert collect_sorted(stages.get_dataset_totals(lake)) == [
        ("bronze", 11, None),
        ("dim_customers", 3, 46),
        ("dim_products", 3, 46),
        ("fact_invoices", 3, 41),
        ("gold", 5, 41),
        ("silver", 5, None),
    ]


def test_quality_report_counts_one_rejected_row_per_step(lake):
    (file,) = Path(lake.path("reports", "data_quality_report")).glob("*.csv")

    counts = [
        float(row["count"]) for row in csv.DictReader(file.read_text().splitlines())
    ]

    assert counts == [11, 1, 1, 1, 1, 1, 1, 5, 6, 45.45]


def test_gold_features_match_worked_example(lake):
    columns = [
        "invoice",
        "revenue",
        "day_name",
        "basket_size",
        "customer_total_spend",
        "popularity_rank",
    ]

    assert collect_sorted(lake.read("gold"), *columns) == [
        ("701", 15, "Wednesday", 2, 33, 2),
        ("701", 18, "Wednesday", 2, 33, 1),
        ("707", -5, "Wednesday", 2, 5, 3),
        ("707", 10, "Wednesday", 2, 5, 3),
        ("708", 3, None, 1, 3, 1),
    ]


def test_marts_match_worked_example(lake):
    invoice = lake.mart("fact_invoices").read().filter("has_returns").first()
    customers = lake.mart("dim_customers").read()
    products = lake.mart("dim_products").read()

    assert invoice.line_items == [
        ("40A", "ASH TRAY", -2, Decimal("2.50"), -5, True),
        ("40A", "ASH TRAY", 4, Decimal("2.50"), 10, False),
    ]
    assert collect_sorted(customers, "customer_id", "recency_days", "rfm_score") == [
        (1, 35, 1),
        (2, 0, 2),
        (3, None, 2),
    ]
    assert collect_sorted(
        products, "popularity_rank", "description", "total_returns", "countries_sold"
    ) == [
        (1, "TIN LANTERN", 0, ["Norvessa", "Sudria"]),
        (2, "OAK TRAY, LARGE", 2, ["Norvessa"]),
        (3, "ASH TRAY", 2, ["Ostmark"]),
    ]


def test_legacy_gold_duplicates_lines_for_stock_code_with_two_descriptions(lake):
    legacy_df = gold.build_legacy_gold(lake.read("silver"))

    assert collect_sorted(legacy_df.groupBy("stock_code").count()) == [
        ("40A", 6),
        ("41", 2),
    ]


def test_single_stage_run_overwrites_only_its_own_output(spark, lake):
    mtimes_before = get_file_mtimes(lake.base)

    stages.run_stages(spark, lake.base, stage="gold")

    changed_files = mtimes_before.items() ^ get_file_mtimes(lake.base).items()
    assert {name.split("/")[0] for name, _ in changed_files} == {"gold"}


def test_gold_row_fanout_fails_verification(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(
        gold, "build_gold", lambda silver: lake.read("gold").union(lake.read("gold"))
    )
    isolated_lake = Lake(spark, str(tmp_path))
    stages.replace_silver(isolated_lake, lake.read("silver"))

    with pytest.raises(VerificationError, match="gold rows: expected 5, found 10"):
        stages.write_gold(isolated_lake)


def test_outlier_threshold_is_inclusive_and_configurable(spark, tmp_path):
    bronze_df = make_bronze_df(
        spark, [line(quantity=quantity) for quantity in (-6, -5, 5, 6)]
    )

    write_result = stages.write_silver(
        Lake(spark, str(tmp_path)), bronze_df, max_quantity=5
    )

    assert collect_sorted(write_result.rows, "quantity") == [(-5,), (5,)]


@pytest.mark.parametrize(
    ("stage", "error", "message"),
    [
        ("platinum", ValueError, "unknown stage"),
        ("all", ValueError, "needs the path of the CSV"),
        ("silver", IncompleteDatasetError, "bronze is missing"),
        ("gold", IncompleteDatasetError, "silver is missing"),
        ("marts", IncompleteDatasetError, "gold is missing"),
    ],
)
def test_unknown_stage_or_missing_input_raises(spark, tmp_path, stage, error, message):
    with pytest.raises(error, match=message):
        stages.run_stages(spark, str(tmp_path), stage=stage)


def test_silver_quality_report_handles_large_row_counts(spark, tmp_path, monkeypatch):
    lines = spark.range(25_000_000).crossJoin(make_bronze_df(spark, [line()]))
    monkeypatch.setattr(Lake, "read", lambda *_: lines)
    monkeypatch.setattr(
        stages, "replace_silver", lambda *_: stages.WriteResult(lines, 22_000_000)
    )

    stages.run_stages(spark, str(tmp_path), stage="silver")

    (file,) = tmp_path.glob("reports/data_quality_report/*.csv")
    assert file.read_text().splitlines()[-1] == "10,Data Quality Rate (%),88.0"
