import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import make_arrow_table, delivered, line
from tests.worked_example import CSV_EXPORT
from tillhouse.cli import MONGO_URI_ENV_VAR, main
from tillhouse.jobs.lake import Lake
from tillhouse.schemas import FEED

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def built_lake(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("cli")
    (base_dir / "export.csv").write_text(CSV_EXPORT)
    assert (
        main(["run", "--base", f"{base_dir}/lake", "--csv", f"{base_dir}/export.csv"])
        == 0
    )
    return base_dir / "lake"


@pytest.fixture
def lake(built_lake, tmp_path) -> Path:
    return shutil.copytree(built_lake, tmp_path / "lake")


@pytest.fixture
def run(lake, capsys):
    """Run a CLI command against the lake and return its stdout."""

    def run_command(*arguments: object) -> str:
        assert main([*map(str, arguments), "--base", str(lake)]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table([delivered(line("701", "NEW"))], FEED),
        tmp_path / "landing" / "1.parquet",
    )
    return tmp_path / "landing"


def test_deliver_updates_invoice_and_customer(run, landing):
    run("deliver", "--feed", landing)

    assert json.loads(run("find", "invoice", "701"))["total_items"] == 3
    assert json.loads(run("find", "customer", "1.0"))["total_revenue"] == 35
    assert json.loads(run("find", "invoice", "08", "--contains"))["invoice_id"] == "708"
    assert json.loads(run("find", "invoice", "08")) is None


def test_stale_gold_is_rejected_until_rebuilt(run, lake, landing, caplog):
    run("deliver", "--feed", landing)

    for command in (["run", "--stage", "marts"], ["report"], ["sql", "SELECT 1"]):
        caplog.clear()
        assert (
            main([*command, "--base", str(lake)]) == 1
            and "gold is older than silver" in caplog.text
        )
    run("run", "--stage", "gold")
    run("run", "--stage", "marts", "--publish")

    assert json.loads(run("find", "invoice", "701", "--published"))["total_items"] == 3


def test_refresh_updates_dashboard_and_lookups(run, landing):
    run("publish")

    run("refresh", "--feed", landing)

    assert json.loads(run("dashboard"))["kpis"]["total_revenue_estimated"] == 43
    assert "NEW" in run("lookup", "invoices_by_customer", 1)
    january_output = run(
        "lookup", "invoices_by_date", "2011-01-01", "--below", "2011-02-01"
    )
    assert "|707 " in january_output and "|701 " not in january_output


def test_country_history_is_built_from_silver(run):
    assert "Ostmark" in run("countries")


def test_reports_and_documents_are_written_to_lake(run, lake):
    assert "return_rate_analysis" in run("report")
    run("publish")

    completed_paths = {
        str(marker.parent.relative_to(lake)) for marker in lake.rglob("_SUCCESS")
    }
    assert {
        "reports/dashboard",
        "documents/dim_products",
        "access_paths/invoices_by_date",
    } <= completed_paths
    peak_hours = next(lake.glob("reports/peak_hours/*.csv")).read_text().splitlines()
    assert peak_hours[1:] == [",1,3.00,3.0", "8,1,33.00,33.0", "13,1,5.00,5.0"]


def test_audit_profiles_bronze_and_quarantines_invalid_rows(run, lake, built_lake):
    profile, assessment, _ = map(
        json.loads,
        run("audit", "--csv", built_lake.with_name("export.csv")).splitlines(),
    )

    assert (profile["total_records"], assessment["duplicate_records"]) == (11, 1)
    assert len(list(lake.glob("quarantine/*/rejected/reason=*"))) == 6
    assert [
        partition.name for partition in lake.glob("quarantine/*/faulty/reason=*")
    ] == ["reason=invoice_date"]


def test_monthly_load_resumes_after_last_completed_batch(run):
    assert json.loads(run("monthly", "--max-batches", 1))["records_extracted"] == 6
    assert json.loads(run("monthly"))["records_extracted"] == 10
    assert "failed" not in run("alerts")


def test_stream_appends_to_silver_and_logs_batch_event(spark, run, lake, landing):
    run("stream", "silver", "--landing", landing)

    assert Lake(spark, str(lake)).read("silver").count() == 6
    (event_file,) = lake.glob("streams/silver/events/*.json")
    assert json.loads(event_file.read_text())["event"] == "batch"


def test_bronze_stream_fails_if_layer_has_batch_written_rows(lake, landing, caplog):
    assert (
        main(["stream", "bronze", "--landing", str(landing), "--base", str(lake)]) == 1
    )
    assert "would hide those rows" in caplog.text


def test_sql_supports_legacy_column_names(run, tmp_path):
    statement = """
        SELECT `Customer ID` AS id, sum(Revenue) AS spend, max(customer_segment) AS segment
        FROM transactions JOIN dim_customers ON customer_id = `Customer ID`
        WHERE IsReturn = false AND StockCode = '40A' AND MonthName = 'January' GROUP BY `Customer ID`"""

    run("sql", statement, "--legacy-names", "--out", tmp_path / "out")

    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"id": 2, "spend": 10, "segment": "Low Value"}
    ]


def test_lists_and_runs_predefined_queries(small_tables, capsys):
    assert main(["queries"]) == 0
    assert "records_per_month: Bronze's monthly partitions" in capsys.readouterr().out

    assert main(["query", "records_per_month", "--data", small_tables]) == 0
    assert "record_count" in capsys.readouterr().out


def test_missing_layer_exits_with_status_one(tmp_path, caplog):
    assert main(["run", "--stage", "gold", "--base", str(tmp_path)]) == 1
    assert "silver is missing" in caplog.text


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run"], "needs --csv"),
        (["stream", "daily-revenue", "--landing", "anywhere"], "needs --regions"),
        (["publish", "--mongo-database", "shop"], MONGO_URI_ENV_VAR),
    ],
)
def test_missing_arguments_print_usage_error(arguments, message, capsys, monkeypatch):
    monkeypatch.delenv(MONGO_URI_ENV_VAR, raising=False)

    with pytest.raises(SystemExit):
        main([*arguments, "--base", "anywhere"])
    assert message in capsys.readouterr().err
