import time

import pytest

from tests.rows import make_bronze_df, get_file_mtimes, line, collect_sorted
from tests.sources import file_mongo
from tillhouse.errors import VerificationError
from tillhouse.jobs.monthly import (
    COLLECTION,
    COUNT_COLUMNS,
    TIME_COLUMNS,
    MonthlyLoad,
    write_monthly_features,
)
from tillhouse.plans import invoices, load_history
from tillhouse.sources.mongodb import MongoStore

# Invoice 1 spans two months, February has no valid lines, and one line has a null date.
LINES = [
    line("1", date="2010-12-31 23:59"),
    line("1", date="2010-12-31 23:59"),
    line("1", "B", date="2011-01-01"),
    line("2", date="2011-01-15"),
    line("C3", date="2011-02-01"),
    line("4", date=None),
]


@pytest.fixture
def load(spark, tmp_path) -> MonthlyLoad:
    return MonthlyLoad(spark, str(tmp_path))


def test_each_month_is_loaded_and_logged_once(spark, load):
    bronze_df = make_bronze_df(spark, LINES)

    assert [batch.month for batch in load.run(bronze_df, max_batches=1)] == [12]
    assert [batch.month for batch in load.run(bronze_df)] == [1, 2]
    mtimes_before = get_file_mtimes(load.root)
    assert load.run(bronze_df) == []

    assert get_file_mtimes(load.root) == mtimes_before
    assert collect_sorted(load.collection(), "invoice", "month", "total_items") == [
        ("1", 1, 1),
        ("1", 12, 1),
        ("2", 1, 1),
    ]
    assert collect_sorted(
        load.log(), "batch_number", "completed_in_run", *COUNT_COLUMNS
    ) == [
        (1, 1, 2, 1, 1, 1),
        (2, 2, 2, 2, 0, 2),
        (3, 2, 1, 0, 1, 0),
    ]
    assert all(
        0 <= min(timings) and max(timings) == timings[-1]
        for timings in collect_sorted(load.log(), *TIME_COLUMNS)
    )
    assert collect_sorted(load.summary(), "batches_processed", *COUNT_COLUMNS) == [
        (3, 5, 3, 2, 3)
    ]


def test_reloads_only_months_with_new_rows(spark, load):
    load.run(make_bronze_df(spark, LINES))
    mtimes_before = get_file_mtimes(load.root)

    load.run(make_bronze_df(spark, [*LINES, line("2", "B", date="2011-01-16")]))

    assert {
        name.split("/")[2]
        for name, _ in mtimes_before.items() ^ get_file_mtimes(load.root).items()
    } == {"month=1"}
    assert collect_sorted(load.collection(), "invoice", "total_items") == [
        ("1", 1),
        ("1", 1),
        ("2", 2),
    ]
    assert collect_sorted(load.log(), "batch_number", "completed_in_run") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_correction_with_unchanged_row_count_syncs_to_mongo(
    spark, tmp_path, tmp_path_factory
):
    database = tmp_path_factory.mktemp("mongo")
    load = MonthlyLoad(
        spark,
        str(tmp_path),
        1,
        store=MongoStore(str(database), "shop", file_mongo.library),
    )
    load.run(make_bronze_df(spark, [LINES[0], line("2", quantity=3), line("8")]))

    reloaded = load.run(
        make_bronze_df(spark, [LINES[0], line("2", quantity=30), line("9")])
    )

    assert [batch.month for batch in reloaded] == [3]
    collection = file_mongo.FakeCollection(database / COLLECTION)
    expected = [("1", 2), ("2", 60), ("9", 2)]
    assert collect_sorted(load.collection(), "invoice", "total_revenue") == expected
    assert (
        sorted((doc["invoice"], doc["total_revenue"]) for doc in collection.documents())
        == expected
    )
    assert sum(collection.notes("batches")) == 3 + 2


def test_extract_time_is_tracked_per_month(spark, load, monkeypatch):
    original_extract = MonthlyLoad._extract

    def extract_with_january_delay(self, bronze_df, batch):
        time.sleep(4 * (batch.month == 1))
        return original_extract(self, bronze_df, batch)

    monkeypatch.setattr(MonthlyLoad, "_extract", extract_with_january_delay)
    load.run(make_bronze_df(spark, LINES))

    assert collect_sorted(load.log().filter("extract_time >= 4"), "month") == [(1,)]


def test_monthly_batch_is_shuffled_once(spark, load):
    bronze_df = make_bronze_df(spark, LINES[2:4]).coalesce(1)
    sc = spark.sparkContext
    batches = load.pending(bronze_df)
    sc.setJobGroup("one month", "")

    list(load.load(bronze_df, batches))

    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("one month")
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        sum(
            status_store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )
        == 2
    )


def test_failure_is_logged_raised_and_reported_as_recovered_after_retry(
    spark, load, monkeypatch
):
    def raise_storage_error(lines):
        raise OSError("storage is away")

    bronze_df = make_bronze_df(spark, LINES[:2])
    monkeypatch.setattr(invoices, "monthly_summaries", raise_storage_error)
    with pytest.raises(OSError, match="storage is away"):
        load.run(bronze_df)
    monkeypatch.undo()

    load.run(bronze_df)

    attempts = load.attempts()
    assert collect_sorted(
        attempts, "run_id", "outcome", "records_cleaned", "records_loaded"
    ) == [
        (1, "failed", 1, None),
        (2, "ok", 1, 1),
    ]
    assert collect_sorted(
        load_history.alerts(attempts, retried_by_later_runs=True), "run_id", "alert"
    ) == [(1, "recovered")]


def test_missing_summaries_fail_verification(spark, load, tmp_path):
    load.run(make_bronze_df(spark, LINES), max_batches=1)
    next((tmp_path / COLLECTION).rglob("part-*")).unlink()

    with pytest.raises(VerificationError, match="expected 1, found 0"):
        load.run(make_bronze_df(spark, LINES), max_batches=1)


def test_overwriting_one_feature_partition_preserves_others(spark, tmp_path):
    write_monthly_features(make_bronze_df(spark, LINES), str(tmp_path))
    december_mtimes = get_file_mtimes(tmp_path / "year=2010")

    january_lines = [line("9", code, date="2011-01-20") for code in "AB"]
    features_df = write_monthly_features(
        make_bronze_df(spark, january_lines), str(tmp_path)
    )

    assert get_file_mtimes(tmp_path / "year=2010") == december_mtimes
    assert collect_sorted(features_df, "invoice", "basket_size") == [
        ("1", 1),
        ("9", 2),
        ("9", 2),
    ]
