import pytest

from tests.compare import physical_plan
from tests.rows import get_file_mtimes, make_df, collect_sorted
from tillhouse.schemas import INT, TEXT, record
from tillhouse.sources.keyed_table import KeyedTable

SCHEMA = record(key=TEXT, value=INT)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    table.replace(make_df(spark, [("a", 1), ("b", 1), (None, 1)], SCHEMA))
    return table


def upsert(table: KeyedTable, *rows: tuple) -> None:
    table.upsert(make_df(table.spark, rows, SCHEMA))


def test_upsert_keeps_latest_row_per_key_without_rewriting_files(table):
    snapshot_df = table.read()
    original_mtimes = get_file_mtimes(table.path)

    upsert(table, ("a", 2), (None, 2), ("c", 2))
    upsert(table, ("a", None))

    assert collect_sorted(table.read()) == [(None, 2), ("a", None), ("b", 1), ("c", 2)]
    assert collect_sorted(snapshot_df) == [(None, 1), ("a", 1), ("b", 1)]
    assert original_mtimes.items() <= get_file_mtimes(table.path).items()


def test_repeated_upserts_are_compacted_into_base(table):
    for value in (2, 3, 4):
        upsert(table, ("a", value), (f"new {value}", value))

    assert collect_sorted(table.read()) == [
        (None, 1),
        ("a", 4),
        ("b", 1),
        ("new 2", 2),
        ("new 3", 3),
        ("new 4", 4),
    ]
    assert "Join" not in physical_plan(table.read())
    assert collect_sorted(table.changed_since(2)) == [("a", 4), ("new 4", 4)]


def test_rewrites_only_heavily_updated_files_without_shuffling_base(
    spark, tmp_path, as_if_huge
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        spark.range(400, numPartitions=4).selectExpr("string(id) AS key", "0 AS value")
    )
    first_file, *other_files = sorted(table.read().inputFiles())
    changed_keys = [*range(60), 150, 1000, 1001]

    upsert(table, *((str(key), 1) for key in changed_keys))
    upsert(table, ("250", 1))

    df = table.read()
    assert first_file not in df.inputFiles() and set(other_files) < set(df.inputFiles())
    assert dict(collect_sorted(df)) == {
        str(key): int(key in [*changed_keys, 250]) for key in [*range(400), 1000, 1001]
    }
    assert "BroadcastHashJoin" in physical_plan(
        df
    ) and "SortMergeJoin" not in physical_plan(df)


def test_uncommitted_upsert_is_ignored_and_discarded(table, tmp_path):
    upsert(table, ("a", 2))
    next(tmp_path.glob("_versions/*/_SUCCESS")).unlink()
    assert ("a", 1) in collect_sorted(table.read())

    upsert(table, ("b", 3))

    assert collect_sorted(table.read()) == [(None, 1), ("a", 1), ("b", 3)]


def test_replace_discards_previous_upserts(table):
    upsert(table, ("c", 2))

    result = table.replace(make_df(table.spark, [("z", 9)], SCHEMA))

    assert (collect_sorted(result.rows), result.row_count) == ([("z", 9)], 1)
