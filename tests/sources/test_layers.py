import shutil

import pytest

from tests.rows import make_bronze_df, get_file_mtimes, line, collect_sorted
from tillhouse.errors import IncompleteDatasetError, SchemaMismatchError
from tillhouse.schemas import BRONZE, SILVER
from tillhouse.sources import layers

MARCH = line("1", date="2011-03-31 23:59")
APRIL = line("2", date="2011-04-01")
UNDATED = line("3", date=None)


def test_rows_round_trip_through_month_partitions(spark, tmp_path):
    df = make_bronze_df(spark, [MARCH, MARCH, APRIL, UNDATED])

    result = layers.overwrite_layer(df, str(tmp_path), BRONZE)

    assert (collect_sorted(result.rows), result.row_count) == (collect_sorted(df), 4)
    paths = {str(path) for path in tmp_path.glob("year=*/month=*")}
    assert paths == {
        layers.month_partition_path(str(tmp_path), *month)
        for month in [(2011, 3), (2011, 4), (None, None)]
    }


@pytest.mark.parametrize("rows", [[UNDATED], []])
def test_overwrite_layer_removes_old_partitions_even_in_dynamic_mode(
    spark, tmp_path, configure, rows
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    layers.overwrite_layer(make_bronze_df(spark, [MARCH]), str(tmp_path), BRONZE)

    result_df = layers.overwrite_layer(
        make_bronze_df(spark, rows), str(tmp_path), BRONZE
    ).rows

    assert result_df.schema == BRONZE
    assert collect_sorted(result_df) == collect_sorted(make_bronze_df(spark, rows))


def test_overwriting_one_month_leaves_other_partitions_untouched(spark, tmp_path):
    layers.overwrite_month_partitions(
        make_bronze_df(spark, [MARCH, APRIL]), str(tmp_path)
    )
    march_mtimes = get_file_mtimes(tmp_path / "year=2011/month=3")

    layers.overwrite_month_partitions(
        make_bronze_df(spark, [APRIL | {"invoice": "9"}]), str(tmp_path)
    )

    assert get_file_mtimes(tmp_path / "year=2011/month=3") == march_mtimes
    assert collect_sorted(
        layers.read_month_partitions(spark, str(tmp_path), BRONZE), "invoice"
    ) == [("1",), ("9",)]


def test_append_does_not_commit_files_staged_by_killed_job(spark, tmp_path):
    layers.append_rows(make_bronze_df(spark, [MARCH]), str(tmp_path))
    shutil.copytree(
        tmp_path / "year=2011",
        tmp_path / "_temporary/0/task_201101010000_0001_m_000000/year=2010",
    )

    layers.append_rows(make_bronze_df(spark, [APRIL]), str(tmp_path))

    assert collect_sorted(
        layers.read_layer(spark, str(tmp_path), BRONZE), "invoice"
    ) == [("1",), ("2",)]


def test_read_layer_rejects_schema_mismatch_and_incomplete_dataset(spark, tmp_path):
    layers.overwrite_layer(make_bronze_df(spark, [MARCH]), str(tmp_path), BRONZE)
    with pytest.raises(
        SchemaMismatchError, match="is_return should be boolean but is missing"
    ):
        layers.read_layer(spark, str(tmp_path), SILVER)

    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteDatasetError):
        layers.read_layer(spark, str(tmp_path), BRONZE)


def test_overwrite_layer_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")

    with pytest.raises(FileExistsError, match="no job wrote"):
        layers.overwrite_layer(make_bronze_df(spark, [MARCH]), str(tmp_path), BRONZE)
    assert (tmp_path / "notes.txt").exists()


def test_overwrite_layer_rejects_type_mismatch_before_writing(spark, tmp_path):
    df = make_bronze_df(spark, [MARCH])

    with pytest.raises(
        SchemaMismatchError, match=r"price should be decimal\(12,2\) but is double"
    ):
        layers.overwrite_layer(
            df.withColumn("price", df.price.cast("double")), str(tmp_path), BRONZE
        )
    assert not get_file_mtimes(tmp_path)
