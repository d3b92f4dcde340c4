from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, uuid

from tests.rows import collect_sorted
from tillhouse.sources import files, scratch


def test_scratch_paths_use_configured_checkpoint_dir():
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    fake_spark = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )

    assert scratch.new_scratch_path(fake_spark, "lake").startswith(
        "hdfs:///shared/lake-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(fake_spark)


def test_metrics_match_materialized_rows(spark):
    nondeterministic_df = spark.range(100).select(uuid().alias("token"))

    df, metrics = scratch.materialize_with_metrics(
        nondeterministic_df, rows=count("*"), last=F.max("token")
    )

    assert collect_sorted(df) == collect_sorted(df)
    assert metrics == {"rows": 100, "last": collect_sorted(df)[-1][0]}


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)

    with pytest.raises(KeyError), scratch.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_cleanup_removes_only_intermediate_results(spark):
    input_df = scratch.store(spark.range(5))
    intermediate_dfs = []

    def transform(df):
        intermediate_dfs.append(scratch.store(df.filter("id > 2")))
        return intermediate_dfs[0]

    result_df = scratch.materialize_and_clean_up(transform, input_df)

    assert (input_df.count(), result_df.count()) == (5, 2)
    assert {files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()} == {
        False
    }
