"""Test that task retries, such as after executor loss, do not affect row counts or row numbers."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tests.rows import make_bronze_df, line, collect_sorted
from tillhouse.operators.ranking import with_row_number
from tillhouse.schemas import BRONZE
from tillhouse.sources.layers import overwrite_layer, write_and_count
from tillhouse.sources.scratch import materialize_with_metrics


@pytest.fixture
def lines(spark) -> DataFrame:
    """Return 200 invoice lines whose tasks fail on the first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    bronze_df = make_bronze_df(spark, [line(f"{number:03d}") for number in range(200)])
    return bronze_df.coalesce(3).mapInArrow(fail_first_attempt, BRONZE)


def test_retried_writes_store_and_count_rows_once(spark, lines, tmp_path):
    rows_written = write_and_count(
        lines, lambda writer: writer.parquet(f"{tmp_path}/plain")
    )

    assert rows_written == spark.read.parquet(f"{tmp_path}/plain").count() == 200
    assert overwrite_layer(lines, f"{tmp_path}/layer", BRONZE).row_count == 200


def test_checkpoint_metrics_count_retried_rows_once(lines):
    materialized_df, metrics = materialize_with_metrics(lines, rows=count("*"))

    assert metrics["rows"] == materialized_df.count() == 200


def test_row_numbers_have_no_gaps_or_duplicates(lines, many_partitions):
    numbered_df = with_row_number(lines, ["invoice"], "place")

    assert collect_sorted(numbered_df, "invoice", "place") == [
        (f"{number:03d}", number + 1) for number in range(200)
    ]
