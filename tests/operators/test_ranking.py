import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, ntile, row_number

from tests.rows import make_df, collect_sorted
from tillhouse.operators import ranking

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_scores_df(spark, count: int):
    """Build a DataFrame of scores with many ties and some nulls, skewed toward one team."""
    rng = random.Random(count)
    rows = [
        (
            key,
            rng.choice(["a", "a", "a", "b", None]),
            rng.choice([1, 2, 2, 2, 9, None]),
            Decimal(key % 7) / 4,
        )
        for key in rng.sample(range(count), count)
    ]
    return make_df(
        spark, rows, "key long, team string, score int, amount decimal(28,2)"
    )


def score_desc_order() -> list:
    return [desc("score"), "key"]


@pytest.mark.parametrize("count", [0, 3, 500])
def test_row_numbers_match_global_window(spark, count):
    df = make_scores_df(spark, count)

    numbered_df = ranking.with_row_number(df, score_desc_order(), "place")

    assert collect_sorted(numbered_df) == collect_sorted(
        df.withColumn("place", row_number().over(Window.orderBy(*score_desc_order())))
    )


def test_row_numbers_are_stable_after_filter(spark):
    numbered_df = ranking.with_row_number(make_scores_df(spark, 200), ["key"], "place")

    assert collect_sorted(
        numbered_df.filter("key in (0, 77, 199)"), "key", "place"
    ) == [(0, 1), (77, 78), (199, 200)]


def test_row_numbers_match_window_when_group_spans_partitions(spark):
    df = make_scores_df(spark, 300)
    team_window = Window.partitionBy("team")
    expected_df = df.select(
        "*",
        row_number().over(team_window.orderBy(*score_desc_order())),
        F.count("*").over(team_window),
    )

    assert collect_sorted(
        ranking.with_row_number_in_group(df, ["team"], score_desc_order())
    ) == collect_sorted(expected_df)


def test_running_totals_accumulate_across_partitions(spark):
    df = make_scores_df(spark, 300)
    global_window = Window.orderBy(*score_desc_order())
    expected_df = df.select(
        "*", row_number().over(global_window), F.sum("amount").over(global_window)
    )

    assert collect_sorted(
        ranking.with_running_total(df, score_desc_order(), "amount", "place", "so_far")
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("count", [0, 1, 3, 7, 10, 503])
def test_buckets_match_ntile(spark, count):
    df = make_scores_df(spark, count)
    measures = {"by_score": col("score"), "by_amount": -col("amount")}
    expected_df = df.select(
        "*",
        *[
            ntile(5).over(Window.orderBy(measure, "key"))
            for measure in measures.values()
        ]
    )

    assert collect_sorted(
        ranking.with_ntiles(df, "key", measures, 5)
    ) == collect_sorted(expected_df)


def test_top_n_ranks_start_at_one(spark):
    df = make_df(
        spark,
        [(1, "a", 5), (2, "a", 7), (3, "a", 7), (4, None, 1)],
        "key int, team string, score int",
    )

    assert collect_sorted(
        ranking.top_ranked(df, score_desc_order(), 2), "rank", "key"
    ) == [(1, 2), (2, 3)]
    assert collect_sorted(
        ranking.top_per_group(df, ["team"], score_desc_order(), 2), "key", "rank"
    ) == [(2, 1), (3, 2), (4, 1)]
