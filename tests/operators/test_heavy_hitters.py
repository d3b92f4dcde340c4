import random
from collections import Counter

from tests.rows import make_df
from tillhouse.operators.heavy_hitters import heavy_hitters


def test_estimates_stay_within_error_bound_when_sketch_capacity_is_exceeded(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rng = random.Random(4)
    rows = [
        (
            rng.choice([1, 1, 2]),
            str(rng.choice([rng.randrange(4), rng.randrange(2000)])),
            weight,
        )
        for weight in rng.choices([1, 2, 12], k=6000)
    ]
    item_weights, group_weights = Counter(), Counter()
    for group, item, weight in rows:
        item_weights[group, item] += weight
        group_weights[group] += weight

    actual = heavy_hitters(
        make_df(spark, rows, "group int, item string, weight int"), 0.05, error=0.02
    ).collect()

    assert {(row.group, row.item) for row in actual} == {
        (group, str(item)) for group in (1, 2) for item in range(4)
    }
    for row in actual:
        assert row.group_weight == group_weights[row.group]
        assert (
            0
            <= item_weights[row.group, row.item] - row.estimate
            <= 0.02 * group_weights[row.group]
        )


def test_estimate_is_exact_for_single_item_group(spark):
    df = make_df(spark, [(1, "", 5), (1, "", 2)], "group int, item string, weight int")

    assert [tuple(row) for row in heavy_hitters(df, 0.5, 0.1).collect()] == [
        (1, "", 7, 7)
    ]
