import random
import re

from tests.compare import assert_same_rows, physical_plan
from tests.odd_shop import generate_lines
from tests.rows import make_gold_df, line
from tests.shuffles import measure_shuffle
from tillhouse.plans import products
from tillhouse.sources.scratch import materialize


def test_materialized_lines_are_shuffled_once_despite_hot_key(spark, as_if_huge):
    hot_key_lines = [
        line(str(i), "HIT", units, country=f"c{units}")
        for i in range(200)
        for units in (1, 2)
    ]
    lines_df = materialize(
        make_gold_df(spark, generate_lines(random.Random(3), 300) + hot_key_lines)
    )

    aggregates_df = products.stored_product_tallies(lines_df)

    assert len(re.findall("- Exchange", physical_plan(aggregates_df))) == 2
    assert_same_rows(aggregates_df, products.product_tallies(lines_df))


def test_product_aggregates_are_not_reshuffled_without_skew(spark):
    lines_df = materialize(make_gold_df(spark, generate_lines(random.Random(3), 300)))

    aggregates_df = products.stored_product_tallies(lines_df)
    expected_df = products.product_tallies(lines_df)

    assert len(re.findall("- Exchange", physical_plan(aggregates_df))) == 1
    assert aggregates_df.dtypes == expected_df.dtypes
    assert_same_rows(aggregates_df, expected_df)


def test_aggregating_materialized_lines_shuffles_fewer_bytes_than_plain_repartition(
    spark,
):
    rng = random.Random(5)
    descriptions = {str(code): rng.randbytes(12).hex() for code in range(500)}
    baskets = [rng.sample(list(descriptions), 10) for _ in range(3000)]
    lines = [
        line(str(i), code, description=descriptions[code])
        for i, codes in enumerate(baskets)
        for code in codes
    ]
    lines_df = materialize(make_gold_df(spark, lines).coalesce(1))
    baseline_df = lines_df.select(
        "invoice", "stock_code", "description", "quantity", "price"
    ).repartition("stock_code")

    shuffle_metrics = measure_shuffle(
        spark, products.stored_product_tallies(lines_df).collect
    )

    assert (
        shuffle_metrics.bytes < measure_shuffle(spark, baseline_df.toArrow).bytes * 0.6
    )
