from tests.compare import assert_same_rows
from tests.rows import make_df, line
from tests.shuffles import measure_shuffle
from tillhouse.operators import joins
from tillhouse.plans import gold, silver
from tillhouse.sources.scratch import materialize


def test_reshuffles_only_rare_customer_and_product_lines_above_broadcast_limit(
    spark, monkeypatch
):
    frequent_key_lines = [
        line(str(i), code, customer=i % 3)
        for i in range(40)
        for code in ("A", "B", None)
    ]
    lines = [
        row | {"quantity": units}
        for row in frequent_key_lines
        for units in range(1, 41)
    ]
    lines += [line(f"9{i}", f"R{i}", i - 5, customer=i) for i in range(40)]
    silver_df = materialize(silver.clean(make_df(spark, lines)).coalesce(1))
    expected_df = gold.build_gold(silver_df)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)

    gold_df = gold.build_gold(silver_df)

    assert measure_shuffle(spark, gold_df.toArrow).rows < 1.1 * len(lines)
    assert_same_rows(gold_df, expected_df)
