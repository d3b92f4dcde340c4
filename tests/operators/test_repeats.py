from tests.rows import make_df, line, collect_sorted
from tillhouse.operators.repeats import drop_duplicates, fingerprint
from tillhouse.schemas import LINE_COLUMNS


def test_drops_only_exact_duplicates(spark):
    distinct_lines = [
        line(stock_code="A", description="B"),
        line(stock_code="AB", description=""),
        line(stock_code="AB", description=None),
        line(stock_code=None, description="AB"),
        line(date="2011-03-04 10:15:00.000001"),
        line(date="2011-03-04 10:15:00.000002"),
    ]
    df = make_df(spark, distinct_lines * 40).withColumn(
        "line", fingerprint(LINE_COLUMNS)
    )

    assert collect_sorted(drop_duplicates(df, "line"), *LINE_COLUMNS) == collect_sorted(
        make_df(spark, distinct_lines)
    )
