from tests.rows import make_df, line, collect_sorted
from tillhouse.plans import silver


def test_quality_rate_is_correct_for_tens_of_millions_of_lines(spark):
    lines_df = spark.range(25_000_000).crossJoin(make_df(spark, [line()]))

    report_df = silver.quality_report(lines_df, silver_count=22_000_000)

    counts = [count for _, count in collect_sorted(report_df, "position", "count")]
    assert counts == [25_000_000, 0, 0, 0, 3_000_000, 0, 0, 22_000_000, 3_000_000, 88]
