from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import concat, lit, month

from tests.rows import evaluate
from tillhouse.functions import dates, money, text


def test_day_and_month_names_are_full_and_english(spark):
    timestamps = [
        datetime(2011, 1, 1) + timedelta(days=31 * step) for step in range(12)
    ]

    def format_names(ts):
        return concat(dates.day_name(ts), lit(" "), dates.month_name(month(ts)))

    assert evaluate(spark, format_names, [*timestamps, None], "timestamp_ntz") == [
        *(f"{ts:%A %B}" for ts in timestamps),
        None,
    ]


def test_rounded_ratio_rounds_half_away_from_zero_and_is_null_for_zero_divisor(spark):
    fractions = [[1, 8], [-1, 8], [201, 200], [1, 3], [1, 0]]

    actual = evaluate(
        spark,
        lambda pair: money.rounded_ratio(pair[0], pair[1]),
        fractions,
        "array<int>",
    )

    assert actual == [
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("1.01"),
        Decimal("0.33"),
        None,
    ]


def test_ratio_returns_equal_doubles_for_equivalent_fractions(spark):
    fractions = [[Decimal("0.10") * count, Decimal(count)] for count in (1, 3, 7)]

    assert (
        evaluate(
            spark,
            lambda pair: money.ratio(pair[0], pair[1]),
            fractions,
            "array<decimal(9,2)>",
        )
        == [0.1] * 3
    )


def test_only_ascii_letters_change_case(spark):
    assert evaluate(spark, text.ascii_upper, ["émail ßowl ı1", None]) == [
        "éMAIL ßOWL ı1",
        None,
    ]


def test_full_match_rejects_trailing_newline(spark):
    assert evaluate(
        spark, lambda value: text.full_match(value, "[0-9]+"), ["12", "12\n", "x12"]
    ) == [True, False, False]
