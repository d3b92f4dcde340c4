from tests.rows import make_df, line, collect_sorted
from tillhouse.jobs.residence import CountryHistory


def seen(spark, *observations: tuple[str, str]):
    return make_df(
        spark,
        [
            line(date=f"2011-01-{day_time}", country=country)
            for day_time, country in observations
        ],
    )


def collect_periods(history: CountryHistory) -> list[tuple]:
    return collect_sorted(
        history.read().selectExpr(
            "day(valid_from)", "hour(valid_from)", "day(valid_to)", "country"
        )
    )


def test_late_arriving_lines_split_shift_and_remove_validity_periods(spark, tmp_path):
    history = CountryHistory(spark, str(tmp_path))
    observations = [
        ("02 09:00", "A"),
        ("02 11:00", "A"),
        ("05 09:00", "B"),
        ("08 09:00", "A"),
        ("09 09:00", None),
    ]
    history.rebuild(seen(spark, *observations))
    assert collect_periods(history) == [
        (2, 9, 5, "A"),
        (5, 9, 8, "B"),
        (8, 9, None, "A"),
    ]
    late_df = seen(
        spark,
        ("01 09:00", "A"),
        ("02 10:00", "C"),
        ("05 09:00", "A"),
        ("08 09:00", "Z"),
    )

    assert (history.revise(late_df), history.revise(late_df)) == (6, 0)

    assert collect_periods(history) == [
        (1, 9, 2, "A"),
        (2, 10, 2, "C"),
        (2, 11, None, "A"),
    ]
