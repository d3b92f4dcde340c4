import random
from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_matches_sql
from tests.rows import make_df, line, collect_sorted
from tillhouse.models import forecast
from tillhouse.queries import products

CUTOFF = date(2011, 12, 1)


def test_forecast_beats_previous_month_baseline(spark, medium_tables):
    forecast_df = products.demand_forecast(spark, medium_tables)

    assert_matches_sql(
        forecast_df.drop("forecast_units"), medium_tables, products.UNITS_SOLD_SQL
    )
    rows = forecast_df.collect()
    errors = [
        sum(abs(row[name] - row.actual_units) for row in rows)
        for name in ("forecast_units", "previous_units")
    ]
    assert errors[0] < errors[1]
    assert min(row.forecast_units for row in rows) >= 0
    assert list(forecast.forecast_errors(forecast_df)) == pytest.approx(errors)


def test_forecast_ignores_future_and_undated_lines(spark):
    rng = random.Random(2)
    days = [
        datetime(2011, 11, 30) - timedelta(days=rng.randrange(600)) for _ in range(400)
    ]
    history = [
        line("1", str(rng.randrange(12)), rng.randint(1, 9), date=day) for day in days
    ]
    ignored_lines = [
        line("2", code, 9000, date=day)
        for code in ("3", "new")
        for day in ("2011-12-01", "2012-01-05", None)
    ]

    expected, actual = (
        dict(
            collect_sorted(
                forecast.forecast_demand(make_df(spark, lines), CUTOFF),
                "stock_code",
                "forecast_units",
            )
        )
        for lines in (history, history + ignored_lines)
    )

    assert actual == pytest.approx(expected)


def test_forecast_preserves_volume_of_consistently_bulk_product(spark):
    months = [datetime(2011, month, 5) for month in range(1, 12)]
    regular_lines = [
        line(str(i), str(i % 40), date=month) for month in months for i in range(1200)
    ]
    bulk_lines = [line("bulk", "PALLET", 9000, date=month) for month in months]

    forecast_df = forecast.forecast_demand(
        make_df(spark, regular_lines + bulk_lines), CUTOFF
    )

    units_by_code = dict(collect_sorted(forecast_df, "stock_code", "forecast_units"))
    assert (units_by_code["PALLET"], units_by_code["7"]) == pytest.approx((9000, 30))


def test_forecast_volume_applies_prior_year_seasonality_to_current_level():
    assert forecast.forecast_volume({-13: 100, -12: 40, -1: 150}) == 60
    assert forecast.forecast_volume({-2: 10, -1: 30}) == 30
    assert forecast.forecast_volume({}) == 0


def test_forecast_is_empty_without_history(spark):
    assert forecast.forecast_demand(
        make_df(spark, [line(date="2011-12-05")]), CUTOFF
    ).isEmpty()


def test_rejects_mid_month_cutoff(spark):
    with pytest.raises(ValueError, match="first day of a month"):
        forecast.forecast_demand(make_df(spark, []), date(2011, 12, 2))
