"""Demand forecasting: units sold per product in the month starting at a cutoff date.

Product-level sales are too sparse to estimate seasonality, so the forecast has two parts. Total invoice
line volume follows last year's seasonality, scaled to this year's level. A product's units per line of
total volume are a learned weighted sum of that rate over the last month, quarter and year.

No months or quantities are excluded or clipped for training. The model is robust to bulk orders because
it minimises absolute error and can use a product's geometric mean quantity instead of its arithmetic mean.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    ln,
    map_from_arrays,
    when,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import sum_or_zero
from tillhouse.models.linear import fit_lad_regression, linear_predictor
from tillhouse.plans.gold import filter_dated, filter_purchases
from tillhouse.sources.scratch import materialize

LOOKBACK_MONTHS = (1, 3, 12)


class ForecastErrors(NamedTuple):
    """Total absolute errors, in units."""

    model: float
    repeating_last_month: float


def forecast_demand(lines: DataFrame, cutoff: date) -> DataFrame:
    """`forecast_units` for every article purchased before `cutoff`, the first day of a month.

    `previous_units` and `actual_units` are what sold in the month before and in the forecast month.
    Lines from the cutoff on are used for `actual_units` only.
    """
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first day of a month")
    demand_df = _monthly_demand(lines, cutoff)
    volumes = dict(
        demand_df.filter(col("month") < 0)
        .groupBy("month")
        .agg(F.sum("lines"))
        .collect()
    )
    volumes[0] = forecast_volume(volumes)

    examples_df = materialize(_build_examples(demand_df, volumes))
    is_training = col("target") < 0
    # With little training data, the model stays close to an equal weighting of the geometric mean features.
    prior = np.repeat([1 / len(LOOKBACK_MONTHS), 0], len(LOOKBACK_MONTHS))
    weights = fit_lad_regression(
        examples_df.filter(is_training), "shares", "actual_units", prior
    )
    forecast = greatest(linear_predictor("shares", weights), lit(0.0))
    return examples_df.filter(~is_training).select(
        "stock_code", "previous_units", "actual_units", forecast.alias("forecast_units")
    )


def forecast_errors(forecast_df: DataFrame) -> ForecastErrors:
    abs_errors = [
        sum_or_zero(F.abs(col(name) - col("actual_units")))
        for name in ("forecast_units", "previous_units")
    ]
    return ForecastErrors(*forecast_df.agg(*abs_errors).first())


def forecast_volume(volumes: dict[int, float]) -> float:
    """Forecast the total invoice line count for month 0 from the counts for months -1, -2 and so on.

    Scales the same month last year by year-over-year growth, measured on months that have prior-year
    data. Falls back to last month's volume if there is not enough history.
    """
    comparable_months = [month for month in range(-12, 0) if month - 12 in volumes]
    if -12 not in volumes or not comparable_months:
        return volumes.get(-1, 0)
    return (
        volumes[-12]
        * sum(volumes.get(m, 0) for m in comparable_months)
        / sum(volumes[m - 12] for m in comparable_months)
    )


def _monthly_demand(lines: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate line counts, units and log quantities per product and `month`, where 0 is the forecast month."""
    month_offset = month_index("invoice_date") - month_index(lit(cutoff))
    return materialize(
        filter_dated(filter_purchases(lines))
        .filter(col("stock_code").isNotNull() & (month_offset <= 0))
        .groupBy("stock_code", month_offset.alias("month"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(ln("quantity")).alias("logs"),
        )
    )


def _build_examples(demand_df: DataFrame, volumes: dict[int, float]) -> DataFrame:
    """Build one example per product and target month: lookback units scaled to that month's volume, and actual units."""
    lag = col("target") - col("month")
    target_months = list(volumes)

    def sum_over_lags(column: str, min_lag: int, max_lag: int) -> Column:
        return sum_or_zero(when(lag.between(min_lag, max_lag), col(column)))

    def estimate_robust_units(lookback: int) -> Column:
        line_count = sum_over_lags("lines", 1, lookback)
        return line_count * exp(
            sum_over_lags("logs", 1, lookback) / greatest(line_count, lit(1))
        )

    def get_volume_ratio(lookback: int) -> Column:
        lookback_volumes = [
            sum(volumes.get(target - offset, 0) for offset in range(1, lookback + 1))
            for target in target_months
        ]
        ratios = [
            volumes[target] / volume if volume else 0.0
            for target, volume in zip(target_months, lookback_volumes)
        ]
        return map_from_arrays(lit(target_months), lit(ratios))[col("target")]

    features = [
        estimate_robust_units(lookback) * get_volume_ratio(lookback)
        for lookback in LOOKBACK_MONTHS
    ]
    features += [
        sum_over_lags("units", 1, lookback) * get_volume_ratio(lookback)
        for lookback in LOOKBACK_MONTHS
    ]
    return (
        demand_df.repartition("stock_code")
        .withColumn("target", explode(lit(target_months)))
        .groupBy("stock_code", "target")
        .agg(
            bool_or(lag > 0).alias("is_known"),
            array(*features).alias("shares"),
            sum_over_lags("units", 1, 1).alias("previous_units"),
            sum_over_lags("units", 0, 0).alias("actual_units"),
        )
        .filter("is_known")
    )
