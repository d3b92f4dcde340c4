"""Customer country history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from tillhouse.schemas import LONG, TEXT, TIME, record

OBSERVATION_SCHEMA = record(customer_id=LONG, valid_from=TIME, country=TEXT)
PERIOD_SCHEMA = record(customer_id=LONG, valid_from=TIME, valid_to=TIME, country=TEXT)
PERIOD_KEY = ["customer_id", "valid_from"]


def extract_observations(lines: DataFrame) -> DataFrame:
    """Extract a (customer, timestamp, country) observation from each line, dropping any with a null field."""
    return (
        lines.withColumnRenamed("invoice_date", "valid_from")
        .select(*OBSERVATION_SCHEMA.fieldNames())
        .dropna()
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep one observation per customer and timestamp, choosing the country that sorts first."""
    return observations.groupBy(*PERIOD_KEY).agg(F.min("country").alias("country"))


def detect_country_changes(observations: DataFrame) -> DataFrame:
    """Keep each customer's first observation and any whose country differs from the previous one.

    Expects one row per customer and timestamp, as returned by `deduplicate_observations`.
    """
    with_previous = _with_adjacent_value(observations, col("country"), -1)
    return with_previous.filter(~col("country").eqNullSafe(col("neighbour"))).drop(
        "neighbour"
    )


def build_validity_periods(country_changes: DataFrame) -> DataFrame:
    """Build validity periods from the output of `detect_country_changes`.

    Each period ends at the customer's next change; the latest has a null `valid_to`.
    """
    periods = _with_adjacent_value(
        country_changes, col("valid_from"), 1
    ).withColumnRenamed("neighbour", "valid_to")
    return periods.select(*PERIOD_SCHEMA.fieldNames())


def with_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each period in `after` as 'inserted', 'updated' or 'unchanged' relative to `before`."""
    attributes = struct("valid_to", "country")
    previous = col("earlier")
    change_type = (
        when(previous.isNull(), "inserted")
        .when(previous == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select(*PERIOD_KEY, attributes.alias("earlier")), PERIOD_KEY, "left"
    )
    return joined.select(*PERIOD_SCHEMA.fieldNames(), change_type.alias("change"))


def _with_adjacent_value(df: DataFrame, value: Column, offset: int) -> DataFrame:
    """Add `value` from the customer's next row (offset 1) or previous row (offset -1) as `neighbour`.

    `value` must be non-null. To limit skew, a window partition holds either one day of a customer's
    rows or one row for each of their days, rather than their full history.
    """
    day_key = ["customer_id", "day"]
    boundary_agg = min_by if offset > 0 else max_by
    df = df.withColumn("day", to_date("valid_from"))
    across_days = lead(boundary_agg(value, "valid_from"), offset).over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    within_day = lead(value, offset).over(
        Window.partitionBy(*day_key).orderBy("valid_from")
    )
    joined = df.join(
        df.groupBy(*day_key).agg(across_days.alias("neighbour")).hint("merge"), day_key
    )
    return joined.withColumn("neighbour", coalesce(within_day, "neighbour")).drop("day")
