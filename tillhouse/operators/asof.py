"""As-of join: match each probe row to the latest event with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date

from tillhouse.operators.joins import join_back, prefilter_by_keys
from tillhouse.sources.scratch import materialize


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add `matched_time` and `matched_value` to every probe row, breaking timestamp ties by greatest value.

    Null keys and timestamps never match. Instead of being joined pairwise, probes and events are unioned
    into a timeline with one row per key and timestamp, and the latest event is forward-filled. The
    timeline is bucketed by day, so a window partition holds one day of a key, or one row per day of a key.
    """
    timeline_keys = [*keys, time_col]
    probe_keys = probes.select(*timeline_keys).dropna()
    event = struct(
        col(time_col).alias("matched_time"), col(value_col).alias("matched_value")
    )
    candidate_events = prefilter_by_keys(
        events.select(*timeline_keys, value_col).dropna(subset=timeline_keys),
        probe_keys,
        keys,
    )
    timeline = materialize(
        candidate_events.select(
            *timeline_keys, event.alias("event"), lit(0).alias("probes")
        )
        .unionByName(
            probes.select(*timeline_keys, lit(1).alias("probes")),
            allowMissingColumns=True,
        )
        .groupBy(*timeline_keys)
        .agg(F.max("event").alias("event"), F.sum("probes").alias("probes"))
        .withColumn("day", to_date(time_col))
    )

    # Seed each day with the latest event from prior days. The seed row's null timestamp sorts first.
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        timeline.groupBy(*keys, "day")
        .agg(F.max("event").alias("event"))
        .withColumn("event", F.max("event").over(prior_days_window))
    )
    intraday_window = (
        Window.partitionBy(*keys, "day")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        timeline.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("event", F.max("event").over(intraday_window))
        .filter(col("probes") > 0)
        .select(*timeline_keys, "event.*", "probes")
    )
    return join_back(probes, matches, timeline_keys, "probes")
