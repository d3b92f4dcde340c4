"""Run summaries and alerts from the monthly load log, which has one row per batch attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    isnan,
    try_add,
    when,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import join_back, join_lookup
from tillhouse.operators.ranking import with_row_number_in_group
from tillhouse.sources.scratch import materialize

_BATCH_KEY = ["run_id", "batch_number"]
_MONTH_KEY = ["batch_year", "batch_month"]


def summarize_runs(log: DataFrame) -> DataFrame:
    """Summarize each run: successful batches with their record counts and durations, and failed attempts."""

    def sum_successful(name: str) -> Column:
        return sum_or_zero(when(col("succeeded"), col(name))).alias(name)

    return (
        _distinct_attempts(log)
        .groupBy("run_id")
        .agg(
            count_if("succeeded").alias("batches_processed"),
            count_if(~col("succeeded")).alias("failed_attempts"),
            sum_successful("records_extracted"),
            sum_successful("records_cleaned"),
            sum_successful("records_loaded"),
            F.sum("seconds").alias("total_seconds"),
            avg("seconds").alias("average_seconds"),
        )
    )


def alerts(
    log: DataFrame, slow_factor: float = 2.0, retried_by_later_runs: bool = False
) -> DataFrame:
    """Return one row for each alert that an attempt triggers.

    A failure is 'recovered' if a later attempt at its batch succeeded, else 'failed'. With
    `retried_by_later_runs`, any later success for the same month counts. A success has a
    'count_mismatch' if its record counts do not reconcile, and is 'slow' if it took over `slow_factor`
    times the median duration for the month that it loaded.
    """
    attempts = materialize(_distinct_attempts(log))
    succeeded = col("succeeded")
    retry_key = _MONTH_KEY if retried_by_later_runs else _BATCH_KEY
    batches = attempts.groupBy(*retry_key).agg(
        F.max(when(succeeded, col("started_at"))).alias("last_success"),
        count("*").alias("weight"),
    )
    enriched = join_lookup(
        join_back(attempts, batches, retry_key), _median_seconds(attempts), _MONTH_KEY
    )

    counts_match = col("records_extracted") == try_add(
        "records_cleaned", "records_removed"
    )
    failure_status = when(
        col("last_success") > col("started_at"), "recovered"
    ).otherwise("failed")
    triggered_alerts = array(
        when(~succeeded, failure_status),
        when(succeeded & ~counts_match.eqNullSafe(True), "count_mismatch"),
        when(col("seconds") > slow_factor * col("median_seconds"), "slow"),
    )
    return enriched.select(
        *_BATCH_KEY,
        "started_at",
        explode(array_compact(triggered_alerts)).alias("alert"),
        *_MONTH_KEY
    )


def _distinct_attempts(log: DataFrame) -> DataFrame:
    """Deduplicate attempts. `seconds` is set only for a success whose total time is neither null nor NaN."""
    succeeded = col("outcome") == "ok"
    seconds = when(succeeded & ~isnan("total_time"), col("total_time"))
    return log.distinct().withColumns({"succeeded": succeeded, "seconds": seconds})


def _median_seconds(attempts: DataFrame) -> DataFrame:
    """Compute the exact lower median duration per month. One global sort spreads even a skewed month over all tasks."""
    ordered = with_row_number_in_group(
        attempts.select(*_MONTH_KEY, "seconds").dropna(), _MONTH_KEY, ["seconds"]
    )
    median_rows = ordered.filter(col("position") == ceil(col("group_size") / 2))
    return median_rows.select(*_MONTH_KEY, col("seconds").alias("median_seconds"))
