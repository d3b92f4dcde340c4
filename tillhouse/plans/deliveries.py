"""Change detection between the line history and deliveries of new or late-arriving lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import total
from tillhouse.operators.joins import join_back, skew_safe_semi_join
from tillhouse.plans.gold import with_amounts
from tillhouse.plans.silver import MAX_QUANTITY, valid_rows
from tillhouse.schemas import LINE_COLUMNS


def find_new_lines(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the distinct delivered lines missing from the history, each with its earliest `first_received_at`.

    A single aggregation both deduplicates the deliveries and identifies the lines that already exist.
    """
    existing = skew_safe_semi_join(history, delivered, ["invoice"]).select(
        *LINE_COLUMNS, lit(True).alias("is_known")
    )
    return (
        delivered.select(*LINE_COLUMNS, "first_received_at")
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("is_known").alias("is_known"),
        )
        .filter(col("is_known").isNull())
        .drop("is_known")
    )


def affected_lines_after_merge(
    history: DataFrame, merged: DataFrame, is_preexisting: Column | None = None
) -> DataFrame:
    """Return `affected_invoice_lines` for lines already merged into the history. Both inputs must be deduplicated.

    An invoice with no more lines in the history than were merged is entirely new, so only the others are compared.
    Passing `is_preexisting` skips the count and comparison. It must match exactly the history lines not in `merged`.
    """
    if is_preexisting is not None:
        return affected_invoice_lines(
            history.filter(is_preexisting), merged, known_distinct=True
        )
    signed = history.select("invoice", lit(1).alias("sign")).union(
        merged.select("invoice", lit(-1))
    )
    counts = signed.groupBy("invoice").agg(
        F.sum("sign").alias("older"), count_if(col("sign") < 0).alias("weight")
    )
    with_counts = join_back(merged, counts.filter(col("weight") > 0), ["invoice"])
    new_invoice_lines = with_amounts(
        with_counts.filter(col("older") <= 0).select(
            *LINE_COLUMNS, lit(True).alias("is_new")
        )
    )
    return affected_invoice_lines(
        history, with_counts.filter(col("older") > 0), history_has_them=True
    ).unionByName(new_invoice_lines)


def affected_invoice_lines(
    history: DataFrame,
    delivered: DataFrame,
    history_has_them: bool = False,
    known_distinct: bool = False,
) -> DataFrame:
    """Return the distinct lines of every invoice with a delivered line. Both inputs must contain only valid lines.

    `is_new` flags the lines missing from the history, or all delivered lines if they were already merged
    (`history_has_them`). Most delivered invoices are new, so the affected history is usually small
    enough to select during the scan, without shuffling the rest.
    Set `known_distinct` to skip a shuffle when the union of both inputs has no duplicates.
    """

    def tag_source(df: DataFrame, is_delivered: bool) -> DataFrame:
        return df.select(*LINE_COLUMNS, lit(is_delivered).alias("is_delivered"))

    combined = skew_safe_semi_join(
        tag_source(history, False), delivered, ["invoice"]
    ).unionByName(tag_source(delivered, True))
    if known_distinct:
        return with_amounts(combined.withColumnRenamed("is_delivered", "is_new"))
    is_new = bool_or("is_delivered") if history_has_them else bool_and("is_delivered")
    return with_amounts(combined.groupBy(*LINE_COLUMNS).agg(is_new.alias("is_new")))


def diff_invoice_summaries(
    history: DataFrame, feed: DataFrame, max_quantity: int = MAX_QUANTITY
) -> DataFrame:
    """Return the invoice summaries that applying the feed would remove (`side` 'old') or add ('new').

    This is equivalent to EXCEPT in both directions between the two full snapshots. Deliveries are
    append-only, so an invoice differs exactly when it gains a line, and one aggregation yields both sides.
    """

    def build_summary(side: str, is_included: Column) -> Column:
        return struct(
            lit(side).alias("side"),
            col("invoice").alias("invoice_id"),
            count_if(is_included).alias("total_items"),
            total(when(is_included, col("revenue"))).alias("total_revenue"),
            bool_or(is_included & col("is_return")).alias("has_returns"),
        ).alias(side)

    return (
        affected_invoice_lines(
            valid_rows(history, max_quantity), valid_rows(feed, max_quantity)
        )
        .groupBy("invoice")
        .agg(build_summary("old", ~col("is_new")), build_summary("new", lit(True)))
        .filter(col("old.total_items") < col("new.total_items"))
        .select(inline(array("old", "new")))
        .filter(col("total_items") > 0)
    )
