"""The invoice mart, and comparisons between its snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    hour,
    lit,
    nvl,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.dates import day_name, month_columns
from tillhouse.functions.money import sum_or_zero, total
from tillhouse.operators import joins
from tillhouse.operators.adjacent import CollectedGroups
from tillhouse.operators.census import GroupStats
from tillhouse.operators.placement import group_for_collect
from tillhouse.operators.ranking import with_row_number_in_group
from tillhouse.schemas import (
    FACT_INVOICES,
    LINE_ITEM,
    MONTH_KEY,
    MONTHLY_INVOICES,
    TOTAL,
)
from tillhouse.sources.scratch import materialize, materialize_with_metrics

SUMMARY_COLUMNS = [
    "invoice_id",
    "customer_id",
    "country",
    "invoice_date",
    "total_items",
    "total_revenue",
    "has_returns",
]
# Header columns taken from an invoice's first line. They are also the sort key that selects that line.
HEADER = ["invoice_date", "customer_id", "country"]
# Even with descriptions of 4,000 characters, a page stays far below a document store's 16 MB limit.
PAGE_ITEMS = 500


def first_line_by(*names: str) -> Column:
    """Aggregate to a struct of the given columns from the first line when ordered by them, nulls last."""
    return F.min(_nulls_last(*names))


def summary_aggregates(line_count: Column) -> list[Column]:
    """Return aggregates for an invoice's header and totals, where each input row represents `line_count` lines.

    Lines of one invoice may conflict on date, customer and country. The header comes from the earliest
    line, so it does not depend on the order in which lines are read or delivered.
    """
    header = first_line_by(*HEADER)
    return [
        header["customer_id"].alias("customer_id"),
        header["country"].alias("country"),
        F.min("invoice_date").alias("invoice_date"),
        F.sum(line_count).alias("total_items"),
        total("revenue").alias("total_revenue"),
        bool_or("is_return").alias("has_returns"),
    ]


def invoice_summaries(lines: DataFrame) -> DataFrame:
    """Build the invoice mart without line items, using constant memory per invoice regardless of its size."""
    return _build_summaries(lines, "invoice").withColumnRenamed("invoice", "invoice_id")


def build_fact_invoices(
    lines: DataFrame, known_even: bool = False, groups: GroupStats | None = None
) -> DataFrame:
    """Build one document per invoice, with all its lines embedded in ascending order.

    Unless `known_even` rules out skew, large invoices are detected first. Their lines are paginated with
    a distributed sort, so the single task that builds such a document only concatenates its pages.
    Pass precomputed per-invoice statistics as `groups` to detect large invoices without scanning the lines.
    """
    if known_even:
        return _build_documents(lines)
    sizes = (
        groups.measures
        if groups
        else lines.groupBy("invoice").agg(count("*").alias("weight"))
    )
    sizes = sizes.select("invoice", "weight", lit(True).alias("is_long"))
    sizes, metrics = materialize_with_metrics(
        sizes.filter(col("weight") > joins.HOT_KEY_ROWS), invoices=count("*")
    )
    if not metrics["invoices"]:
        return _build_documents(lines)
    flagged_lines = joins.join_back(lines, sizes, ["invoice"])
    large_invoice_lines = materialize(flagged_lines.filter("is_long"))
    items = merge_pages(paginate_invoices(large_invoice_lines))
    large_documents = invoice_summaries(large_invoice_lines).join(
        items.hint("merge"), "invoice_id"
    )
    return _build_documents(flagged_lines.filter(col("is_long").isNull())).unionByName(
        large_documents
    )


def document_parts(lines: DataFrame) -> DataFrame:
    """Project each line to a candidate `header` struct and an `item` struct for its invoice document."""
    return lines.select(
        "invoice",
        _nulls_last(*HEADER).alias("header"),
        struct(*LINE_ITEM.names).alias("item"),
    )


def documents_from_parts(gathered: CollectedGroups) -> DataFrame:
    """Build the same documents as `build_fact_invoices` from `document_parts`, some already collected into arrays."""
    remaining = group_for_collect(gathered.rest, "invoice").agg(
        *[collect_list(n).alias(n) for n in ("header", "item")]
    )
    zero = lit(0).cast(TOTAL)
    revenue = aggregate(
        "item.revenue", zero, lambda acc, amount: (acc + nvl(amount, zero)).cast(TOTAL)
    )
    documents = gathered.lists.unionByName(remaining).select(
        col("invoice").alias("invoice_id"),
        array_min("header").alias("header"),
        size("item").cast("long").alias("total_items"),
        revenue.alias("total_revenue"),
        array_max("item.is_return").alias("has_returns"),
        sort_array("item").alias("line_items"),
    )
    return _with_calendar(documents.select("*", "header.*")).select(
        *FACT_INVOICES.fieldNames()
    )


def merge_pages(pages: DataFrame) -> DataFrame:
    """Concatenate each invoice's pages, in page order, into one `line_items` array."""
    sorted_pages = sort_array(collect_list(struct("page_number", "line_items")))
    return group_for_collect(pages, "invoice_id").agg(
        flatten(sorted_pages["line_items"]).alias("line_items")
    )


def paginate_invoices(lines: DataFrame, page_items: int = PAGE_ITEMS) -> DataFrame:
    """Split each invoice's line items, in ascending order, into numbered pages of at most `page_items`.

    No task collects more than one page into an array. Only multi-page invoices go through the distributed
    sort. `lines` is read three times, so pass a materialized or checkpointed DataFrame.
    """
    items = lines.select(col("invoice").alias("invoice_id"), *LINE_ITEM.fieldNames())
    multi_page_invoices = (
        items.groupBy("invoice_id")
        .agg(
            ceil(count("*") / page_items).alias("page_count"),
            count("*").alias("weight"),
        )
        .filter(col("page_count") > 1)
    )
    items = joins.join_back(items, multi_page_invoices, ["invoice_id"]).fillna(
        {"page_count": 1}
    )
    single_page_items = items.filter(col("page_count") == 1).withColumn(
        "position", lit(1)
    )
    multi_page_items = with_row_number_in_group(
        items.filter(col("page_count") > 1), ["invoice_id"], LINE_ITEM.fieldNames()
    )
    paginated = single_page_items.unionByName(
        multi_page_items.drop("group_size")
    ).withColumn("page_number", ceil(col("position") / page_items))
    return group_for_collect(paginated, "invoice_id", "page_number", "page_count").agg(
        count("*").alias("page_items"),
        total("revenue").alias("page_revenue"),
        _collect_line_items(),
    )


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """Build one summary per invoice and month, using only that month's lines."""
    return _build_summaries(lines, "invoice", *MONTH_KEY).select(
        *MONTHLY_INVOICES.fieldNames()
    )


def monthly_load_gaps(lines: DataFrame) -> DataFrame:
    """Return the invoices that differ between a month-by-month load and the full mart.

    Undated lines belong to no month, so their invoice is 'missing' or 'incomplete' in the monthly load.
    An invoice with lines in several months is 'split' into several documents.
    """
    monthly_totals = lines.groupBy("invoice", *MONTH_KEY).agg(
        count("*").alias("items"), F.sum("revenue").alias("sum")
    )
    is_loaded = col("year").isNotNull()
    comparison = monthly_totals.groupBy(col("invoice").alias("invoice_id")).agg(
        F.sum("items").alias("full_items"),
        total("sum").alias("full_revenue"),
        count_if(is_loaded).alias("monthly_documents"),
        sum_or_zero(when(is_loaded, col("items"))).alias("monthly_items"),
        total(when(is_loaded, col("sum"))).alias("monthly_revenue"),
    )
    finding = (
        when(col("monthly_documents") == 0, "missing")
        .when(col("monthly_items") < col("full_items"), "incomplete")
        .when(col("monthly_documents") > 1, "split")
    )
    return comparison.select(
        "invoice_id", finding.alias("finding"), *comparison.columns[1:]
    ).dropna(subset="finding")


def with_change_type(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each summary after an upsert as 'inserted', 'updated' or 'unchanged'."""
    previous_counts = before.select(
        "invoice_id", col("total_items").alias("earlier_items")
    )
    change_type = (
        when(col("earlier_items").isNull(), "inserted")
        .when(col("earlier_items") != col("total_items"), "updated")
        .otherwise("unchanged")
    )
    return after.join(previous_counts, "invoice_id", "left").select(
        *SUMMARY_COLUMNS, change_type.alias("change")
    )


def _build_documents(lines: DataFrame) -> DataFrame:
    """Build documents, sorting so a task collects one array at a time. Input partitioned by invoice is not reshuffled."""
    invoices = (
        lines.sortWithinPartitions("invoice")
        .groupBy("invoice")
        .agg(*summary_aggregates(lit(1)), _collect_line_items())
    )
    return _with_calendar(invoices.withColumnRenamed("invoice", "invoice_id")).select(
        *FACT_INVOICES.fieldNames()
    )


def _build_summaries(lines: DataFrame, *keys: str) -> DataFrame:
    """Summarize by `keys`. Header selection forces a sort, so first hash-aggregate to about one row per invoice."""
    preaggregated = lines.groupBy(*keys, "customer_id", "country").agg(
        F.min("invoice_date").alias("invoice_date"),
        count("*").alias("line_count"),
        total("revenue").alias("revenue"),
        bool_or("is_return").alias("is_return"),
    )
    return _with_calendar(
        preaggregated.groupBy(*keys).agg(*summary_aggregates(col("line_count")))
    )


def _nulls_last(*names: str) -> Column:
    """Build a struct sort key that orders by the given columns, nulls last."""
    return struct(
        *[
            field
            for name in names
            for field in (col(name).isNull().alias(f"no_{name}"), col(name))
        ]
    )


def _collect_line_items() -> Column:
    return sort_array(collect_list(struct(*LINE_ITEM.fieldNames()))).alias("line_items")


def _with_calendar(invoices: DataFrame) -> DataFrame:
    timestamp = col("invoice_date")
    return invoices.withColumns(
        {
            **month_columns(timestamp),
            "hour": hour(timestamp),
            "day_name": day_name(timestamp),
        }
    )
