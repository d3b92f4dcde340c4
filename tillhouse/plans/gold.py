"""Gold layer: cleaned lines enriched with line, invoice, customer and product features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    explode,
    greatest,
    hour,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.dates import day_name, month_index, month_name
from tillhouse.functions.money import line_revenue, percent, total
from tillhouse.operators import joins
from tillhouse.operators.placement import repartition_by_group_size, with_group_size
from tillhouse.operators.ranking import with_row_number
from tillhouse.plans.silver import is_return
from tillhouse.schemas import GOLD, MONTH_KEY, MONTHLY_GOLD, PRODUCT_KEY
from tillhouse.sources.layers import rebalance_by_month
from tillhouse.sources.scratch import materialize


def sales(lines: DataFrame) -> DataFrame:
    """Filter out returns; quantity 0 counts as a sale."""
    return lines.filter(col("quantity") >= 0)


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep the lines with a positive quantity."""
    return lines.filter(col("quantity") > 0)


def filter_dated(lines: DataFrame) -> DataFrame:
    return lines.filter(col("invoice_date").isNotNull())


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add `revenue` and `is_return`, the only features that the marts are built from."""
    return lines.withColumns({"revenue": line_revenue(), "is_return": is_return()})


def with_line_features(silver: DataFrame) -> DataFrame:
    """Add the row-level features, which need no join or aggregation."""
    return silver.withColumns(
        {
            "revenue": line_revenue(),
            "hour": hour("invoice_date"),
            "day_of_week": dayofweek("invoice_date"),
            "day_name": day_name("invoice_date"),
            "month_name": month_name(col("month")),
            "absolute_quantity": F.abs("quantity"),
            "transaction_type": when(col("is_return"), "Return").otherwise("Sale"),
        }
    )


def customer_spend(lines: DataFrame) -> DataFrame:
    """Aggregate each customer's net revenue, including returns, and line count (`weight`)."""
    return lines.groupBy("customer_id").agg(
        F.sum("revenue").alias("customer_total_spend"), count("*").alias("weight")
    )


def with_popularity_rank(products: DataFrame) -> DataFrame:
    """Rank products by `total_quantity_sold` descending, breaking ties by stock code and description."""
    return with_row_number(
        products, [desc("total_quantity_sold"), *PRODUCT_KEY], "popularity_rank"
    )


def product_popularity(lines: DataFrame) -> DataFrame:
    """Return units sold and popularity rank for every product with at least one purchase."""
    units = (
        filter_purchases(lines)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("quantity").alias("total_quantity_sold"))
    )
    return with_popularity_rank(units)


def build_gold(silver: DataFrame) -> DataFrame:
    """Build one Gold row per Silver row, partitioned by month. `silver` is read many times, so materialize it first.

    Unless an invoice is a hot key, one shuffle both computes basket sizes and partitions the output files.
    Only invoices that span several months need a join to get their basket size.
    """
    month = month_index("invoice_date")
    line_count = count("*")
    spans_months = (F.min(month) < F.max(month)) | count(month).between(
        1, line_count - 1
    )
    baskets = silver.groupBy("invoice").agg(
        line_count.alias("basket_size"),
        line_count.alias("weight"),
        spans_months.alias("spans"),
    )
    enriched = _with_spend_and_rank(silver, silver)
    with_basket_size = joins.join_back(
        enriched, baskets.filter("spans").drop("spans"), ["invoice"]
    )
    repartitioned = repartition_by_group_size(
        with_basket_size, month, "invoice", "slice", source=silver
    )
    if repartitioned is None:
        gold = rebalance_by_month(
            joins.join_back(enriched, baskets.drop("spans"), ["invoice"])
        )
    else:
        window_line_count = line_count.over(Window.partitionBy("invoice", "slice"))
        gold = repartitioned.withColumn(
            "basket_size", coalesce("basket_size", window_line_count)
        )
    return with_line_features(gold).select(*GOLD.fieldNames())


def _with_spend_and_rank(rows: DataFrame, silver: DataFrame) -> DataFrame:
    lines = with_line_features(silver)
    # Products without purchases sort last, so they do not affect the other ranks.
    products = lines.groupBy(*PRODUCT_KEY).agg(
        F.sum(when(col("quantity") > 0, col("quantity"))).alias("total_quantity_sold"),
        count("*").alias("weight"),
    )
    rank = when(col("total_quantity_sold").isNotNull(), col("popularity_rank"))
    ranks = with_popularity_rank(products).select(
        *PRODUCT_KEY, rank.alias("popularity_rank"), "weight"
    )

    # The joins carry only Silver's columns; the line features are added after the last shuffle.
    with_spend = joins.join_back(
        rows, customer_spend(lines), ["customer_id"], stored=True
    )
    return joins.join_back(with_spend, ranks, PRODUCT_KEY, stored=True)


def build_monthly_gold(silver: DataFrame, known_even: bool = False) -> DataFrame:
    """Build the Gold features with no cross-month dependency, so each month can be built or rebuilt independently.

    Set `known_even` to skip the skew detection pass when every invoice fits in one task.
    """
    gold = with_group_size(
        filter_dated(silver), ["invoice", *MONTH_KEY], "basket_size", known_even
    )
    return with_line_features(gold).select(*MONTHLY_GOLD.fieldNames())


def build_legacy_gold(silver: DataFrame) -> DataFrame:
    """Reproduce the legacy Gold table, including the join fan-out from `with_rank_by_code`."""
    return with_rank_by_code(
        materialize(build_gold(silver).drop("popularity_rank"))
    ).select(*GOLD.fieldNames())


def with_legacy_names(layer: DataFrame) -> DataFrame:
    """Rename columns to the CSV header style that legacy SQL expects, such as `StockCode`."""
    column_mapping = {name: name.title().replace("_", "") for name in layer.columns}
    return layer.withColumnsRenamed(column_mapping | {"customer_id": "Customer ID"})


def with_rank_by_code(lines: DataFrame) -> DataFrame:
    """Join popularity ranks on stock code alone, as legacy Gold tables did.

    A line is duplicated for every ranked description of its code, which inflates all sums over the
    result. Use this only to reproduce or audit such tables.
    """
    ranks = product_popularity(lines).select("stock_code", "popularity_rank").dropna()

    # Salt each stock code's lines according to its join output size, and replicate its ranks for every salt value.
    output_row_count = col("weight") * col("ranks")
    salt_counts = materialize(
        lines.groupBy("stock_code")
        .agg(count("*").alias("weight"))
        .join(
            ranks.groupBy("stock_code").agg(count("*").alias("ranks")),
            "stock_code",
            "left",
        )
        .fillna({"ranks": 1})
        .select(
            "stock_code",
            "weight",
            least(ceil(output_row_count / joins.HOT_KEY_ROWS), "weight").alias(
                "slices"
            ),
        )
    )
    salted_lines = joins.join_back(lines, salt_counts, ["stock_code"]).withColumn(
        "slice", pmod(xxhash64(*lines.columns), col("slices"))
    )
    replicated_ranks = ranks.join(salt_counts, "stock_code").select(
        "stock_code",
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        "popularity_rank",
    )
    joined = salted_lines.join(replicated_ranks, ["stock_code", "slice"], "left")
    return joined.select(*lines.columns, "popularity_rank")


def legacy_inflation(lines: DataFrame) -> DataFrame:
    """Compare actual monthly line counts and revenue with the inflated values from `with_rank_by_code`.

    The duplicate lines are never built: each stock code's monthly totals are multiplied by its fan-out factor.
    """
    monthly_totals = materialize(
        lines.groupBy(*PRODUCT_KEY, *MONTH_KEY).agg(
            count("*").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.max("quantity").alias("most"),
        )
    )
    ranked_description = when(
        col("stock_code").isNotNull() & (col("most") > 0), col("description")
    )
    fanout_by_code = monthly_totals.groupBy("stock_code").agg(
        greatest(count_distinct(ranked_description), lit(1)).alias("copies"),
        count("*").alias("weight"),
    )
    return (
        joins.join_back(monthly_totals, fanout_by_code, ["stock_code"])
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(col("lines") * col("copies")).alias("legacy_line_count"),
            total("revenue").alias("total_revenue"),
            total(col("revenue") * col("copies")).alias("legacy_revenue"),
        )
        .withColumn(
            "inflation_pct",
            percent(col("legacy_revenue") - col("total_revenue"), "total_revenue"),
        )
    )
