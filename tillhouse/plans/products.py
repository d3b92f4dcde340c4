"""The product mart and catalogue analyses.

A product is a (stock_code, description) pair, so one stock code can cover several products.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    greatest,
    lit,
    ltrim,
    nullif,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    substring_index,
    trim,
    when,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import line_revenue, percent, ratio, total
from tillhouse.functions.text import ascii_upper
from tillhouse.operators.census import ShuffleStats
from tillhouse.operators.components import connected_components
from tillhouse.operators.heavy_hitters import heavy_hitters
from tillhouse.operators.joins import join_back
from tillhouse.operators.placement import group_for_collect, salt_hot_keys
from tillhouse.plans.gold import (
    filter_dated,
    filter_purchases,
    sales,
    with_popularity_rank,
)
from tillhouse.schemas import DIM_PRODUCTS, PRODUCT_KEY
from tillhouse.sources.scratch import materialize

# Product measures that are additive across orders.
_COUNT_COLUMNS = (
    "total_quantity_sold",
    "quantity_returned",
    "total_orders",
    "line_count",
)
_AMOUNT_COLUMNS = ("total_revenue", "price_sum")


def product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate units sold, revenue and average line price for every product with sales."""
    return (
        sales(lines)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("revenue").alias("total_revenue"),
            ratio(F.sum("price"), count("*")).alias("average_price"),
        )
    )


def product_tallies(lines: DataFrame) -> DataFrame:
    """Aggregate counts, sums and countries per product, including products that have only returns.

    Lines are pre-aggregated per order, which distributes a best seller's lines across all tasks.
    """
    return combine_tallies(_aggregate_by_country(lines, PRODUCT_KEY))


def stored_product_tallies(
    lines: DataFrame, shuffle_stats: ShuffleStats | None = None
) -> DataFrame:
    """Compute `product_tallies` with one shuffle of the lines, which must be materialized with no hot invoice keys."""
    projected = lines.select(*PRODUCT_KEY, "price", "country", "quantity", "invoice")
    salted, has_split_keys = salt_hot_keys(
        projected, PRODUCT_KEY, "invoice", "slice", shuffle_stats
    )
    keys = ["slice", *PRODUCT_KEY]
    by_country = _aggregate_by_country(
        salted.withColumn("revenue", line_revenue()), keys
    )
    by_salted_key = _merge_aggregates(
        by_country.sortWithinPartitions(*keys).groupBy(*keys)
    )
    return (
        combine_tallies(by_salted_key)
        if has_split_keys
        else by_salted_key.drop("slice")
    )


def _aggregate_by_country(lines: DataFrame, keys: list[str]) -> DataFrame:
    is_sale = col("quantity") >= 0
    invoice_keys = ["invoice", *keys]

    def when_sale(name: str) -> Column:
        return when(is_sale, col(name))

    orders = (
        lines.sortWithinPartitions(*invoice_keys)
        .groupBy(*invoice_keys)
        .agg(
            F.sum(when_sale("quantity")).alias("total_quantity_sold"),
            F.sum(greatest(-col("quantity"), lit(0))).alias("quantity_returned"),
            bool_or(is_sale).cast("long").alias("total_orders"),
            count_if(is_sale).alias("line_count"),
            total(when_sale("revenue")).alias("total_revenue"),
            total(when_sale("price")).alias("price_sum"),
            collect_set(when_sale("country")).alias("countries"),
        )
    )
    # Attribute a multi-country order only to its first country to avoid double counting.
    is_first_country = coalesce("index", lit(0)) == 0
    by_country = (
        orders.select("*", posexplode_outer("countries").alias("index", "country"))
        .groupBy(*keys, "country")
        .agg(
            *[
                F.sum(when(is_first_country, col(name))).alias(name)
                for name in (*_COUNT_COLUMNS, *_AMOUNT_COLUMNS)
            ]
        )
    )
    return by_country.withColumn("countries_sold", array("country"))


def combine_tallies(partial_aggregates: DataFrame) -> DataFrame:
    """Merge `product_tallies` computed over disjoint sets of invoices into one row per product."""
    return _merge_aggregates(group_for_collect(partial_aggregates, *PRODUCT_KEY))


def _merge_aggregates(grouped: GroupedData) -> DataFrame:
    countries = array_compact(array_distinct(flatten(collect_list("countries_sold"))))
    return grouped.agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        *[total(name).alias(name) for name in _AMOUNT_COLUMNS],
        sort_array(countries).alias("countries_sold"),
    )


def finish_mart(aggregates: DataFrame, returns_per_product: bool = False) -> DataFrame:
    """Derive the mart rows from product aggregates, one for each product with sales.

    Returns are counted per stock code and so repeat across its descriptions, unless
    `returns_per_product` is set.
    """
    # Products without sales sort last, so they do not affect the other ranks.
    products = with_popularity_rank(aggregates)
    if returns_per_product:
        products = products.withColumn("total_returns", col("quantity_returned"))
    else:
        returned_quantity = when(
            col("stock_code").isNotNull(), col("quantity_returned")
        ).otherwise(0)
        returns_by_code = products.groupBy("stock_code").agg(
            F.sum(returned_quantity).alias("total_returns"), count("*").alias("weight")
        )
        products = join_back(products, returns_by_code, ["stock_code"])
    derived_columns = {
        "average_price": ratio("price_sum", "line_count"),
        "return_rate": percent(
            "total_returns", col("total_quantity_sold") + col("total_returns")
        ),
        "country_count": size("countries_sold"),
    }
    return (
        products.filter(col("line_count") > 0)
        .withColumns(derived_columns)
        .select(*DIM_PRODUCTS.fieldNames())
    )


def build_dim_products(
    lines: DataFrame, returns_per_product: bool = False
) -> DataFrame:
    """Build the product mart: one row per product with sales."""
    return finish_mart(product_tallies(lines), returns_per_product)


def category_revenue(products: DataFrame) -> DataFrame:
    """Aggregate sales by category, defined as the first word of the description in upper case."""
    first_word = nullif(substring_index(ltrim("description"), " ", 1), lit(""))
    categories = materialize(
        products.groupBy(ascii_upper(first_word).alias("category")).agg(
            count("*").alias("products"),
            F.sum("total_quantity_sold").alias("total_quantity_sold"),
            total("total_revenue").alias("total_revenue"),
        )
    )
    grand_total = categories.agg(total("total_revenue")).scalar()
    return categories.withColumn("share_pct", percent("total_revenue", grand_total))


def monthly_best_sellers(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Estimate which stock codes account for at least `min_share` of a month's purchased units.

    There are no false negatives. An estimate undercounts by at most `max_error` of the month's units,
    so stock codes within that margin below `min_share` may appear as false positives.
    """
    purchases = filter_dated(filter_purchases(lines)).filter(
        col("stock_code").isNotNull()
    )
    weighted = purchases.select(
        month_index("invoice_date").alias("group"),
        col("stock_code").alias("item"),
        col("quantity").alias("weight"),
    )
    return heavy_hitters(weighted, min_share - max_error, max_error).select(
        floor(col("group") / 12).cast("int").alias("year"),
        (pmod("group", lit(12)) + 1).alias("month"),
        col("item").alias("stock_code"),
        col("estimate").alias("estimated_units"),
        col("group_weight").alias("month_units"),
    )


def identity_groups(lines: DataFrame) -> DataFrame:
    """Group the stock codes that refer to the same item after a rename or code change.

    Codes that share a description, ignoring case and surrounding spaces, are connected, and each group
    is a connected component. Each code has an edge only to the smallest code with that description,
    so a description shared by n codes produces n edges rather than n squared.
    """
    normalized_name = nullif(ascii_upper(trim("description")), lit(""))
    products = materialize(
        lines.filter(col("stock_code").isNotNull())
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum(greatest("quantity", lit(0))).alias("units"))
        .select("stock_code", normalized_name.alias("name"), "units")
    )
    code_name_pairs = products.select("stock_code", "name").dropna()
    min_codes = code_name_pairs.groupBy("name").agg(
        F.min("stock_code").alias("first_code"), count("*").alias("weight")
    )
    edges = join_back(code_name_pairs, min_codes, ["name"]).select(
        "stock_code", "first_code"
    )
    components = connected_components(edges).withColumnRenamed("node", "stock_code")

    codes = materialize(
        products.groupBy("stock_code")
        .agg(F.sum("units").alias("units"))
        .join(components, "stock_code", "left")
        .select(
            "stock_code",
            coalesce("component", "stock_code").alias("group_code"),
            "units",
        )
    )
    groups = codes.groupBy("group_code").agg(
        count("*").alias("group_size"),
        F.sum("units").alias("group_quantity_sold"),
        count("*").alias("weight"),
    )
    return join_back(codes.drop("units"), groups, ["group_code"])
