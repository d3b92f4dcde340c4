"""Market basket analysis. A basket is the set of stock codes purchased on one invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, size

from tillhouse.operators.cooccurrence import top_cooccurring_items
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.placement import repartition_if_balanced
from tillhouse.plans.gold import filter_purchases
from tillhouse.sources.scratch import materialize


def distinct_basket_items(lines: DataFrame) -> DataFrame:
    """Return checkpointed, distinct (basket, item) rows. `lines` may contain duplicates."""
    purchases = filter_purchases(repartition_if_balanced(lines, "invoice")).filter(
        col("stock_code").isNotNull()
    )
    return materialize(
        purchases.select(
            col("invoice").alias("basket"), col("stock_code").alias("item")
        ).distinct()
    )


def product_pairs(lines: DataFrame, limit: int = 5, min_shared: int = 2) -> DataFrame:
    """Return the most frequently co-purchased products for each product, with confidence and lift."""
    basket_items = distinct_basket_items(lines)
    pairs = top_cooccurring_items(basket_items, limit, min_shared).join(
        _baskets_per_item(basket_items), "item"
    )
    pairs = materialize(
        pairs.withColumn("confidence", col("shared") / col("baskets")).drop("baskets")
    )
    # The join key is skewed because best sellers are paired with many products.
    partner_counts = _baskets_per_item(basket_items).withColumnRenamed(
        "item", "partner"
    )
    return join_lookup(pairs, partner_counts, ["partner"]).select(
        col("item").alias("stock_code"),
        "rank",
        col("partner").alias("partner_code"),
        col("shared").alias("shared_baskets"),
        "confidence",
        (col("confidence") * _basket_count(basket_items) / col("baskets")).alias(
            "lift"
        ),
    )


def frequent_bundles(
    lines: DataFrame, min_support: float = 0.005, min_baskets: int = 20
) -> DataFrame:
    """Return itemsets of two or more products that meet both the `min_support` fraction and `min_baskets` count."""
    basket_items = distinct_basket_items(lines)
    basket_count = _basket_count(basket_items)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    return (
        frequent_itemsets(basket_items, min_count)
        .filter(size("items") > 1)
        .select(
            col("items").alias("stock_codes"),
            size("items").alias("bundle_size"),
            col("count").alias("baskets"),
            (col("count") / basket_count).alias("support"),
        )
    )


def _basket_count(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def _baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(count("*").alias("baskets"))
