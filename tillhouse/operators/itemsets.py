"""Exact frequent itemset mining by extending prefixes one item at a time.

Every level stays a DataFrame with one row per occurrence of a frequent itemset: its `items`, and a
`tail` of the later items in that basket that form a frequent extension. Only itemsets that occur are
counted, and only if two of their subsets are frequent, so a large basket's cost depends on its overlap with
many others. Spark's FP-growth would instead collect all baskets of an item into one tree in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.cooccurrence import frequent_item_pairs
from tillhouse.operators.joins import join_lookup, skew_safe_semi_join
from tillhouse.operators.placement import group_for_collect
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.tables import union_all


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return every itemset found in at least `min_count` baskets, as sorted `items` and a support `count`.

    `basket_items` is a stored or checkpointed DataFrame of distinct, non-null (basket, item) strings.
    Only items in frequent pairs are collected into baskets, so the number of such items bounds basket size.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    filtered_items = materialize(
        skew_safe_semi_join(basket_items, frequent_items, ["item"])
    )
    pairs, metrics = materialize_with_metrics(
        frequent_item_pairs(filtered_items, min_count), sets=count("*")
    )
    levels = [
        frequent_items.select(array("item"), "count").toDF("items", "count"),
        pairs.filter("item < partner")
        .select(array("item", "partner"), "shared")
        .toDF("items", "count"),
    ]
    baskets = group_for_collect(
        skew_safe_semi_join(filtered_items, pairs, ["item"]), "basket"
    ).agg(
        array().cast("array<string>").alias("items"),
        sort_array(collect_list("item")).alias("tail"),
        lit(1).alias("count"),
    )
    occurrences = _extend_prefixes(baskets)
    while metrics["sets"] > 1:
        occurrences = _extend_prefixes(
            materialize(_prune_infrequent_suffixes(occurrences, levels[-1]))
        )
        candidates = occurrences.withColumn("item", explode("tail")).groupBy(
            array_append("items", col("item"))
        )
        support_counts = candidates.agg(F.sum("count")).toDF("items", "count")
        level, metrics = materialize_with_metrics(
            support_counts.filter(col("count") >= min_count), sets=count("*")
        )
        levels.append(level)
    return union_all(levels)


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Extend each prefix by each item of its tail, keeping the subsequent items as the new tail."""
    return occurrences.select("*", posexplode("tail").alias("place", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("tail", col("place") + 2, size("tail")).alias("tail"),
        "count",
    )


def _prune_infrequent_suffixes(
    occurrences: DataFrame, frequent_sets: DataFrame
) -> DataFrame:
    """Keep only tail items that complete an itemset in `frequent_sets`, then merge identical occurrences."""
    prefix = F.slice("items", 1, size("items") - 1).alias("items")
    extensions = frequent_sets.groupBy(prefix).agg(
        collect_list(element_at("items", -1)).alias("endings")
    )
    pruned = join_lookup(occurrences, extensions, ["items"]).withColumn(
        "tail", array_intersect("tail", "endings")
    )
    return (
        pruned.filter(size("tail") > 1)
        .groupBy("items", "tail")
        .agg(F.sum("count").alias("count"))
    )
