"""Cluster-based recommendations: the best sellers of the product families a customer buys from.

Linking every product to its most frequently co-purchased product clusters the catalogue into families
(first-neighbour clustering, Sarfraz et al. 2019). A customer's affinity is their share of orders in each
family, and every family ranks all its products by buyer count. Every purchase therefore contributes, and
every product has a score for every customer. The highest scores are at the top of these rankings, which
keeps the cost proportional to the purchase history.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    least,
    lit,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import top_cooccurring_items
from tillhouse.operators.expand import explode_range
from tillhouse.operators.joins import join_back, join_lookup
from tillhouse.operators.placement import repartition_if_balanced
from tillhouse.operators.ranking import (
    top_per_group,
    with_row_number,
    with_row_number_in_group,
)
from tillhouse.plans.gold import filter_purchases
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.tables import union_all

_INTERACTION_KEY = ["customer_id", "stock_code"]


class HitCounts(NamedTuple):
    model: int
    best_sellers: int


class Recommender:
    """Recommender trained on purchases before `cutoff`; later purchases are held out for evaluation.

    Each customer's history is smoothed with `prior_orders` pseudo-orders that follow global popularity.
    """

    def __init__(
        self,
        lines: DataFrame,
        cutoff: date,
        limit: int = 10,
        prior_orders: float = 30.0,
    ):
        self.limit = limit
        self.prior_orders = prior_orders
        before_cutoff = col("invoice_date") < lit(cutoff).cast("timestamp_ntz")
        self._held_out = filter_purchases(lines).filter(~before_cutoff)
        history = filter_purchases(repartition_if_balanced(lines, "invoice")).filter(
            before_cutoff & col("stock_code").isNotNull()
        )
        basket_id = concat_ws(" ", "customer_id", "invoice").alias("basket")
        self._ordered = materialize(
            history.select(*_INTERACTION_KEY, "invoice")
            .distinct()
            .select(*_INTERACTION_KEY, basket_id)
        )
        self._owned = materialize(
            self._ordered.groupBy(*_INTERACTION_KEY).agg(count("*").alias("orders"))
        )
        self._articles, metrics = materialize_with_metrics(
            self._owned.groupBy("stock_code").agg(count("*").alias("buyers")),
            buyers=F.sum("buyers"),
        )
        self._all_buyers = metrics["buyers"] or 1
        self._best_sellers = materialize(self._unowned_best_sellers())

    def recommend(self) -> DataFrame:
        """Return each customer's top-scoring products, excluding those already purchased.

        The score is the product's share of its family times the customer's orders in that family, plus
        its global share times the prior orders.
        """
        products = self._with_families()
        interactions = join_back(
            self._owned, products.drop("place"), ["stock_code"], weight="buyers"
        )
        affinities = interactions.groupBy(
            "customer_id", "family", "family_buyers", "group_size"
        ).agg(
            (F.sum("orders") / col("family_buyers")).alias("taste"),
            least(count("*") + self.limit, "group_size").alias("depth"),
        )
        # As in the global ranking, n purchased products exclude at most n of a family's top products.
        candidate_ranks = explode_range(affinities, col("depth"), "place").select(
            "customer_id", "family", "place", "taste"
        )
        top_products = (
            join_lookup(candidate_ranks, products, ["family", "place"])
            .dropna()
            .select(*_INTERACTION_KEY, "buyers", "taste")
        )
        score = col("buyers") * (
            coalesce(F.max("taste"), lit(0)) + self.prior_orders / self._all_buyers
        )
        candidates = (
            self._unowned(top_products)
            .unionByName(self._best_sellers, allowMissingColumns=True)
            .groupBy(*_INTERACTION_KEY, "buyers")
            .agg(score.alias("score"))
        )
        recommendations = top_per_group(
            candidates, ["customer_id"], [desc("score"), "stock_code"], self.limit
        )
        return recommendations.select("customer_id", "rank", "stock_code", "score")

    def hits(self, recommendations: DataFrame) -> HitCounts:
        """Count the model and best-seller recommendations that the customer purchased in the holdout period."""
        predictions = [recommendations, self._best_sellers]
        labelled = union_all(
            df.select(*_INTERACTION_KEY, lit(name).alias("list"))
            for name, df in zip(HitCounts._fields, predictions)
        )
        purchased = labelled.join(
            self._held_out.select(*_INTERACTION_KEY).distinct(),
            _INTERACTION_KEY,
            "left_semi",
        )
        return HitCounts(
            *purchased.agg(
                *[count_if(col("list") == name) for name in HitCounts._fields]
            ).first()
        )

    def _with_families(self) -> DataFrame:
        """Return each product's buyer count, `family`, rank within that family (`place`) and `family_buyers`."""
        neighbours = top_cooccurring_items(
            self._ordered.select("basket", col("stock_code").alias("item")),
            1,
            min_shared=2,
        )
        families = connected_components(
            materialize(neighbours.select("item", "partner"))
        ).toDF("stock_code", "family")
        products = self._articles.join(families, "stock_code", "left")
        products = products.withColumn("family", coalesce("family", "stock_code"))
        ranked = with_row_number_in_group(
            products, ["family"], [desc("buyers"), "stock_code"]
        )
        totals = ranked.groupBy("family").agg(
            F.sum("buyers").alias("family_buyers"), count("*").alias("weight")
        )
        return materialize(
            join_back(ranked, totals, ["family"]).withColumnRenamed("position", "place")
        )

    def _unowned(self, candidates: DataFrame) -> DataFrame:
        # Spark estimates the history's size from its compressed files and would broadcast far too much data.
        return candidates.join(self._owned.hint("merge"), _INTERACTION_KEY, "left_anti")

    def _unowned_best_sellers(self) -> DataFrame:
        """Return each customer's unpurchased best sellers. With n products purchased, the top n + limit suffice."""
        ranked = with_row_number(
            self._articles, [desc("buyers"), "stock_code"], "place"
        )
        customers = self._owned.groupBy("customer_id").count()
        candidate_ranks = explode_range(
            customers, col("count") + self.limit, "place"
        ).select("customer_id", "place")
        unpurchased = self._unowned(
            join_lookup(candidate_ranks, ranked, ["place"]).dropna()
        )
        return top_per_group(unpurchased, ["customer_id"], ["place"], self.limit).drop(
            "place"
        )
