"""Exact item co-occurrence counts, without exploding each basket into all of its pairs.

This is the "stripes" method (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010).
Items are assigned to shards of bounded size. A shard receives each basket containing its items once, as
packed item IDs, computes their final counts in one task, and emits only the requested partners.
Two optimizations limit skew across shards:

* A hot item is too large for one shard. Its counts are partitioned by partner instead, with map-side
  aggregation before the shuffle.
* A partner that must share at least two baskets is still found if the item's largest basket is
  skipped. That basket is only probed for the partners found in the others, so the cost of a single
  very large basket is linear in its size, not quadratic.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.packing import packed, make_unpacker
from tillhouse.operators.joins import join_back, join_lookup
from tillhouse.operators.placement import (
    cores,
    group_for_collect,
    task_count,
    with_group_size,
)
from tillhouse.operators.ranking import top_per_group, with_row_number
from tillhouse.schemas import LONG, record
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# Approximate number of items per basket chunk.
PIECE_ITEMS = 1024
# Approximate number of array entries a shard processes: in total, per item, and per step.
TALLY_ENTRIES = 2_000_000
ITEM_ENTRIES = 2_000_000
STEP_ENTRIES = 100_000


def top_cooccurring_items(
    basket_items: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Return (item, partner, shared, rank) for each item's top `limit` partners, breaking ties by partner.

    `basket_items` is a stored or checkpointed DataFrame of distinct, non-null (basket, item) strings.
    """
    counts, names = _count_pairs(basket_items, min_shared, limit)
    return _decode_item_ids(
        top_per_group(counts, ["item"], [desc("shared"), "partner"], limit), names
    )


def frequent_item_pairs(basket_items: DataFrame, min_shared: int) -> DataFrame:
    """Return (item, partner, shared), in both directions, for all pairs that share at least `min_shared` baskets."""
    return _decode_item_ids(*_count_pairs(basket_items, min_shared, math.inf))


def _decode_item_ids(pairs: DataFrame, names: DataFrame) -> DataFrame:
    for column in ("item", "partner"):
        joined = join_lookup(materialize(pairs), names.toDF(column, "name"), [column])
        pairs = joined.withColumn(column, col("name")).drop("name")
    return pairs


def _count_pairs(
    basket_items: DataFrame, min_shared: int, limit: float
) -> tuple[DataFrame, DataFrame]:
    """Return the pair counts by item ID and the ID-to-name lookup table.

    IDs preserve name order, which is used to break ties. Hot items get odd IDs.
    """
    multi_item_rows = materialize(
        with_group_size(basket_items, ["basket"], "size").filter(col("size") > 1)
    )
    # A large skipped basket is shared by many items in a shard, so count only one chunk toward each item's cost.
    skipped_entries = (
        greatest(F.max("size") - PIECE_ITEMS, lit(0)) if min_shared > 1 else lit(0)
    )
    item_stats = multi_item_rows.groupBy("item").agg(
        (F.sum("size") - skipped_entries).alias("entries"), count("*").alias("weight")
    )
    is_hot_item = col("entries") > ITEM_ENTRIES
    items, metrics = materialize_with_metrics(
        item_stats.filter(col("weight") >= min_shared),
        entries=F.sum(when(~is_hot_item, col("entries"))),
        best_sellers=count_if(is_hot_item),
    )
    item_id = (2 * col("position") + is_hot_item.cast("long")).alias("number")
    items = with_row_number(items, ["item"], "position").select(
        item_id, "item", "weight"
    )
    num_shards = cores(multi_item_rows) * math.ceil(
        (metrics["entries"] or 1) / TALLY_ENTRIES / cores(multi_item_rows)
    )
    chunks = _build_basket_chunks(
        join_back(multi_item_rows, items, ["item"]).dropna(subset="number")
    )
    counts = (
        _pack_baskets_by_shard(chunks, num_shards)
        .repartitionById(min(num_shards, task_count(multi_item_rows)), "tally")
        .groupBy("tally")
        .applyInArrow(
            _make_pair_counter(num_shards, limit, min_shared, STEP_ENTRIES),
            record(item=LONG, partner=LONG, shared=LONG),
        )
    )
    if metrics["best_sellers"]:
        counts = counts.unionByName(_count_hot_item_pairs(chunks, min_shared))
    return counts, items.drop("weight")


def _build_basket_chunks(basket_items: DataFrame) -> DataFrame:
    """Split each basket into chunks of sorted item IDs (`partners`); `is_whole` flags single-chunk baskets."""
    chunk_id = pmod(xxhash64("number"), ceil(col("size") / PIECE_ITEMS)).alias("piece")
    chunked = basket_items.select(
        "basket", "number", chunk_id, (col("size") <= PIECE_ITEMS).alias("is_whole")
    )
    partners = sort_array(collect_list("number")).alias("partners")
    return materialize(
        group_for_collect(chunked, "basket", "piece", "is_whole")
        .agg(partners)
        .drop("piece")
    )


def _replicate_baskets(
    chunks: DataFrame, targets: Column, name: str, payload: Column
) -> DataFrame:
    """Emit each chunk's `payload` once per distinct value of `targets` across all chunks of its basket.

    The `basket` column is populated only for multi-chunk baskets.
    """
    single_chunk = chunks.filter("is_whole")
    multi_chunk = chunks.filter(~col("is_whole"))
    basket_targets = multi_chunk.select(
        "basket", explode(targets).alias(name)
    ).distinct()
    with_targets = single_chunk.select(
        payload.alias("partners"), array_distinct(targets).alias(name)
    )
    return with_targets.withColumn(name, explode(name)).unionByName(
        basket_targets.join(
            multi_chunk.select("basket", payload.alias("partners")).hint("merge"),
            "basket",
        ),
        allowMissingColumns=True,
    )


def _pack_baskets_by_shard(chunks: DataFrame, num_shards: int) -> DataFrame:
    """Return the packed baskets for each shard (`tally`). Items are assigned to shards round-robin."""
    non_hot_items = F.filter("partners", lambda item_id: item_id % 2 == 0)
    shard_ids = transform(
        non_hot_items, lambda item_id: (shiftright(item_id, 1) % num_shards).cast("int")
    )
    return _replicate_baskets(chunks, shard_ids, "tally", packed("partners"))


def _count_hot_item_pairs(chunks: DataFrame, min_shared: int) -> DataFrame:
    return (
        _replicate_baskets(
            chunks,
            F.filter("partners", lambda item_id: item_id % 2 == 1),
            "item",
            col("partners"),
        )
        .select("item", explode("partners").alias("partner"))
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
        .filter((col("item") != col("partner")) & (col("shared") >= min_shared))
    )


def _make_pair_counter(
    num_shards: int, limit: float, min_shared: int, step_entries: int
) -> Callable[[pa.Table], pa.Table]:
    unpack = make_unpacker()

    def index_within_run(sorted_values: np.ndarray) -> np.ndarray:
        return np.arange(len(sorted_values)) - np.searchsorted(
            sorted_values, sorted_values
        )

    def count_shard_pairs(chunks: pa.Table) -> pa.Table:
        """Count one shard's pairs. `chunks` holds one copy of each chunk of every basket with an item in this shard."""
        item_ids, chunk_sizes = unpack(chunks["partners"])
        unique_ids, item_indices = np.unique(item_ids, return_inverse=True)
        basket_codes = (
            chunks["basket"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        baskets, chunk_to_basket = np.unique(
            np.where(basket_codes < 0, -1 - np.arange(len(basket_codes)), basket_codes),
            return_inverse=True,
        )

        basket_item_keys = np.sort(
            np.repeat(chunk_to_basket, chunk_sizes) * len(unique_ids) + item_indices
        )
        offsets = np.searchsorted(
            basket_item_keys, np.arange(len(baskets) + 1) * len(unique_ids)
        )
        basket_items = pa.LargeListArray.from_arrays(
            offsets, basket_item_keys % len(unique_ids)
        )

        is_in_shard = unique_ids % (2 * num_shards) == 2 * chunks["tally"][0].as_py()
        basket_idx, item_idx = np.divmod(
            basket_item_keys[is_in_shard[basket_items.values.to_numpy()]],
            len(unique_ids),
        )
        basket_sizes = basket_items.value_lengths().to_numpy()[basket_idx]
        largest_first = np.lexsort((-basket_sizes, item_idx))
        item_idx, basket_idx, basket_sizes = (
            item_idx[largest_first],
            basket_idx[largest_first],
            basket_sizes[largest_first],
        )
        is_scanned = (index_within_run(item_idx) > 0) | (min_shared < 2)
        skipped_basket = np.full(len(unique_ids), -1)
        skipped_basket[item_idx[~is_scanned]] = basket_idx[~is_scanned]
        item_idx, basket_idx, basket_sizes = (
            item_idx[is_scanned],
            basket_idx[is_scanned],
            basket_sizes[is_scanned],
        )

        def count_step(items: np.ndarray, stripes: pa.Array) -> np.ndarray:
            """Return stacked item, partner and count arrays; `stripes` has one scanned basket per entry of `items`."""
            pair_items = np.repeat(items, stripes.value_lengths())
            pair_partners = stripes.flatten().to_numpy()
            pair_keys, counts = np.unique(
                (pair_items * len(unique_ids) + pair_partners)[
                    pair_items != pair_partners
                ],
                return_counts=True,
            )
            item, partner = np.divmod(pair_keys, len(unique_ids))
            probe_keys = skipped_basket[item] * len(unique_ids) + partner
            counts += (
                basket_item_keys.take(
                    np.searchsorted(basket_item_keys, probe_keys), mode="clip"
                )
                == probe_keys
            )
            pairs = np.stack([item, partner, counts])[:, counts >= min_shared]
            pairs = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
            return pairs[:, index_within_run(pairs[0]) < limit]

        # Each step counts all baskets of a few items, which keeps its arrays small.
        step_ids = (np.cumsum(basket_sizes) // step_entries)[
            np.searchsorted(item_idx, item_idx)
        ]
        steps = np.split(
            np.arange(len(item_idx)), np.flatnonzero(np.diff(step_ids)) + 1
        )
        item, partner, shared = np.hstack(
            [
                count_step(item_idx[indices], basket_items.take(basket_idx[indices]))
                for indices in steps
            ]
        )
        return pa.table(
            {"item": unique_ids[item], "partner": unique_ids[partner], "shared": shared}
        )

    return count_shard_pairs
