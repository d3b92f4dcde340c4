"""Weighted heavy hitters from mergeable Misra-Gries summaries.

See Agarwal et al., "Mergeable Summaries" (PODS 2012).
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, row_number

# Every step sorts all counters, so amortize that cost over several Arrow batches.
BATCHES_PER_STEP = 20


def heavy_hitters(df: DataFrame, min_share: float, error: float) -> DataFrame:
    """Return the items that account for approximately `min_share` or more of their group's weight.

    `df` has a numeric `group`, an `item` and a positive integer `weight`, all non-null. The
    result has group, item, estimate and the exact group_weight. Estimates never overcount, and
    undercount by at most `error * group_weight`; the threshold is applied to the estimate.

    Each task reduces its partition to `1 / error` counters per group, so shuffle size does not grow
    with the number of rows or distinct items.
    """
    capacity = int(np.ceil(1 / error))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def sum_weights(tables: list[pa.Table], keys: list[str]) -> pa.Table:
            sums = (
                pa.concat_tables(tables)
                .group_by(keys, use_threads=False)
                .aggregate([("weight", "sum")])
            )
            return sums.rename_columns({"weight_sum": "weight"}).select(
                [*keys, "weight"]
            )

        def prune_counters(counters: pa.Table) -> pa.Table:
            """Decrement each group's counters by the largest one outside the top `capacity`; keep those still positive."""
            counters = counters.sort_by(
                [("group", "ascending"), ("weight", "descending")]
            )
            weights = counters["weight"].to_numpy()
            _, starts, sizes = np.unique(
                counters["group"].to_numpy(), return_index=True, return_counts=True
            )
            decrements = np.where(
                sizes > capacity, weights.take(starts + capacity, mode="clip"), 0
            )
            weights = weights - np.repeat(decrements, sizes)
            return counters.set_column(2, "weight", pa.array(weights)).filter(
                weights > 0
            )

        counters, totals = [], []
        while step_batches := list(islice(batches, BATCHES_PER_STEP)):
            table = pa.concat_tables(
                pa.table(batch.columns, names=batch.schema.names)
                for batch in step_batches
            )
            counters = [
                prune_counters(sum_weights([*counters, table], ["group", "item"]))
            ]
            totals = [sum_weights([*totals, table.drop_columns("item")], ["group"])]
        for item_counters, group_totals in zip(counters, totals):
            # Emit each group's exact weight alongside its counters, as a sentinel row with a null item.
            yield from item_counters.to_batches()
            yield from group_totals.add_column(
                1, "item", pa.nulls(len(group_totals), item_counters["item"].type)
            ).to_batches()

    df = df.select("group", "item", col("weight").cast("long"))
    merged = (
        df.mapInArrow(summarize_partition, df.schema.toNullable())
        .groupBy("group", "item")
        .agg(F.sum("weight").alias("estimate"))
    )
    # At most 1 / min_share items can qualify, and the null sentinel always ranks first.
    weight_window = Window.partitionBy("group").orderBy(desc("estimate"), "item")
    ranked = merged.withColumn("place", row_number().over(weight_window))
    return (
        ranked.filter(col("place") <= int(1 / min_share) + 2)
        .withColumn("group_weight", first("estimate").over(weight_window))
        .filter(
            col("item").isNotNull()
            & (col("estimate") >= min_share * col("group_weight"))
        )
        .drop("place")
    )
