import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import (
    to_multiset,
    collect_and_verify,
    document,
    documents,
    make_edge_case_documents,
    prose,
)
from tillhouse.llm.sharding import (
    assign_shards,
    hilbert_index,
    build_shard_manifest,
    write_shards,
)

DIMENSIONS = ["source", "lang", "n_chars"]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))

    index = hilbert_index(cells.T, bits)

    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("balance", ["bytes", "rows"])
def test_shards_are_balanced_contiguous_hilbert_ranges(spark, many_partitions, balance):
    rows = [
        document(n, prose(1 + n % 60, n), f"s{n % 7}", "abc"[n % 3]) for n in range(600)
    ]
    rows += [document(n, "a hot copy") for n in range(600, 900)]
    rows += [
        row
        for row in make_edge_case_documents()
        if balance == "rows" or row["doc_id"] != -7
    ]

    actual = collect_and_verify(
        assign_shards(documents(spark, rows), DIMENSIONS, 11, balance)
    )

    assert to_multiset(actual) == to_multiset(rows)
    assert all(
        row["placement"]["size"] == len((row["text"] or "").encode()) + 16
        for row in actual
    )
    placements = sorted(
        (row["placement"] for row in actual),
        key=lambda placement: (placement["shard"], placement["slot"]),
    )
    counts = Counter(placement["shard"] for placement in placements)
    curve_indices = [placement["curve_index"] for placement in placements]
    assert [placement["slot"] for placement in placements] == [
        slot for shard in range(11) for slot in range(counts[shard])
    ]
    assert curve_indices == sorted(curve_indices)
    weights = np.array(
        [placement["size"] if balance == "bytes" else 1 for placement in placements]
    )
    shard_sizes = np.bincount([placement["shard"] for placement in placements], weights)
    assert np.abs(shard_sizes - shard_sizes.mean()).max() < weights.max()


def test_heavily_duplicated_row_is_spread_across_partitions(spark, many_partitions):
    rows = [document(None, "the same row")] * 1200 + [
        document(n, f"row {n:08d}") for n in range(400)
    ]

    sharded_df = assign_shards(documents(spark, rows), DIMENSIONS, 4)

    actual = collect_and_verify(sharded_df.withColumn("task", spark_partition_id()))
    assert to_multiset(actual) == to_multiset(rows)
    assert {
        (row["placement"]["shard"], row["placement"]["slot"]) for row in actual
    } == {*product(range(4), range(400))}
    assert max(Counter(row["task"] for row in actual).values()) <= len(rows) / 6


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(0)
    lengths = [int(2 ** rng.uniform(8, 24)) for _ in range(2000)]
    rows = [
        document(n, "x", f"s{rng.randrange(40):02d}") | {"n_chars": length}
        for n, length in enumerate(lengths)
    ]

    sharded_df = assign_shards(documents(spark, rows), ["source", col("n_chars")], 64)
    write_shards(sharded_df, f"{tmp_path}/shards")

    manifest = build_shard_manifest(sharded_df, ["source", "n_chars"]).collect()
    for column, value in [("source", "s12"), ("n_chars", 500)]:
        assert (
            sum(
                shard.least[column] <= value <= shard.greatest[column]
                for shard in manifest
            )
            <= 20
        )
    file_placements = [
        pq.read_table(path)["placement"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sorted(map(len, file_placements)) == sorted(shard.rows for shard in manifest)
    assert all(
        [placement["slot"] for placement in placements] == list(range(len(placements)))
        for placements in file_placements
    )


def test_fewer_rows_than_shards(spark, no_documents):
    all_null_df = documents(spark, [document(None, None, None, None)])

    assert assign_shards(no_documents, DIMENSIONS, 40).collect() == []
    assert assign_shards(all_null_df, DIMENSIONS, 40).first().placement.slot == 0
