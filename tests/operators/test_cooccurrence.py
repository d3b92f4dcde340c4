import random
from collections import Counter

import pytest

from tests.rows import make_df, collect_sorted
from tillhouse.operators import cooccurrence


def generate_baskets() -> list[set[str]]:
    """Generate mostly small baskets containing a best seller, plus three that cover much of the catalogue."""
    rng = random.Random(8)
    items = [f"i{i}" for i in range(60)]
    small_baskets = [
        {*rng.sample(items, rng.randint(1, 5)), rng.choice(["i0", "i0", "i1"])}
        for _ in range(150)
    ]
    return [
        *small_baskets,
        {"alone"},
        *(set(rng.sample(items, size)) for size in (60, 40, 25)),
    ]


def brute_force_top_cooccurrences(
    baskets: list[set[str]], limit: int, min_shared: int
) -> list[tuple]:
    rows = []
    for item in set().union(*baskets):
        pair_counts = Counter(
            other for basket in baskets if item in basket for other in basket - {item}
        )
        top_items = sorted(
            (-count, other)
            for other, count in pair_counts.items()
            if count >= min_shared
        )[:limit]
        rows += [
            (item, other, -neg_count, rank)
            for rank, (neg_count, other) in enumerate(top_items, start=1)
        ]
    return sorted(rows)


def collect_top_cooccurrences(
    spark, baskets: list[set[str]], limit: int, min_shared: int
) -> list[tuple]:
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return collect_sorted(
        cooccurrence.top_cooccurring_items(
            make_df(spark, rows, "basket string, item string"), limit, min_shared
        )
    )


def test_counts_are_exact(spark):
    assert collect_top_cooccurrences(
        spark, generate_baskets(), 5, 2
    ) == brute_force_top_cooccurrences(generate_baskets(), 5, 2)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_counts_stay_exact_when_large_baskets_and_hot_items_are_split(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(cooccurrence, "PIECE_ITEMS", 8)
    monkeypatch.setattr(cooccurrence, "TALLY_ENTRIES", 300)
    monkeypatch.setattr(cooccurrence, "ITEM_ENTRIES", 150)
    monkeypatch.setattr(cooccurrence, "STEP_ENTRIES", 50)

    assert collect_top_cooccurrences(
        spark, generate_baskets(), 3, min_shared
    ) == brute_force_top_cooccurrences(generate_baskets(), 3, min_shared)


def test_large_baskets_with_tied_counts_do_not_materialize_pairs(spark, scratch_folder):
    items = sorted(f"{i:04d}" for i in range(3000))
    existing_files = set(scratch_folder.rglob("part-*"))

    actual = collect_top_cooccurrences(spark, [set(items)] * 2, 2, 2)

    assert [row[1] for row in actual] == [
        other for item in items for other in sorted({*items[:3]} - {item})[:2]
    ]
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(scratch_folder.rglob("part-*")) - existing_files
        )
        < 500 * 6000
    )


def test_nine_million_entries_are_split_across_partitions(spark, monkeypatch):
    df_class = type(spark.range(0))
    partition_counts = []
    original_repartition = df_class.repartitionById
    monkeypatch.setattr(
        df_class,
        "repartitionById",
        lambda df, count, id_col: partition_counts.append(count)
        or original_repartition(df, count, id_col),
    )
    monkeypatch.setattr(cooccurrence, "cores", lambda _: 1)

    actual = collect_top_cooccurrences(
        spark, [{f"{i:03d}" for i in range(1000)}] * 9, 1, 2
    )

    assert actual[:2] == [
        ("000", "001", 9, 1),
        ("001", "000", 9, 1),
    ] and partition_counts == [5]
