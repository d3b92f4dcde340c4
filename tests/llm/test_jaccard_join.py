from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    collect_and_verify,
    document,
    documents,
    make_documents,
    make_edge_case_documents,
    prose,
    reworded,
    tokenize,
)
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import drop_near_duplicates, compute_similarity_groups
from tillhouse.llm.set_relations import SetBlock, SkippingIndex, find_similar_sets


def make_set_block(sets: list[set[int]]) -> SetBlock:
    return SetBlock(
        np.array([token for tokens in sets for token in sorted(tokens)]),
        np.array([len(tokens) for tokens in sets]),
    )


def brute_force_groups(rows: list[dict], width: int, percent: int) -> list[tuple]:
    tokenized = [tokenize(row["text"]) for row in rows]
    shingle_sets = [
        {
            tuple(tokens[pos : pos + width])
            for pos in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                groups[a] | groups[b],
            )
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[member]["doc_id"] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row["doc_id"], len(shingles), component_id, count)
        for row, shingles, component_id, count in zip(
            rows, shingle_sets, component_ids, link_counts
        )
    ]


def make_near_duplicates() -> list[dict]:
    """Build clusters above and below the thresholds, a transitive chain, a pair at exactly 0.9, and boilerplate texts."""
    chain = [f"w{i}" for i in range(400)]
    footer = prose(40, 5)
    return make_documents(
        [
            *(
                reworded(prose(size, size), seed % 7, seed)
                for size in (30, 100, 101, 300)
                for seed in range(30)
            ),
            *(" ".join(chain[start : start + 100]) for start in range(0, 200, 4)),
            "a b c d e f g h i j k l",
            "a b c d e f g h i j k",
            "A  b\tc d e f g h i j k",
            "a b",
            "a b a b",
            "b a b a",
            *(f"{prose(seed % 6 + 1, seed)} {footer}" for seed in range(40)),
        ]
    )


@pytest.mark.parametrize(("width", "percent", "block_sets"), [(3, 90, 512), (5, 80, 4)])
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, block_sets
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    rows = make_near_duplicates() + make_edge_case_documents()

    actual = (
        compute_similarity_groups(documents(spark, rows), width, percent / 100)
        .drop("digest")
        .collect()
    )

    assert sorted(map(tuple, actual), key=repr) == sorted(
        brute_force_groups(rows, width, percent), key=repr
    )


def test_deduplication_via_central_sets_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    rows = make_near_duplicates()

    deduplicated = (
        drop_near_duplicates(documents(spark, rows)).select("doc_id").collect()
    )

    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {component_id for _, _, component_id, _ in brute_force_groups(rows, 5, 80)}
    )


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record how many sets each join sends to its tiles, using a block size of 64."""
    counts, original_tiles = [], jaccard_join._tiles
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 64)
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    return counts


def make_edited_copies(count: int, edits: int) -> list[str]:
    """Return copies of a 150-word text, each with evenly spaced words replaced by a token unique to that copy."""
    words = prose(150, 1).split()
    return [
        " ".join(
            f"edit{n}" if (pos - n) % (150 // edits) == 0 else word
            for pos, word in enumerate(words)
        )
        for n in range(count)
    ]


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(
    spark, shipped
):
    texts = make_edited_copies(20_000, edits=1)

    groups_df = compute_similarity_groups(documents(spark, make_documents(texts)))

    assert groups_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 19_999, 20_000)
    ]
    assert shipped[0] < 2 * len(texts)


def test_copies_similar_mainly_to_original_skip_pairwise_comparison(spark, shipped):
    texts = [*make_edited_copies(3000, edits=3), prose(150, 1)]

    assert [
        row.doc_id
        for row in drop_near_duplicates(
            documents(spark, make_documents(texts))
        ).collect()
    ] == [0]
    assert shipped[0] < 5 * len(texts)


def test_templated_pages_skip_pairwise_comparison(spark, shipped):
    texts = [f"{prose(150, 1)} {prose(25, seed)}" for seed in range(2, 3002)]

    groups_df = compute_similarity_groups(
        documents(spark, make_documents([*texts, f"{texts[7]} again"]))
    )

    assert sorted(
        groups_df.filter("n_links > 0").select("doc_id", "component_id").collect()
    ) == [(7, 7), (3000, 7)]
    assert shipped[0] < 5 * len(texts)


def test_keeps_one_row_per_group(spark):
    first, second, third = (prose(200, seed) for seed in range(3))
    expected = [
        document(1, first),
        document(5, second),
        document(None, third),
        document(7, ""),
        document(8, None),
    ]
    duplicates = [
        document(2, first + " more"),
        document(None, first),
        document(5, second),
        document(None, third),
    ]

    assert to_multiset(
        collect_and_verify(
            drop_near_duplicates(documents(spark, duplicates + expected))
        )
    ) == to_multiset(expected)


def test_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 19), max_size=8), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_find_similar_sets_matches_brute_force(deltas, threshold_tenths):
    sets = [set(range(14)) ^ delta for delta in deltas]

    actual = dict(
        find_similar_sets(
            make_set_block(sets),
            np.arange(0, len(sets), 2),
            Fraction(threshold_tenths, 10),
        )
    )

    assert sorted(actual) == list(range(0, len(sets), 2))
    for probe, matches in actual.items():
        is_similar = [
            10 * len(sets[probe] & other) >= threshold_tenths * len(sets[probe] | other)
            for other in sets
        ]
        assert matches.tolist() == np.flatnonzero(is_similar).tolist()


def test_similar_sets_share_one_index_probe(monkeypatch):
    probes = []
    original_candidates = SkippingIndex.candidates
    monkeypatch.setattr(
        SkippingIndex,
        "candidates",
        lambda index, set_id: probes.append(set_id)
        or original_candidates(index, set_id),
    )
    sets = [set(range(100)) - {i} for i in range(50)]

    assert (
        len(
            list(
                find_similar_sets(make_set_block(sets), np.arange(50), Fraction(9, 10))
            )
        )
        == 50
    )
    assert len(probes) == 1


def test_positional_filter_skips_index_entries():
    sets = [set(range(10, 20)), {9, *range(10, 19)}, {8, 9, *range(10, 18)}]

    assert SkippingIndex(make_set_block(sets), Fraction(4, 5)).candidates(
        0
    ).tolist() == [0, 1]
