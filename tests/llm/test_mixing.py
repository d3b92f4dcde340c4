from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    to_multiset,
    collect_and_verify,
    document,
    documents,
    make_edge_case_documents,
    prose,
    tokenize,
)
from tillhouse.llm import frames
from tillhouse.llm.mixing import fill_budget, mix_sources, plan_mix


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.floats(0, 1),
    st.integers(0, 5),
)
def test_fill_budget_minimizes_distance_to_budget(counts_by_size, budget_share, seed):
    sizes = np.array(sorted(counts_by_size), np.int64)
    counts = np.array([counts_by_size[size] for size in sizes], np.int64)
    budget = int(budget_share * (sizes @ counts))

    selected_counts = fill_budget(sizes, counts, budget, seed)

    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(sizes @ selected_counts - budget) == min(
        abs(sizes @ np.array(candidate, np.int64) - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(3, 20_000, 7)
    counts = 10**12 // sizes**2
    budget = int(sizes @ counts) // 3

    selected_counts = fill_budget(sizes, counts, budget, seed=0)

    assert sizes @ selected_counts == budget
    np.testing.assert_allclose(selected_counts / counts, 1 / 3, atol=0.01)


def test_redistributes_excess_from_capped_sources(spark):
    """B's 5/13 share of 1000 words is capped first; c and null exceed their caps only after its excess is redistributed."""
    sizes = {"B": 10, "a": 500, "b": 300, "c": 150, None: 40}
    rows = [
        document(n, prose(10, n), source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]

    actual = collect_and_verify(plan_mix(documents(spark, rows), [5, 1, 1]))

    targets = {row["source"]: row["mix"]["target"] for row in actual}
    assert targets == {"B": 30, "a": 200, "b": 200, "c": 450, None: 120}
    assert all(
        sum(10 * row["mix"]["copies"] for row in actual if row["source"] == s)
        == targets[s]
        for s in sizes
    )


def test_plan_is_deterministic_per_seed_and_meets_budgets_with_edge_cases_and_duplicates(
    spark, many_partitions
):
    rows = [document(n, prose(1 + n % 97, n), f"s{n % 3}") for n in range(600)]
    rows += [
        document(n, "five words in every copy", "s0") for n in range(600, 900)
    ] + make_edge_case_documents()
    docs = documents(spark, rows)
    weights = {"s0": 1, "s1": 4, "s2": 2, None: 1}

    runs = [(docs, 1), (docs.repartition(3), 1), (docs, 2)]
    baseline, repartitioned, reseeded = (
        collect_and_verify(plan_mix(df, weights, 0.15, seed=seed)) for df, seed in runs
    )

    def count_selections(planned_rows: list[dict]) -> Counter:
        return Counter((row["doc_id"], row["mix"]["copies"]) for row in planned_rows)

    assert to_multiset(baseline) == to_multiset(rows) and count_selections(
        baseline
    ) == count_selections(repartitioned) != count_selections(reseeded)
    assert all(row["mix"]["size"] == len(tokenize(row["text"])) for row in baseline)
    for source in [*weights, "web"]:
        mixes = [row["mix"] for row in baseline if row["source"] == source]
        copies = {mix["copies"] for mix in mixes}
        assert sum(mix["size"] * mix["copies"] for mix in mixes) == round(
            mixes[0]["target"]
        )
        assert max(copies) <= min(min(copies) + 1, 3) and (
            source != "web" or copies == {0}
        )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_cutoff_within_duplicate_rows_is_exact_and_shuffles_only_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = [document(None, "one and the same")] * 900 + [
        document(n, f"text {n}", None) for n in range(200)
    ]

    planned_df = plan_mix(documents(spark, rows), {"web": 9, None: 1}, budget_share=0.5)

    selection_counts = Counter(
        (row["source"], row["mix"]["copies"]) for row in collect_and_verify(planned_df)
    )
    assert selection_counts == {
        ("web", 0): 450,
        ("web", 1): 450,
        (None, 0): 100,
        (None, 1): 100,
    }
    assert (
        "hashpartitioning" in planned_df._jdf.queryExecution().executedPlan().toString()
    ) == (not broadcast_bytes)


def test_upsampled_rows_are_unchanged(spark):
    small = [document(1, "a b", "small")]
    large = [document(2, "c d e f", "large")]

    actual = collect_and_verify(
        mix_sources(
            documents(spark, small + large).withColumn("Mix", lit(7)), {"small": 1}
        )
    )

    assert to_multiset(actual) == to_multiset(small * 3) and {
        row["Mix"] for row in actual
    } == {7}


def test_null_text_and_empty_input(spark, no_documents):
    assert tuple(plan_mix(documents(spark, [document(1, None)]), [1]).first().mix) == (
        0,
        0,
        0,
        0,
    )
    assert mix_sources(no_documents, [1]).collect() == []
