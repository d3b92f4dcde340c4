import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    to_multiset,
    collect_and_verify,
    documents,
    make_documents,
    make_edge_case_documents,
    prose,
    reworded,
)
from tillhouse.llm import suffix_dedup
from tillhouse.llm.suffix_dedup import remove_repeats
from tillhouse.llm.texts import Texts


def assert_matches_brute_force(spark, rows: list[dict], min_length: int) -> dict:
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        hash(text[pos : pos + min_length])
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )

    actual = collect_and_verify(remove_repeats(documents(spark, rows), min_length))

    assert to_multiset(actual) == to_multiset(rows)
    for row in actual:
        text = (row["text"] or "").encode()
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if counts[hash(text[pos : pos + min_length])] > 1:
                removed_mask[pos : pos + min_length] = b"\1" * min_length
        spans = [(span["start"], span["stop"]) for span in row["repeats"]["spans"]]
        assert spans == [run.span() for run in re.finditer(b"\1+", removed_mask)], row[
            "doc_id"
        ]
        assert row["repeats"]["kept"] == bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
    return {row["doc_id"]: row["repeats"]["spans"] for row in actual}


def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (400, 399)
    )
    base, passage = prose(900, 1), prose(120, 2)
    texts = [
        f"<{at_threshold}>",
        f"[[{at_threshold}]]",
        f"<{below_threshold}>",
        f"[[{below_threshold}]]",
        at_threshold[:200],
        at_threshold[200:],
        below_threshold,
        below_threshold,
        "z" * 400,
        "y" * 401,
        "ha " * 500,
        passage + " and " + passage,
        f"{prose(99, 3)} {'na ' * 100_000}{prose(99, 4)}",
        "na " * 130 + prose(99, 4)[:20],
        "-" * 399 + "+" + "-" * 399,
        *(reworded(base, 6, seed) for seed in range(8)),
        *(
            f"{prose(seed, seed)} {passage[seed:]} {prose(40, -seed)}"
            for seed in range(20, 40)
        ),
    ]

    spans = assert_matches_brute_force(
        spark, make_documents(texts) + make_edge_case_documents(), 400
    )

    assert spans[0] == [{"start": 1, "stop": 401}] and spans[9] == [
        {"start": 0, "stop": 401}
    ]
    assert not any(spans[doc_id] for doc_id in range(2, 9))


def test_hot_keys_are_compared_across_parts(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(suffix_dedup, "PART_SIZE", 3)
    rng = random.Random(2)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(12)
    ] + ["a" * 50, "ab" * 20]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(150)]

    spans = assert_matches_brute_force(spark, make_documents(texts), 43)

    assert 20 < sum(map(bool, spans.values())) < 140


def test_periodic_text_samples_few_suffixes():
    (sample,) = suffix_dedup._sample_suffixes(
        suffix_dedup._SamplingParams(400), Texts.of([b"word " * 1_000_000])
    ).to_pylist()

    assert len(sample["suffixes"]) < 200 and len(sample["echoes"]) == 1


def test_empty_input(no_documents):
    assert remove_repeats(no_documents).collect() == []


def test_rejects_min_length_too_short_to_sample(no_documents):
    with pytest.raises(ValueError):
        remove_repeats(no_documents, 31)
