from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    collect_and_verify,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.rows import make_df
from tillhouse.llm.chunking import (
    CHUNK_DTYPE,
    GEAR_TABLE,
    find_chunk_boundaries,
    containment,
    fingerprint,
    with_fingerprints,
)
from tillhouse.llm.texts import Texts


def reference_chunks(text: str | None) -> list[bytes]:
    """Split text into 16-256 byte chunks where the Gear hash has 7 leading zero bits (4 once past 64 bytes)."""
    data = (text or "").encode()
    gear = GEAR_TABLE.tolist()
    chunks = []
    start = 0
    rolling_hash = 0
    for stop, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 2) + gear[byte]) % 2**32
        size = stop - start
        if (
            stop == len(data)
            or size == 256
            or size >= 16
            and rolling_hash < 2 ** (25 if size <= 64 else 28)
        ):
            chunks.append(data[start:stop])
            start, rolling_hash = stop, 0
    return chunks


def test_chunk_boundaries_match_reference_regardless_of_preceding_text():
    texts = [prose(400, 1), "", "ab", "a" * 1000, prose(400, 2), prose(400, 1)]
    batch = Texts.of([text.encode() for text in texts])

    chunks = [
        batch.data[start:stop]
        for start, stop in pairwise(find_chunk_boundaries(batch, 64))
    ]

    assert chunks == [chunk for text in texts for chunk in reference_chunks(text)]


def test_chunk_sizes_cluster_around_target_size():
    sizes = np.diff(
        list(find_chunk_boundaries(Texts.of([prose(50_000, 3).encode()]), 256))
    )

    assert 200 < sizes.mean() < 330 and sizes.std() < 0.5 * sizes.mean()


def test_containment_weights_distinct_chunks_by_length(spark):
    text, other = prose(1000, 4), prose(1000, 5)
    pairs = [
        (text, text),
        (text, f"{other} {text}"),
        (f"{other} {text}", text),
        (text, other),
        (text * 3, text),
    ]
    pairs_df = make_df(
        spark, [*pairs, ("", None), (None, text), (text, "")], "a string, b string"
    )

    actual = [
        row[0]
        for row in pairs_df.select(
            containment(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]

    chunk_sets = [
        [set(reference_chunks(doc_text)) for doc_text in pair] for pair in pairs
    ]
    assert actual == pytest.approx(
        [sum(map(len, a & b)) / sum(map(len, a)) for a, b in chunk_sets] + [1, 0, 0]
    )
    assert actual[:4] == pytest.approx([1, 1, 0.5, 0], abs=0.05)


def test_fingerprints_edge_case_documents_without_truncation(spark):
    actual = collect_and_verify(
        with_fingerprints(documents(spark, make_edge_case_documents()))
    )

    assert to_multiset(actual) == to_multiset(make_edge_case_documents())
    assert len({row["fingerprint"] for row in actual}) == len(
        {row["text"] or "" for row in actual}
    )
    for row in actual:
        lengths = np.frombuffer(row["fingerprint"], CHUNK_DTYPE)["length"]
        assert sorted(lengths) == sorted(map(len, set(reference_chunks(row["text"]))))


def test_empty_input_returns_no_rows(no_documents):
    assert with_fingerprints(no_documents).collect() == []
