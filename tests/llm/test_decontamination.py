import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import physical_plan
from tests.llm.corpus import (
    to_multiset,
    collect_and_verify,
    documents,
    lower,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.rows import make_df
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    mark_overlap,
)
from tillhouse.llm.fm_index import FmIndex, build_suffix_array

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    symbols = np.array([*text, 0])
    index = FmIndex(symbols, sample_rate=5)
    pattern = np.array([symbol if symbol in text else -1 for symbol in phrase])

    (first,), (last,) = index.search(pattern, np.array([0]), np.array([len(phrase)]))

    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda start: text[start:]
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, last))) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_overlap_spans_and_items_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    long_item_words = prose(40, 1).split()
    duplicate_text = prose(25, 2)
    null_id_text = prose(12, 3)
    items = [
        (2, " ".join(long_item_words)),
        (10, " ".join(long_item_words[5:20])),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, "Quiz: one"),
        (4, "ONE"),
        (5, None),
        (6, "?!"),
        (None, null_id_text),
        (7, "ha " * 12),
    ]
    rows = make_edge_case_documents() + make_documents(
        [
            " ".join(long_item_words[:9]),
            " ".join(long_item_words[9:18]),
            " -- ".join(long_item_words[6:16]),
            f"{prose(9, 4)} {duplicate_text} {' '.join(long_item_words)}",
            f"{duplicate_text} between {duplicate_text}",
            "quiz ONE",
            null_id_text,
            "ha " * 30,
            "ha " * 9,
        ]
    )
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = re.findall(WORD_PATTERN, lower(text))
        for pos in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[tuple(words[pos : pos + 10])].add(item_id)

    actual = collect_and_verify(
        mark_overlap(
            documents(spark, rows).coalesce(1), make_df(spark, items, BENCHMARK_SCHEMA)
        )
    )

    assert to_multiset(actual) == to_multiset(rows)
    for row in actual:
        words, overlap = re.findall(WORD_PATTERN, lower(row["text"])), row["overlap"]
        windows = [
            (pos, size) for size in (1, 2, 10) for pos in range(len(words) - size + 1)
        ]
        matches = [
            (pos, size)
            for pos, size in windows
            if tuple(words[pos : pos + size]) in items_by_ngram
        ]
        word_ranges = [
            range(span["first_word"], span["first_word"] + span["n_words"])
            for span in overlap["spans"]
        ]
        matched_ids = {
            item_id
            for pos, size in matches
            for item_id in items_by_ngram[tuple(words[pos : pos + size])]
        }
        assert overlap["n_words"] == len(words) and overlap["items"] == sorted(
            matched_ids - {None}
        )
        assert [pos for word_range in word_ranges for pos in word_range] == sorted(
            {pos + n for pos, size in matches for n in range(size)}
        )
        assert all(
            left.stop < right.start for left, right in zip(word_ranges, word_ranges[1:])
        )
        for span, word_range in zip(overlap["spans"], word_ranges):
            passage = lower(row["text"]).encode()[span["start"] : span["stop"]].decode()
            assert (
                re.findall(WORD_PATTERN, passage)
                == words[word_range.start : word_range.stop]
            )


def test_contamination_is_cut_or_dropped_without_shuffle(spark):
    docs = documents(
        spark, make_documents(["clean", None, "né: the answer; b the answer"])
    ).withColumn("overlap", lit(7))
    benchmark = make_df(spark, [("q1", "The answer")], "item_id string, text string")

    filtered_df, cut_df = (
        decontaminate(docs.coalesce(1), benchmark)
        for decontaminate in (drop_contaminated, cut_contamination)
    )

    assert {
        (row["doc_id"], row["overlap"]) for row in collect_and_verify(filtered_df)
    } == {(0, 7), (1, 7)}
    assert {row["text"] for row in collect_and_verify(cut_df)} == {
        "clean",
        None,
        "né: ; b ",
    }
    assert "Exchange" not in physical_plan(filtered_df)


def test_empty_tables(spark, no_documents):
    assert (
        mark_overlap(
            no_documents, make_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, make_documents(["a b", None])),
            make_df(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 2
    )
