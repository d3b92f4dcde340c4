import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm import arrays
from tillhouse.llm.texts import Texts, slices

small_alphabet_texts = st.lists(
    st.text("ab \n\0é", max_size=60).map(str.encode), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(small_alphabet_texts)
def test_words_respect_text_boundaries_and_hashes_match_iff_equal(texts):
    batch = Texts.of([*texts, b"a" * 40, b"a" * 41, b"a" * 40])
    words = batch.words()
    tokens = [batch.data[start:stop] for start, stop in zip(words.starts, words.stops)]
    hashes = batch.hashes(words.starts, words.stops).tolist()

    assert tokens == [word for text in batch for word in re.findall(rb"\S+", text)]
    assert words.counts.tolist() == [len(text.split()) for text in batch]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(deadline=None, database=None)
@given(small_alphabet_texts, st.integers(1, 100))
def test_slices_never_split_a_text(texts, max_bytes):
    batches = list(slices(pa.array([b"skipped", *texts]).slice(1), max_bytes))

    assert [text for batch in batches for text in batch] == texts
    assert all(len(batch.data) <= max_bytes or len(batch) == 1 for batch in batches)


def test_merges_overlapping_and_adjacent_spans():
    starts, stops = arrays.merge_spans(
        np.array([9, 0, 2, 1, 5]), np.array([11, 4, 3, 5, 7])
    )

    assert (starts.tolist(), stops.tolist()) == ([0, 9], [7, 11])


def test_rebatch_by_key_never_splits_a_group():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2, 2], [2, 3, 4])
    ]

    groups = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key", 2)
    ]

    assert groups == [[1, 1], [2, 2, 2, 2, 2], [3], [4]]
