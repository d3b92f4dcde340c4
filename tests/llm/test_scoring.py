from collections import Counter, defaultdict
from functools import cache
from math import log2, log10

import pytest

from tests.llm.corpus import (
    collect_and_verify,
    documents,
    lower,
    make_documents,
    make_edge_case_documents,
    prose,
    tokenize,
)
from tillhouse.llm import scoring
from tillhouse.llm.ppm import adaptive_code_length, fit_ppm
from tillhouse.llm.scoring import fit_unigrams, score_documents

ORDER = 3
TRAINING_TEXTS = [*(prose(80, seed) for seed in range(30)), prose(80, 0), None, ""]


def events(text: str | None) -> list[tuple[bytes, int]]:
    data = b"\xff" * ORDER + lower(text).encode() + b"\xff"
    return [(data[pos - ORDER : pos], data[pos]) for pos in range(ORDER, len(data))]


class ReferencePpm:
    """Reference PPM model (method C with exclusion) that processes one byte and one context at a time."""

    def __init__(self):
        self.successors = defaultdict(Counter)

    def learn(self, context: bytes, symbol: int) -> None:
        for start in range(ORDER + 1):
            self.successors[context[start:]][symbol] += 1

    def predict(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.successors[context[start:]] for start in range(ORDER + 1))
        ):
            total = sum(
                count
                for successor, count in counts.items()
                if successor not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))


@pytest.fixture(scope="module")
def probability():
    model = ReferencePpm()
    for event in (event for text in TRAINING_TEXTS for event in events(text)):
        model.learn(*event)
    return cache(model.predict)


@pytest.mark.parametrize("context", [b"ake", b"\xff\xff\xff", b"zza", b"zzz"])
def test_reference_probabilities_sum_to_one(probability, context):
    assert sum(probability(context, symbol) for symbol in range(256)) == pytest.approx(
        1
    )


@pytest.mark.parametrize("broadcast_keys", [2**20, 40])
def test_scores_match_reference_models_regardless_of_broadcast_limit(
    spark, monkeypatch, probability, broadcast_keys
):
    monkeypatch.setattr(scoring, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(scoring, "_KEYS_IN_MEMORY", broadcast_keys)
    train_df = documents(spark, make_documents(TRAINING_TEXTS))
    rows = make_documents(TRAINING_TEXTS[:3]) + make_edge_case_documents()
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    unigram_model = fit_unigrams(train_df)

    actual = score_documents(
        documents(spark, rows), words=unigram_model, ppm=fit_ppm(train_df, ORDER)
    ).collect()

    assert unigram_model.training_units() == counts.total()
    actual.sort(key=lambda row: (repr(row.doc_id), row.ppm.units))
    rows.sort(key=lambda row: (repr(row["doc_id"]), len(row["text"] or "")))
    for scores, row in zip(actual, rows, strict=True):
        tokens = [*tokenize(row["text"]), None]
        assert scores.words[:2] == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert scores.words.log10 == pytest.approx(
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens), 1e-9
        )
        assert scores.ppm.log10 == pytest.approx(
            sum(log10(probability(*event)) for event in events(row["text"])), 1e-9
        )


def test_adaptive_code_length_matches_bytewise_reference(spark):
    rows = make_documents([*TRAINING_TEXTS[:3], "abracadabra " * 40]) + [
        row for row in make_edge_case_documents() if row["doc_id"] != -7
    ]

    actual = collect_and_verify(
        documents(spark, rows)
        .coalesce(1)
        .withColumn("bits", adaptive_code_length(ORDER))
    )

    assert len(actual) == len(rows)
    for row in actual:
        model, expected_bits = ReferencePpm(), 0.0
        for event in events(row["text"]):
            expected_bits -= log2(model.predict(*event))
            model.learn(*event)
        assert row["bits"] == pytest.approx(expected_bits)


def test_untrained_model_assigns_uniform_byte_probabilities(spark, no_documents):
    models = {"ppm": fit_ppm(no_documents), "words": fit_unigrams(no_documents)}

    (row,) = score_documents(
        documents(spark, make_documents(["abc"])), **models
    ).collect()

    assert tuple(row.ppm) == pytest.approx((4, 0, -4 * log10(256))) and tuple(
        row.words
    ) == (2, 0, 0)
    assert score_documents(no_documents, **models).collect() == []
