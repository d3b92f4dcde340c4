import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    collect_and_verify,
    documents,
    junk,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.rows import make_df
from tillhouse.llm.quality import (
    FEATURE_NAMES,
    FourierFeatures,
    extract_features,
    fit_quality_model,
    fit_isotonic,
    with_quality_score,
)
from tillhouse.llm.texts import Texts

LABELS_SCHEMA = "doc_id long, quality int"


def test_extracts_features_from_short_text():
    empty_features, features = extract_features(
        Texts.of([b"", b"Go go go go 12#\nlonger."])
    )

    assert not empty_features.any()
    assert dict(zip(FEATURE_NAMES, features)) == pytest.approx(
        {
            "lower_case": 13 / 23,
            "upper_case": 1 / 23,
            "digits": 2 / 23,
            "line_breaks": 1 / 23,
            "spaces": 4 / 23,
            "punctuation": 1 / 23,
            "symbols": 1 / 23,
            "words": np.log(7),
            "word_length": np.log(4),
            "short_words": 5 / 6,
            "repeated_words": 2 / 6,
            "stutters": 2 / 6,
            "repeated_word_pairs": 1 / 6,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 4))

    features = FourierFeatures.draw(
        np.zeros(4), np.ones(4), waves=5000, bandwidth=2, seed=0
    )(points)

    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 8), atol=0.04
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    assert fit_isotonic(
        np.array([0, 3, 0, 1, 2]), np.array([1, 3, 1, 4, 2])
    ).tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_held_out_scores_separate_classes_and_reflect_label_noise(spark):
    """10% of the training labels are intentionally flipped."""
    is_good = [doc_id % 3 > 0 for doc_id in range(1500)]
    rows = make_documents(
        (prose if good else junk)(30 + doc_id % 200, doc_id)
        for doc_id, good in enumerate(is_good)
    )
    noisy_labels = [
        (doc_id, int(is_good[doc_id] != (doc_id % 10 == 0))) for doc_id in range(1200)
    ]
    docs = documents(spark, rows + make_edge_case_documents())
    labels = make_df(
        spark,
        [
            *noisy_labels,
            *noisy_labels[:50],
            (None, 0),
            (1300, None),
            (-9, 1),
            (-1, 0),
            (9999, 1),
        ],
        LABELS_SCHEMA,
    )

    actual = collect_and_verify(
        with_quality_score(docs, fit_quality_model(docs, labels))
    )

    assert to_multiset(actual) == to_multiset(
        rows + make_edge_case_documents()
    ) and all(0 <= row["quality_score"] <= 1 for row in actual)
    scores_by_text = {row["text"] or "": row["quality_score"] for row in actual}
    assert all(
        row["quality_score"] == scores_by_text[row["text"] or ""] for row in actual
    )
    scores_by_id = {row["doc_id"]: row["quality_score"] for row in actual}
    held_out_scores = np.array([scores_by_id[doc_id] for doc_id in range(1200, 1500)])
    true_labels = np.array(is_good[1200:])
    assert ((held_out_scores >= 0.5) == true_labels).mean() > 0.97
    assert (
        held_out_scores[true_labels].mean(),
        held_out_scores[~true_labels].mean(),
    ) == pytest.approx((0.9, 0.1), abs=0.05)


def test_score_defaults_to_one_without_labels(spark, no_documents):
    model = fit_quality_model(no_documents, make_df(spark, [], LABELS_SCHEMA))

    assert (
        with_quality_score(documents(spark, make_documents(["any"])), model)
        .first()
        .quality_score
        == 1
    )
    assert with_quality_score(no_documents, model).collect() == []


def test_single_labelled_document_yields_constant_score(spark):
    docs = documents(spark, make_documents(["one", "and another"]))

    model = fit_quality_model(docs, make_df(spark, [(0, 0)], LABELS_SCHEMA))

    assert {row.quality_score for row in with_quality_score(docs, model).collect()} == {
        0
    }
