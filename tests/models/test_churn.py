import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.rows import make_df, line, collect_sorted
from tillhouse.models import churn
from tillhouse.queries import customers

CUTOFF = date(2011, 10, 1)


def test_scores_meet_auc_threshold_on_held_out_quarter(spark, medium_tables):
    scores = customers.churn_scores(spark, medium_tables)

    assert_matches_sql(
        scores.drop("churn_probability"), medium_tables, customers.CHURN_OUTCOMES_SQL
    )
    rows = scores.collect()
    assert all(0 <= row.churn_probability <= 1 for row in rows)
    churned_scores, retained_scores = (
        [row.churn_probability for row in rows if row.churned is outcome]
        for outcome in (True, False)
    )
    auc = (np.sign(np.subtract.outer(churned_scores, retained_scores)).mean() + 1) / 2
    assert auc >= 0.72
    assert churn.area_under_roc(scores) == pytest.approx(auc)


def test_lines_on_or_after_cutoff_do_not_affect_predictions(spark):
    rng = random.Random(1)
    history = [
        line(
            date=datetime(2011, 9, 30) - timedelta(days=rng.randrange(500)),
            customer=rng.randrange(40),
        )
        for _ in range(200)
    ]
    future_lines = [
        line(date="2011-10-01", customer=customer) for customer in range(20, 60)
    ] + [line(date=None)]

    baseline_scores, scores_with_future = (
        dict(
            collect_sorted(
                churn.predict_churn(make_df(spark, lines), CUTOFF),
                "customer_id",
                "churn_probability",
            )
        )
        for lines in (history, history + future_lines)
    )

    assert scores_with_future == pytest.approx(baseline_scores)
    assert len(set(baseline_scores.values())) > 1


def test_probability_defaults_to_half_with_insufficient_history(spark):
    scores = churn.predict_churn(make_df(spark, [line(date="2011-09-01")]), CUTOFF)

    assert collect_sorted(scores) == [(1, 0.5, True)]
    assert churn.area_under_roc(scores) is None
