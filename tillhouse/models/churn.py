"""Churn prediction: the probability that a customer makes no purchase in the quarter after a cutoff date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    sequence,
    to_date,
    when,
)

from tillhouse.models.linear import linear_predictor
from tillhouse.plans.gold import filter_dated, sales
from tillhouse.sources.scratch import materialize_with_metrics

HORIZON_MONTHS = 3


def predict_churn(
    lines: DataFrame, cutoff: date, training_quarters: int = 4
) -> DataFrame:
    """Return `churn_probability` and the actual `churned` label for each customer with a sale before `cutoff`.

    A logistic regression is trained on earlier quarterly snapshots, whose labels were all known by
    the cutoff. Later invoice lines are used only for `churned`. Duplicates in `lines` do not affect
    the result.
    """
    is_training = col("quarters_back") > 0
    examples_df, metrics = materialize_with_metrics(
        _build_examples(lines, cutoff, training_quarters),
        examples=count_if(is_training),
        churned=count_if(is_training & col("churned")),
    )
    if 0 < metrics["churned"] < metrics["examples"]:
        train_df = examples_df.filter(is_training).select(
            array_to_vector("features").alias("features"),
            col("churned").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df)
        probability = 1 / (
            1 + exp(-linear_predictor("features", model.coefficients, model.intercept))
        )
    else:
        # Training needs both classes, so fall back to the smoothed base rate.
        probability = lit((metrics["churned"] + 1) / (metrics["examples"] + 2))
    return examples_df.filter(~is_training).select(
        "customer_id", probability.alias("churn_probability"), "churned"
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the holdout labels, or None unless both classes are present."""
    if scores.select("churned").distinct().count() < 2:
        return None
    labelled_df = scores.withColumn("label", col("churned").cast("double"))
    return BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", numBins=0
    ).evaluate(labelled_df)


def _build_examples(
    lines: DataFrame, cutoff: date, training_quarters: int
) -> DataFrame:
    """Build each customer's features and churn label as of the cutoff and each earlier quarterly snapshot."""
    visits_df = (
        filter_dated(sales(lines))
        .select("customer_id", to_date("invoice_date").alias("day"))
        .distinct()
    )
    snapshot_date = add_months(lit(cutoff), -HORIZON_MONTHS * col("quarters_back"))
    age_days = when(col("day") < snapshot_date, datediff(snapshot_date, "day"))
    in_horizon = (col("day") >= snapshot_date) & (
        col("day") < add_months(snapshot_date, HORIZON_MONTHS)
    )

    recency = F.min(age_days)
    tenure = F.max(age_days)
    visit_count = count(age_days)
    avg_visit_interval = (tenure + 30) / visit_count
    decayed_activity = F.sum(exp(-age_days / 180))
    features = [
        recency,
        tenure,
        visit_count,
        count_if(age_days <= 91),
        decayed_activity,
        recency / avg_visit_interval,
    ]
    return (
        visits_df.withColumn(
            "quarters_back", explode(sequence(lit(0), lit(training_quarters)))
        )
        .groupBy("customer_id", "quarters_back")
        .agg(
            when(visit_count > 0, array(*map(log1p, features))).alias("features"),
            (~bool_or(in_horizon)).alias("churned"),
        )
        .dropna(subset="features")
    )
