"""Customer analyses and models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import churn, clusters
from tillhouse.plans import cancellations, customers, gold
from tillhouse.queries.inputs import (
    gold_lines,
    gold_lines_by_invoice,
    raw_lines,
    valid_lines,
)
from tillhouse.queries.shared_sql import build_clean_lines_sql

logger = logging.getLogger(__name__)

DATED_LINES_SQL = "(SELECT * FROM invoice_lines WHERE invoice_date IS NOT NULL)"


def customer_lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores (5 is best) and label each customer High-Value, Regular, At-Risk or Churned."""
    return customers.lifecycle_segments(_dated_rfm_measures(spark, data_dir))


CUSTOMER_LIFECYCLE_SEGMENTS_SQL = build_clean_lines_sql(
    """
    SELECT customer_id, (6 - r)::INT AS r_score, (6 - f)::INT AS f_score, (6 - m)::INT AS m_score,
        (r_score + f_score + m_score) // 3 AS rfm_score,
        CASE WHEN r_score = 1 THEN 'Churned' WHEN r_score = 2 THEN 'At-Risk'
            WHEN rfm_score >= 4 THEN 'High-Value' ELSE 'Regular' END AS segment
    FROM customer_buckets""",
    DATED_LINES_SQL,
)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores (1 is best) from approximate quintiles. Equal values get equal scores."""
    return customers.with_approximate_scores(_dated_rfm_measures(spark, data_dir))


RFM_MEASURES_SQL = build_clean_lines_sql(
    "SELECT customer_id, recency_days, frequency, monetary FROM customers",
    DATED_LINES_SQL,
)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return clusters.with_clusters(_dated_rfm_measures(spark, data_dir))


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2011, 10, 1)
) -> DataFrame:
    """Predict each customer's risk of not buying in the quarter after `cutoff`, and log the holdout ROC AUC."""
    scores = churn.predict_churn(valid_lines(spark, data_dir), cutoff)
    logger.info(
        "churn: area under the ROC curve on the held-out quarter: %s",
        churn.area_under_roc(scores),
    )
    return scores


CHURN_OUTCOMES_SQL = build_clean_lines_sql("""
    SELECT customer_id, count(*) FILTER (year = 2011 AND month >= 10) = 0 AS churned
    FROM sales GROUP BY customer_id HAVING min(invoice_date) < '2011-10-01'""")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-purchase month."""
    return customers.cohort_retention(gold_lines(spark, data_dir))


COHORT_RETENTION_SQL = build_clean_lines_sql(
    """
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, cohort_size,
        100 * active_customers / cohort_size AS retention_pct, sum(revenue)::DECIMAL(28,2) AS total_revenue
    FROM sales JOIN (
        SELECT customer_id, date_trunc('month', first_purchase_date)::DATE AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM customer_totals) USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size""",
    DATED_LINES_SQL,
)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, with their cumulative share of revenue."""
    return customers.revenue_concentration(
        customers.customer_totals(gold_lines_by_invoice(spark, data_dir))
    )


REVENUE_CONCENTRATION_SQL = build_clean_lines_sql(
    """
    SELECT customer_id, total_revenue, total_revenue / frequency AS revenue_per_order,
        row_number() OVER by_spend AS rank, (sum(total_revenue) OVER by_spend)::DECIMAL(28,2) AS cumulative_revenue,
        100 * cumulative_revenue / nullif(sum(total_revenue) OVER (), 0) AS cumulative_pct
    FROM customer_totals WINDOW by_spend AS (ORDER BY total_revenue DESC, customer_id)"""
)


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to its most likely original purchase."""
    return cancellations.match_cancellations(raw_lines(spark, data_dir))


CANCELLATION_MATCHING_SQL = build_clean_lines_sql("""
    SELECT c.*, first(p.invoice ORDER BY p.invoice_date DESC, p.invoice DESC) AS matched_invoice,
        max(p.invoice_date) AS matched_date, min(c.invoice_date::DATE - p.invoice_date::DATE)::INT AS days_between
    FROM invoice_lines c LEFT JOIN (SELECT * FROM clean WHERE quantity > 0) p
        ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND p.invoice_date <= c.invoice_date
    WHERE c.invoice LIKE 'C%' GROUP BY ALL""")


def _dated_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_measures(
        gold.filter_dated(gold_lines_by_invoice(spark, data_dir))
    )
