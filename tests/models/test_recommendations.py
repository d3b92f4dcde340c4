import logging
from collections import Counter, defaultdict
from datetime import date

from tests.compare import sql_rows
from tests.rows import make_df, line, collect_sorted
from tillhouse.models.recommendations import Recommender
from tillhouse.queries import products


def test_recommendations_beat_popularity_baseline(spark, medium_tables, caplog):
    history_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for row in sql_rows(medium_tables, products.DATED_PURCHASES_SQL):
        (history_items if row["in_history"] else holdout_items)[row["customer_id"]].add(
            row["stock_code"]
        )
    buyer_counts = Counter(code for codes in history_items.values() for code in codes)
    popularity_ranking = sorted(
        buyer_counts, key=lambda code: (-buyer_counts[code], code)
    )

    with caplog.at_level(logging.INFO, "tillhouse"):
        for row in (
            products.product_recommendations(spark, medium_tables)
            .orderBy("rank")
            .collect()
        ):
            recommendations[row.customer_id].append(row)

    assert recommendations.keys() == history_items.keys()
    hits = baseline_hits = 0
    for customer_id, rows in recommendations.items():
        candidates = [
            code
            for code in popularity_ranking
            if code not in history_items[customer_id]
        ]
        codes, scores = {row.stock_code for row in rows}, [row.score for row in rows]
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(codes) == len(rows) and codes <= set(candidates)
        assert scores == sorted(scores, reverse=True)
        hits += len(codes & holdout_items[customer_id])
        baseline_hits += len(set(candidates[:10]) & holdout_items[customer_id])
    assert hits > baseline_hits
    assert f"{hits} held-out hits, against {baseline_hits}" in caplog.text


def test_ranks_copurchased_items_above_best_sellers_and_ignores_holdout(spark):
    baskets = {
        1: ["TEA", "POT"],
        2: ["TEA", "POT"],
        3: ["TEA"],
        4: ["BAG"],
        5: ["BAG"],
        6: ["BAG"],
    }
    history = [
        line(str(customer_id), code, customer=customer_id)
        for customer_id, codes in baskets.items()
        for code in codes
    ]
    holdout = [
        line(invoice, code, date="2011-10-01", customer=3)
        for invoice in "xyz"
        for code in ("TEA", "BAG", "NEW")
    ]

    recommendations_df = Recommender(
        make_df(spark, history + holdout), date(2011, 10, 1), prior_orders=1
    ).recommend()

    assert collect_sorted(
        recommendations_df.filter("customer_id = 3"), "rank", "stock_code"
    ) == [(1, "POT"), (2, "BAG")]
