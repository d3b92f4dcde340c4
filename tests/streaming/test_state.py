from datetime import datetime

from tests.rows import delivered, make_df, line, collect_sorted
from tillhouse.schemas import COUNTRY_REGIONS
from tillhouse.streaming.summaries import DailyRevenueStream, InvoiceStream


def get_state_operators(stream) -> dict:
    query = stream.start()
    query.awaitTermination()
    return {
        operator.operatorName: operator
        for operator in query.lastProgress.stateOperators
    }


def test_daily_revenue_is_stateless_and_counts_late_arriving_lines(spark, site):
    stream = DailyRevenueStream(
        spark, *site.folders, make_df(spark, [], COUNTRY_REGIONS)
    )
    days = [datetime(2012, 1, day, 12) for day in range(1, 22)]
    for batch in (days[2:19], days[19:20], days[20:], days[:3]):
        site.deliver(*(delivered(line(date=day), day) for day in batch))
        state = get_state_operators(stream)

    assert collect_sorted(stream.read(), "invoice_day", "line_count") == [
        (day.date(), 1) for day in days
    ]
    assert not state


def test_backlog_processing_respects_batch_bytes_and_max_quantity(spark, site):
    for quantity in (1, 20_000, 20_001):
        site.deliver(delivered(line(quantity=quantity)))
    stream = InvoiceStream(spark, *site.folders, batch_bytes=1, max_quantity=20_000)

    query = stream.start()
    query.awaitTermination()

    assert len(query.recentProgress) == 3
    assert collect_sorted(stream.read(), "total_items", "total_revenue") == [
        (2, 40_002)
    ]


def test_duplicates_are_dropped_before_stateful_deduplication(spark, site):
    site.deliver(*[delivered(line())] * 5000)

    state = get_state_operators(InvoiceStream(spark, *site.folders))

    assert state["dedupe"].numRowsTotal == 1
    assert state["dedupe"].customMetrics["numDroppedDuplicateRows"] == 0


def test_starting_stream_leaves_session_config_unchanged(spark, site):
    original_conf = spark.conf.getAll

    InvoiceStream(spark, *site.folders).catch_up()

    assert spark.conf.getAll == original_conf
