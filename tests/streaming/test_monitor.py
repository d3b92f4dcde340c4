import threading

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import delivered, line, collect_sorted
from tillhouse.streaming.base import read_feed_stream
from tillhouse.streaming.monitor import StreamMonitor


@pytest.fixture
def start(spark, site):
    """Return a function that starts a two-row stream and passes its single micro-batch to the given handler."""
    site.deliver(delivered(line("1")), delivered(line("2")))
    writer = read_feed_stream(spark, str(site.landing)).writeStream.option(
        "checkpointLocation", f"{site.home}/progress"
    )
    return (
        lambda handler: writer.foreachBatch(lambda batch_df, _: handler(batch_df))
        .trigger(availableNow=True)
        .start()
    )


def test_healthy_stream_logs_batch_without_alerting(spark, site, start):
    alerts = []
    monitor = StreamMonitor(spark, f"{site.home}/events", alert=alerts.append)

    monitor.watch(start(lambda batch_df: batch_df.count()))

    (event,) = monitor.events().collect()
    assert (event.event, event.batch_id, event.input_rows, alerts) == (
        "batch",
        0,
        2,
        [],
    )
    assert 0 < event.process_seconds <= event.total_seconds


def test_failed_stream_logs_event_alerts_and_raises(spark, site, start):
    def fail_batch(batch_df):
        raise OSError("storage is away")

    alerts = []
    monitor = StreamMonitor(spark, f"{site.home}/events", alert=alerts.append)

    with pytest.raises(StreamingQueryException):
        monitor.watch(start(fail_batch))

    assert collect_sorted(monitor.events(), "event") == [("failure",)]
    assert len(alerts) == 1 and "storage is away" in alerts[0]


def test_stalled_batch_triggers_alert_before_completing(spark, site, start):
    alerted = threading.Event()
    monitor = StreamMonitor(
        spark,
        f"{site.home}/events",
        2,
        poll_seconds=0.1,
        alert=lambda message: alerted.set(),
    )

    monitor.watch(start(lambda batch_df: alerted.wait(60)))

    assert [row.event for row in monitor.events().collect()][:2] == ["stall", "batch"]
