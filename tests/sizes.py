"""Settings that force small test inputs through the code paths for large, skewed data."""

import pytest

from tillhouse.operators import joins, placement

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def lower_size_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(placement, "MIN_TASK_ROWS", 5)
