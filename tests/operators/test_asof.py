import random
from datetime import datetime, timedelta

import pytest

from tests.rows import make_df, collect_sorted
from tillhouse.operators.asof import asof_join


@pytest.mark.usefixtures("at_either_size")
def test_asof_join_matches_latest_event_at_or_before_probe_time(spark):
    rng = random.Random(5)
    times = [
        None,
        *(datetime(2011, 1, 1) + timedelta(hours=9 * step) for step in range(40)),
    ]

    def generate_rows(count: int) -> list[tuple]:
        return [
            (rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(times), i)
            for i in range(count)
        ]

    probes = generate_rows(300)
    events = generate_rows(80)

    def find_latest_event(key, time) -> tuple:
        candidates = [
            (ts, value)
            for event_key, ts, value in events
            if key and event_key == key and time and ts and ts <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        make_df(spark, probes, "key int, time timestamp_ntz, id int"),
        make_df(spark, events, "key int, time timestamp_ntz, value int"),
        ["key"],
        "time",
        "value",
    )

    expected = [
        (probe_id, *find_latest_event(key, time)) for key, time, probe_id in probes
    ]
    assert collect_sorted(joined_df, "id", "matched_time", "matched_value") == expected
