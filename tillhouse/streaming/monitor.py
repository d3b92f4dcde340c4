"""Log a streaming query's progress and failures to durable storage, and alert when it stalls."""

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillhouse.schemas import DOUBLE, LONG, TEXT, TIME, record
from tillhouse.sources import files

logger = logging.getLogger(__name__)

# Maps each logged duration to the `StreamingQueryProgress.durationMs` entries it sums.
_PHASE_DURATION_KEYS = {
    "discover_seconds": ["latestOffset", "getBatch"],
    "plan_seconds": ["queryPlanning"],
    "process_seconds": ["addBatch"],
    "commit_seconds": ["walCommit", "commitOffsets"],
    "total_seconds": ["triggerExecution"],
}

EVENT_SCHEMA = record(
    logged_at=TIME,
    run_id=TEXT,
    event=TEXT,
    batch_id=LONG,
    input_rows=LONG,
    state_rows=LONG,
    dropped_as_late=LONG,
    **dict.fromkeys(_PHASE_DURATION_KEYS, DOUBLE),
    message=TEXT,
)


@dataclass(frozen=True)
class StreamMonitor:
    """Log 'batch', 'failure' and 'stall' events to `folder`, and call `alert` on failures and stalls.

    Uses polling rather than a listener, because a hung query emits no events.
    """

    spark: SparkSession
    folder: str
    stall_seconds: float = 2 * 3600
    poll_seconds: float = 1.0
    alert: Callable[[str], None] = logger.error

    def watch(self, query: StreamingQuery) -> None:
        """Block until the query terminates, logging and re-raising any failure."""
        last_batch_id = -1
        last_progress_time = time.monotonic()
        stalled = False
        while True:
            failure = None
            try:
                terminated = query.awaitTermination(self.poll_seconds)
            except StreamingQueryException as error:
                terminated, failure = True, error

            for progress in query.recentProgress:
                if (
                    progress.batchId > last_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    self._log(query, "batch", **_extract_progress_metrics(progress))
                    last_batch_id = progress.batchId
                    last_progress_time = time.monotonic()
                    stalled = False

            if failure:
                self._raise_alert(query, "failure", str(failure))
                raise failure
            if terminated:
                return
            if (
                not stalled
                and time.monotonic() - last_progress_time > self.stall_seconds
            ):
                stalled = True
                status = query.status["message"]
                self._raise_alert(
                    query,
                    "stall",
                    f"no batch for over {self.stall_seconds} seconds: {status}",
                )

    def events(self) -> DataFrame:
        """Return all logged events, oldest first. Timestamps are in UTC."""
        files.make_folder(self.spark, self.folder)
        return self.spark.read.json(self.folder, EVENT_SCHEMA, mode="FAILFAST").orderBy(
            "logged_at"
        )

    def _raise_alert(self, query: StreamingQuery, event: str, message: str) -> None:
        self._log(query, event, message=message)
        self.alert(f"stream {query.id}: {event}: {message}")

    def _log(self, query: StreamingQuery, event: str, **fields: object) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        entry = {
            "logged_at": now.isoformat(),
            "run_id": query.runId,
            "event": event,
            **fields,
        }
        files.create_text(
            self.spark,
            self.folder,
            f"{uuid.uuid4().hex}.json",
            json.dumps(entry) + "\n",
        )


def _extract_progress_metrics(progress: StreamingQueryProgress) -> dict[str, object]:
    return {
        "batch_id": progress.batchId,
        "input_rows": progress.numInputRows,
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "dropped_as_late": sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ),
        **{
            name: sum(progress.durationMs.get(key, 0) for key in keys) / 1000
            for name, keys in _PHASE_DURATION_KEYS.items()
        },
    }
