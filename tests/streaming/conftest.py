from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import make_arrow_table
from tillhouse.schemas import FEED


@dataclass
class StreamHarness:
    """The landing directory and the output and checkpoint root of a stream under test."""

    landing: Path
    home: Path

    @property
    def folders(self) -> tuple[str, str]:
        return str(self.landing), str(self.home)

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(rows, FEED),
            self.landing / f"{len(list(self.landing.iterdir()))}.parquet",
        )

    def lose_commit(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit to simulate a crash between writing and committing the batch."""
        commits_dir = self.home / "progress" / "commits"
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def site(tmp_path, configure) -> StreamHarness:
    configure("spark.sql.shuffle.partitions", "2")
    (tmp_path / "landing").mkdir()
    return StreamHarness(tmp_path / "landing", tmp_path / "home")
