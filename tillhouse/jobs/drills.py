"""Recovery drills that simulate a worst-case job failure in a scratch directory, then restart the job.

Teams can run them on their own data and storage to check that a restart matches an uninterrupted run.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.errors import IncompleteDatasetError, VerificationError, verify_equal
from tillhouse.jobs.lake import Lake
from tillhouse.jobs.monthly import MonthlyLoad
from tillhouse.jobs.stages import run_stages
from tillhouse.plans.gold import build_gold
from tillhouse.schemas import MONTH_KEY
from tillhouse.sources.layers import rebalance_by_month

logger = logging.getLogger(__name__)


def simulate_stage_restart(lake: Lake, bronze_df: DataFrame) -> None:
    """Run the Silver stage, simulate a Gold failure after its first monthly partition, then rerun both."""
    lake.replace("bronze", bronze_df)
    run_stages(lake.spark, lake.base, stage="silver")
    _simulate_partial_gold_write(lake)
    try:
        run_stages(lake.spark, lake.base, stage="marts")
    except IncompleteDatasetError:
        logger.info("the marts stage refused the unfinished gold layer")
    else:
        raise VerificationError("the marts stage accepted an unfinished gold layer")
    run_stages(lake.spark, lake.base, stage="gold")
    run_stages(lake.spark, lake.base, stage="silver")


def simulate_monthly_resume(
    job: MonthlyLoad, bronze_df: DataFrame, completed_batches: int = 3
) -> None:
    """Load `completed_batches` months, write the next without logging it as complete, then rerun twice."""
    job.run(bronze_df, max_batches=completed_batches)
    for attempt in job.load(bronze_df, job.pending(bronze_df)[:1]):
        if attempt.error:
            raise attempt.error
        logger.info(
            "stopping before batch %d is recorded as done", attempt.batch.number
        )
    job.run(bronze_df)
    verify_equal("batches left after the resumed run", [], job.run(bronze_df))


def _simulate_partial_gold_write(lake: Lake) -> None:
    """Write only the first monthly partition of Gold, without a success marker."""
    silver_df = lake.read("silver")
    month_index = col("year") * 12 + col("month")
    gold_df = build_gold(
        silver_df.filter(month_index == silver_df.agg(F.min(month_index)).first()[0])
    )
    writer = rebalance_by_month(gold_df).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(lake.path("gold"), "overwrite", MONTH_KEY)
