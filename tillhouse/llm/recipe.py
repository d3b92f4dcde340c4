"""Default corpus preparation settings, shared by the predefined queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm.quality import QualityModel, fit_quality_model
from tillhouse.session import TUNING, apply_default_settings

MIN_QUALITY = 0.7
BENCHMARK_NGRAM_SIZE = 10
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
SHARD_DIMENSIONS = ("source", "lang", "n_chars")

# Rules that take precedence over the blocklist: (verdict, host, path prefix).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Gambling, adult, advertising and spam sites, under each top-level domain they rotate through.
BLOCKED_HOSTS = [
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]

# Arrow batch size for sending text to Python workers. The JVM and Python each hold a few batches off-heap.
_TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "12m"}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from `data_dir`, applying the default session settings."""
    apply_default_settings(spark, TUNING | _TEXT_SPARK_CONF)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def is_quality_holdout() -> Column:
    return in_fold(2, 4)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, holding out a quarter of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~is_quality_holdout()))
