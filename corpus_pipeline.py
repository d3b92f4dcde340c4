"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

`sf_dir` contains the `documents`, `labels` and `benchmark` tables. Each stage consumes the output
of the previous stage, and all but the last preserve the input columns.

Every stage handles text of any length without truncation, passes extra columns through regardless of
name, and returns an empty result for empty input. See each stage's docstring for how it handles
nulls, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm import recipe
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import unique_column_name
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.recipe import read_corpus_table
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize_and_clean_up


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality classifier score is at or above the threshold.

    Duplicate rows are kept or dropped together, and null text is scored as an empty string.
    If there are no labelled documents, all rows are kept.
    """
    model = recipe.train_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score() >= recipe.MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group with the smallest doc_id (nulls last).

    Null and blank texts are never treated as near duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows that contain a benchmark n-gram, including duplicates. Null and blank texts are kept."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), recipe.BENCHMARK_NGRAM_SIZE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of the word count matches its weight.

    Each document is sampled at most three times. Null is treated as a source.
    """
    return mix_sources(docs, recipe.SOURCE_WEIGHTS)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a `shard` and a unique `slot`, overwriting those columns if present."""
    assignment_col = unique_column_name(docs, "placement")
    assigned_df = assign_shards(
        docs, recipe.SHARD_DIMENSIONS, recipe.NUM_SHARDS, name=assignment_col
    )
    return assigned_df.withColumns(
        {name: col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(assignment_col)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for one Parquet file per shard")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.tables), arguments.out, "shard", "slot")
