"""Multi-pattern substring search implemented as an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, length, lit, sequence, when

from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.placement import repartition_for_compute


def with_min_substring_match(fragments: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each distinct (scope, fragment), add the minimum `id` in that scope whose `text` contains the fragment.

    `candidates` has the columns scope, text and id. Unmatched fragments get a null id.

    To avoid comparing every fragment with every candidate, each text is exploded into character
    n-grams of the fragment lengths, which are joined to the fragments. The cost therefore scales with
    the sum of the input sizes. This suits short strings such as identifiers: a text yields at most one
    n-gram per position and fragment length.
    """
    text = col("text")
    lengths = fragments.agg(collect_set(length("fragment"))).scalar()
    last_start = when(col("length") == 0, 1).otherwise(length(text) - col("length") + 1)
    ngrams = (
        repartition_for_compute(candidates, "text")
        .withColumn("lengths", lengths)
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length(text))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(
            "scope", text.substr(col("start"), col("length")).alias("fragment"), "id"
        )
    )
    join_keys = ["scope", "fragment"]
    min_ids = (
        prefilter_by_keys(ngrams, fragments, join_keys)
        .groupBy(*join_keys)
        .agg(F.min("id").alias("id"))
    )
    return fragments.join(min_ids, join_keys, "left")
