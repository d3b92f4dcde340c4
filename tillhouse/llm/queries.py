"""Predefined queries that each apply one corpus operator to a full table and return a result for every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat,
    crc32,
    flatten,
    length,
    lit,
    log2,
    nullif,
    sha2,
    size,
)

from tillhouse.llm import recipe
from tillhouse.llm.decontamination import mark_overlap
from tillhouse.llm.jaccard_join import compute_similarity_groups
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.ppm import fit_ppm
from tillhouse.llm.quality import with_quality_score
from tillhouse.llm.recipe import read_corpus_table
from tillhouse.llm.scoring import fit_unigrams, score_documents
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.suffix_dedup import remove_repeats
from tillhouse.llm.texts import text_bytes
from tillhouse.llm.url_filter import classify_urls

_LOWER_CASE_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and its total and altered notice counts."""
    notices = col("notices")
    unaltered = F.filter(notices, lambda notice: notice["status"] != "altered")
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        nullif(
            array_join(array_sort(array_distinct(unaltered["license"])), ","), lit("")
        ).alias("licenses"),
        _array_size(notices).alias("n_notices"),
        (_array_size(notices) - _array_size(unaltered)).alias("n_altered"),
        _array_size(flatten(concat(notices["missing"], notices["added"]))).alias(
            "n_differences"
        ),
        array_max(notices["saving"]).alias("best_saving"),
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, recipe.URL_RULES))}),
blocked AS (SELECT unnest({recipe.BLOCKED_HOSTS}) AS host),
urls AS (
    SELECT page_id, {_LOWER_CASE_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
fitted AS (
    SELECT *,
           (SELECT arg_max(r, length(r.host || r.path)) FROM rules r
            WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)) AS best,
           (SELECT arg_max(b.host, length(b.host)) FROM blocked b
            WHERE ends_with('.' || u.host, '.' || b.host)) AS listed_host
    FROM urls u)
SELECT page_id, host, path, best.host || best.path AS rule,
       coalesce(best.verdict, if(listed_host IS NULL, 'allow', 'block')) AS verdict, listed_host
FROM fitted
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL, with the matching rule or blocklist entry."""
    rules = spark.createDataFrame(
        recipe.URL_RULES, "verdict string, host string, path string"
    )
    blocklist = spark.createDataFrame(
        [(host,) for host in recipe.BLOCKED_HOSTS], "host string"
    )
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, blocklist
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "listed_host"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target word counts, and its sampled word count."""
    mix_plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), recipe.SOURCE_WEIGHTS
    )
    sampled_words = (col("mix.size") * col("mix.copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", sampled_words
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in duplicated 400-byte substrings, and a hash of the remaining text."""
    n_bytes = length(text_bytes()).cast("long")
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("repeats.kept")).alias("n_removed"),
        _array_size(col("repeats.spans")).alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
    )


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT s.doc_id, s.other FROM shared s JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = s.other
    WHERE 100 * s.n >= 90 * (a.n + b.n - s.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY sizes.doc_id, n
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at Jaccard similarity >= 0.9 on three-word shingles."""
    return compute_similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a unigram baseline, both trained on an 80% split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = recipe.in_fold(1, 5)
    unigram_model = fit_unigrams(docs.filter(~is_holdout))
    ppm_model = fit_ppm(docs.filter(~is_holdout))
    return score_documents(docs, words=unigram_model, ppm=ppm_model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("words.units").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(unigram_model.training_units()).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("ppm.log10").alias("score"),
        (-col("ppm.log10") * log2(lit(10)) / col("ppm.units")).alias("bits_per_byte"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of being high quality and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_quality_score(
        docs,
        recipe.train_quality_classifier(
            docs, read_corpus_table(spark, data_dir, "labels")
        ),
    ).select(
        "doc_id",
        recipe.is_quality_holdout().alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= recipe.MIN_QUALITY).cast("int").alias("predicted"),
    )


_WORDS_SQL = rf"regexp_extract_all({_LOWER_CASE_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS w, least(len(w), {recipe.BENCHMARK_NGRAM_SIZE}) AS n FROM benchmark),
phrases AS (
    SELECT item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM items WHERE n > 0),
places AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM docs),
ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND {recipe.BENCHMARK_NGRAM_SIZE - 1} FOLLOWING) AS w
    FROM places),
runs AS (SELECT doc_id, i, n, array_to_string(w[:n], ' ') AS phrase FROM ahead, (SELECT DISTINCT n FROM phrases)),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS i FROM runs JOIN phrases USING (n, phrase))
SELECT doc_id, len(w) AS n_words, count(DISTINCT i) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(i) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(w)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in 10-grams shared with benchmark items, and a hash of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_sort(col("overlap.items").cast("array<string>"))
    return mark_overlap(docs, benchmark, recipe.BENCHMARK_NGRAM_SIZE).select(
        "doc_id",
        "overlap.n_words",
        aggregate(
            "overlap.spans.n_words",
            lit(0).cast("long"),
            lambda acc, n_words: acc + n_words,
        ).alias("n_hit"),
        _array_size(item_ids).alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("overlap.spans") > 0).alias("contaminated"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, clustered by source, language and length."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_bytes())
    )
    balance_by = "bytes"
    return assign_shards(
        docs, recipe.SHARD_DIMENSIONS, recipe.NUM_SHARDS, balance_by
    ).select(
        "doc_id",
        "placement.size",
        "text_crc32",
        lit(balance_by).alias("law"),
        "placement.shard",
        "placement.slot",
        lit(None).cast("int").alias("grown_shard"),
        "placement.curve_index",
    )


def _array_size(values: Column) -> Column:
    return size(values).cast("long")
