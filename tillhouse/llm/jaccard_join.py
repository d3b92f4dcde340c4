"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering. Identical shingle sets are deduplicated. Shingles of rare words sort first, and
   only each set's prefix is shuffled. The prefix is longer than the standard one, so matching sets
   must share many prefix shingles instead of one (Wang, Li and Feng, SIGMOD 2012). Exact counts then
   prune most sets, because they share too few shingles with all other sets combined.
2. Clustering. The remaining sets are grouped into families by their longest posting list, which
   co-locates near-duplicates. In a large family, the sets close to the consensus centroid form a
   clique: they all match by the triangle inequality, so their links are counted without comparison.
   When only groups are needed, all sets that match the medoid are merged the same way. Sets with too
   many unique shingles, such as pages generated from one template, also skip comparison.
3. Verification. Families that share enough rare shingles are compared in tiles of two bounded blocks,
   each joined with set-relation skipping (see `set_relations`). A pair of sets is compared in at most
   one tile, which returns a link count and one spanning edge per set instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import (
    distinct_texts,
    unique_column_name,
    skew_join,
    sum_vectors,
)
from tillhouse.llm.set_relations import SetBlock, ceil_multiply, find_similar_sets
from tillhouse.llm.texts import Texts, map_texts, slices, text_bytes, text_digest
from tillhouse.operators.components import connected_components
from tillhouse.sources.scratch import store, materialize_and_clean_up

# Target block size in shingles, or in sets when the sets are small.
BLOCK_SHINGLES = 2**18
BLOCK_SETS = 512
# Extra prefix length, as a multiple of the standard length. Higher values prune more sets but shuffle more data.
PREFIX_SURPLUS = 1

_WORD_COUNTERS = 2**18
_SUMMARY = "struct<size:long,needed:long,checksum:struct<low:long,high:long>,prefix:array<long>>"


@dataclass(frozen=True)
class _Shingler:
    """Converts texts to sorted sets of 63-bit shingle tokens, with rare shingles first.

    A token's high bits encode the frequency of the shingle's words, and its low 56 bits hold the
    shingle's hash. The ordering affects only how much the filters prune, never the result.
    """

    width: int
    threshold: Fraction
    commonness: Broadcast

    def sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token sets and the size of each set."""
        texts = texts.lower()
        words = texts.words()
        hashes = texts.hashes(words.starts, words.stops)
        word_freqs = self.commonness.value[hashes & np.uint64(_WORD_COUNTERS - 1)]
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - self.width + 1, 1), 0
        )
        # Pad each text with blank words so that a text shorter than the width still yields one shingle.
        padded_starts = arrays.lengths_to_offsets(words.counts + self.width)
        positions = arrays.concat_ranges(padded_starts[:-1], words.counts)
        length = padded_starts[-1]
        padded_hashes = np.zeros(length + self.width, np.uint64)
        padded_freqs = np.zeros(length + self.width, np.int32)
        padded_hashes[positions], padded_freqs[positions] = hashes, word_freqs
        shingles = np.zeros(length, np.uint64)
        freq_sums = np.zeros(length, np.int32)
        for shift in range(self.width):
            shingles = (
                shingles * np.uint64(0x9E3779B97F4A7C15)
                + padded_hashes[shift : shift + length]
            )
            freq_sums += padded_freqs[shift : shift + length]
        tokens = (freq_sums // self.width).astype(np.int64) << 56 | (
            arrays.mix(shingles) >> 8
        ).view(np.int64)
        sets = [
            arrays.sorted_distinct(tokens[start : start + count])
            for start, count in zip(padded_starts, counts)
        ]
        return np.concatenate(sets), np.array([len(token_set) for token_set in sets])

    def tokens(self, texts: Texts) -> pa.Array:
        tokens, sizes = self.sets(texts)
        return arrays.lists(sizes, tokens)

    def summaries(self, texts: Texts) -> pa.Array:
        """Return each set's `size`, `checksum`, `prefix` and the minimum prefix overlap `needed` for a match."""
        tokens, sizes = self.sets(texts)
        min_overlaps = ceil_multiply(sizes, self.threshold)
        needed = np.minimum(
            min_overlaps,
            ceil_multiply(min_overlaps, PREFIX_SURPLUS * (1 / self.threshold - 1)) + 4,
        )
        offsets = arrays.lengths_to_offsets(sizes)
        prefix_lengths = sizes - min_overlaps + needed
        low, high = (
            np.diff(arrays.lengths_to_offsets(v)[offsets])
            for v in (tokens, arrays.mix(tokens).view(np.int64))
        )
        prefixes = arrays.lists(
            prefix_lengths, tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
        )
        return arrays.make_struct_array(
            size=sizes,
            needed=needed,
            checksum=arrays.make_struct_array(low=low, high=high),
            prefix=prefixes,
        )


def compute_similarity_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document: `doc_id`, text `digest`, `n_shingles`, `component_id` and `n_links`.

    Each document is represented by its distinct shingles of `shingle_words` words, with ASCII letters
    lowercased. A shorter document yields a single shingle. Two documents are linked if their Jaccard
    similarity is greater than or equal to `threshold`. `component_id` is the smallest doc_id in the
    connected component.

    Null, empty and blank texts have no links. Duplicate rows are linked to each other. A null doc_id
    is used as `component_id` only if the component has no other id. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    return materialize_and_clean_up(
        partial(_assign_groups, count_links=True), docs, shingle_words, threshold
    ).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group defined by `compute_similarity_groups`.

    All columns are preserved. Null ids sort last, and ties are broken by text digest. Rows with the
    same id and text are deduplicated.
    """
    groups = materialize_and_clean_up(
        partial(_assign_groups, count_links=False), docs, shingle_words, threshold
    )
    doc_key = struct("doc_id", "digest")
    first_key = min_by(doc_key, struct(col("doc_id").isNull(), "doc_id", "digest"))
    key_col = unique_column_name(docs, "identity")
    row_num_col = unique_column_name(docs, "copy")
    retained_keys = (
        groups.groupBy("group", when(col("group").isNull(), doc_key))
        .agg(first_key.alias(key_col))
        .select(key_col)
    )

    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", text_digest().alias("digest"))
    )
    scalar_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in docs.dtypes
        if "<" not in dtype and dtype != "variant"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(*scalar_cols))
    deduplicated = keyed_docs.withColumn(
        row_num_col, row_number().over(dedup_window)
    ).filter(col(row_num_col) == 1)
    return deduplicated.join(retained_keys.hint("merge"), key_col, "left_semi").drop(
        key_col, row_num_col
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Compute the similarity groups, with a `group` label that is independent of doc_id and null for empty sets."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold lies above 0 and up to 1"
        )
    shingler = _Shingler(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        _broadcast_word_frequencies(docs),
    )
    summary = map_texts(shingler.summaries, _SUMMARY).alias("summary")
    doc_summaries = store(
        docs.select("doc_id", text_digest().alias("digest"), summary).select(
            "doc_id", "digest", "summary.*"
        )
    )
    distinct_sets = (
        doc_summaries.filter("size > 0")
        .groupBy("checksum", "size", "needed")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("digest").alias("digest"),
            first("prefix").alias("prefix"),
        )
    )
    sets = store(distinct_sets.withColumn("set_id", monotonically_increasing_id()))

    with_text = _select_candidates(sets).join(
        distinct_texts(docs).hint("merge"), "digest"
    )
    candidates = store(
        with_text.withColumn("tokens", map_texts(shingler.tokens, "array<long>")).drop(
            "text", "digest"
        )
    )
    members = _with_families(candidates, shingler.threshold, count_links)
    tiles = _tiles(
        members, _find_candidate_partners(members, shingler.threshold), candidates
    )
    verified_links = tiles.mapInArrow(
        partial(_join_tiles, shingler.threshold), "set_id long, root long, links long"
    )
    inferred_links = members.filter("family.is_joined").select(
        "set_id", "family.root", col("documents") - col("copies")
    )
    links = store(verified_links.union(inferred_links))

    with_components = skew_join(
        doc_summaries.drop("prefix"),
        _compute_components(sets, links),
        ["checksum", "size"],
        "left",
    )
    groups = with_components.select(
        "doc_id",
        "digest",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "group",
    )
    return groups if count_links else groups.drop("n_links")


def _broadcast_word_frequencies(docs: DataFrame) -> Broadcast:
    """Broadcast a fixed-size lookup table from word hash to corpus frequency, log-scaled to 0-127."""

    def count_words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in slices(batch[0]):
            words = texts.words()
            buckets = texts.lower().hashes(words.starts, words.stops).view(np.int64) & (
                _WORD_COUNTERS - 1
            )
            yield np.bincount(buckets, minlength=_WORD_COUNTERS)

    log_counts = np.log1p(
        sum_vectors(docs.select(text_bytes()), count_words, _WORD_COUNTERS)
    )
    return docs.sparkSession.sparkContext.broadcast(
        (127 * log_counts / max(log_counts.max(), 1)).astype(np.uint8)
    )


def _select_candidates(sets: DataFrame) -> DataFrame:
    """Return the sets that pass the prefix filter, with a blocking key in `home`.

    The key is derived from a set's longest posting list and its size. `rare` holds the shared prefix
    tokens left after dropping as many of the most frequent as possible while still guaranteeing an
    overlap of `quorum` tokens with any match.
    """
    postings = sets.select("set_id", explode("prefix").alias("token"))
    token_counts = store(
        postings.groupBy("token").agg(F.count("*").alias("listed")).filter("listed > 1")
    )
    rarest_first = sort_array(collect_list(struct("listed", "token")))["token"].alias(
        "tokens"
    )
    shared_tokens = (
        postings.join(token_counts.hint("merge"), "token")
        .groupBy("set_id")
        .agg(rarest_first)
    )
    surplus = F.size("tokens") - col("needed")
    min_overlap = ceil(col("needed") / 3)
    return store(
        shared_tokens.join(sets.hint("merge"), "set_id")
        .filter(surplus >= 0)
        .select(
            "set_id",
            "size",
            "copies",
            "digest",
            xxhash64(element_at("tokens", -1), floor(log2("size") * 2)).alias("home"),
            min_overlap.alias("quorum"),
            F.slice("tokens", 1, (surplus + min_overlap).cast("int")).alias("rare"),
        )
    )


def _with_families(
    candidates: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Add each set's `family`, the family's document count (`documents`) and a match size bound (`widest`).

    A `home` bucket is large if it spans more than one block. `widest` is the maximum size of a matching
    set in any large bucket. `family` holds the smallest set id (`root`), the number of `blocks`, the
    minimum pruning level (`remoteness`), and whether its sets are merged without comparison (`is_joined`).
    """
    n_blocks = ceil(
        greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)
    ).alias("blocks")
    large_buckets = (
        candidates.groupBy("home")
        .agg(n_blocks, F.count("*").alias("sets"))
        .filter("blocks > 1")
    )
    large_bucket_sets = skew_join(candidates, large_buckets, ["home"])
    grouped_tokens = large_bucket_sets.withColumn("token", explode("tokens")).groupBy(
        "home", "sets", "token"
    )
    token_counts = store(
        grouped_tokens.agg(F.count("*").alias("votes"), F.min("set_id").alias("set_id"))
    )

    centres = _compute_consensus_centroids(token_counts)
    min_similarity = (1 + threshold) / 2
    if not count_links:
        centres = _select_medoids(candidates, centres)
        min_similarity = threshold
    members = _with_pruning_level(
        _assign_cluster_centres(candidates, store(centres), min_similarity),
        token_counts,
        threshold,
    )
    family_key = coalesce("centre", xxhash64("home", "remoteness"))
    members = store(
        members.withColumns(
            {"is_joined": isnotnull("centre"), "name": family_key}
        ).drop("home", "centre")
    )
    family = struct(
        F.min("set_id").alias("root"),
        n_blocks,
        F.min("remoteness").alias("remoteness"),
        "is_joined",
    )
    families = members.groupBy("is_joined", "name").agg(
        family.alias("family"), F.sum("copies").alias("documents")
    )
    return store(skew_join(members, families, ["is_joined", "name"]))


def _compute_consensus_centroids(token_counts: DataFrame) -> DataFrame:
    """Return each large bucket's `centre` (the tokens in a majority of its sets) and its `leader` bucket.

    Near-duplicates whose edits affect their group's longest posting list land in other buckets. Those
    buckets take the largest bucket with the same majority tokens as their leader. Otherwise, every
    near-duplicate would be compared with a fraction of all the others.
    """
    majority_tokens = token_counts.filter("2 * votes > sets")
    leaders = majority_tokens.groupBy("token").agg(
        F.max(struct("sets", "home"))["home"].alias("leader")
    )
    return (
        skew_join(majority_tokens, leaders, ["token"])
        .groupBy("home")
        .agg(
            mode("leader", deterministic=True).alias("leader"),
            collect_list("token").alias("centre"),
        )
    )


def _select_medoids(candidates: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace each centroid with the most similar set in its bucket."""
    overlap, union = _intersection_and_union_sizes(col("tokens"), col("centre"))
    medoid = max_by("tokens", struct(overlap / union, "set_id")).alias("centre")
    return (
        skew_join(candidates, centroids, ["home"]).groupBy("home", "leader").agg(medoid)
    )


def _assign_cluster_centres(
    candidates: DataFrame, centres: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Assign sets to cluster centres, and flag the sets in large buckets as `in_crowd`.

    `centre` is the key of the bucket whose centre the set matches with at least `min_similarity`,
    or null if there is none. The leader bucket takes precedence over the set's own.
    """

    def bucket_if_similar(centre_col: str, bucket_col: str) -> Column:
        overlap, union = _intersection_and_union_sizes(col("tokens"), col(centre_col))
        return when(
            overlap * min_similarity.denominator >= union * min_similarity.numerator,
            col(bucket_col),
        )

    with_leaders = skew_join(
        centres, centres.selectExpr("home AS leader", "centre AS leading"), ["leader"]
    )
    centre = coalesce(
        bucket_if_similar("leading", "leader"), bucket_if_similar("centre", "home")
    )
    with_centres = skew_join(candidates, with_leaders, ["home"], "left").withColumn(
        "in_crowd", isnotnull("leader")
    )
    return with_centres.withColumn("centre", centre).drop("tokens", "leader", "leading")


def _with_pruning_level(
    members: DataFrame, token_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Bound each set's possible matches in the large buckets, using the tokens that are unique to it there.

    The pruning level `remoteness` is 2 if no set can match, 1 if only smaller sets can, and 0
    otherwise. Two sets therefore never match if their levels sum to 2 or more. `remoteness` and
    `widest` are null for sets outside the large buckets.
    """
    token_totals = token_counts.groupBy("token").agg(
        F.sum("votes").alias("votes"), F.min("set_id").alias("set_id")
    )
    unique_counts = (
        token_totals.filter("votes = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    size, (numerator, denominator) = col("size"), threshold.as_integer_ratio()
    n_shared = when(col("in_crowd"), size - coalesce("private", lit(0)))
    max_match_size = (
        call_function("div", n_shared * (numerator + denominator), lit(numerator))
        - size
    )
    pruning_level = (max_match_size < size).cast("int") + (
        n_shared * denominator < size * numerator
    ).cast("int")
    with_counts = members.join(unique_counts.hint("merge"), "set_id", "left")
    return with_counts.withColumns(
        {"widest": max_match_size, "remoteness": pruning_level}
    ).drop("in_crowd", "private")


def _intersection_and_union_sizes(
    tokens: Column, other: Column
) -> tuple[Column, Column]:
    overlap = array_size(array_intersect(tokens, other)).cast("long")
    return overlap, array_size(tokens) - overlap + array_size(other)


def _find_candidate_partners(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each family's `partners`: the families that may contain matching sets, possibly including itself."""
    postings = members.withColumn("token", explode("rare")).groupBy("token", "family")
    size_aggs = (
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("widest").alias("widest"),
    )
    posting_stats = store(
        postings.agg(
            *size_aggs, F.min("quorum").alias("quorum"), F.count("*").alias("sets")
        )
    )
    sizes_compatible = (
        least("l.largest", "r.largest") * threshold.denominator
        >= greatest("l.smallest", "r.smallest") * threshold.numerator
    )
    level_sum = col("l.family.remoteness") + col("r.family.remoteness")
    within_bounds = level_sum.isNull() | (level_sum < 2) & expr(
        "l.widest >= r.smallest AND r.widest >= l.smallest"
    )
    needs_comparison = (col("l.family.root") != col("r.family.root")) | (
        col("l.sets") > 1
    ) & ~col("l.family.is_joined")
    return (
        posting_stats.alias("l")
        .join(
            posting_stats.hint("merge").alias("r"),
            (col("l.token") == col("r.token"))
            & sizes_compatible
            & within_bounds
            & needs_comparison,
        )
        .groupBy("l.family", col("r.family").alias("partner"))
        .agg(
            (F.count("*") >= F.min(greatest("l.quorum", "r.quorum"))).alias("may_link")
        )
        .filter("may_link")
        .groupBy("family")
        .agg(collect_list("partner").alias("partners"))
    )


def _tiles(members: DataFrame, partners: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate each set's tokens to every tile (block pair) of its block, partitioned and sorted by `tile`."""
    set_partners = skew_join(members, partners, ["family"]).select(
        "set_id", "family", "partners"
    )
    replicated = candidates.join(set_partners.hint("merge"), "set_id").withColumn(
        "partner", explode("partners")
    )
    replicated = replicated.withColumn(
        "block", explode(sequence(lit(0), col("partner.blocks") - 1))
    )
    own_block = struct(
        "family.root", pmod(xxhash64("set_id"), col("family.blocks")).alias("block")
    )
    partner_block = struct("partner.root", "block")
    tile = xxhash64(
        least(own_block, partner_block), greatest(own_block, partner_block)
    ).alias("tile")
    probe_flags = (own_block <= partner_block).alias("probes"), (
        own_block >= partner_block
    ).alias("is_probed")
    partitioned = replicated.select(
        tile, *probe_flags, "set_id", "copies", "tokens"
    ).repartition("tile")
    return partitioned.sortWithinPartitions("tile", "set_id")


def _join_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "tile", 256):
        boundaries = np.append(
            np.flatnonzero(arrays.run_start_mask(batch["tile"].to_numpy())), len(batch)
        )
        yield pa.concat_batches(
            [
                _join_tile(batch[start:stop], threshold)
                for start, stop in pairwise(boundaries)
            ]
        )


def _join_tile(tile: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Return the linked document count and the component root for each set with a match in the tile."""
    set_ids, copies, is_probe, is_target = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("set_id", "copies", "probes", "is_probed")
    )
    sets = SetBlock(
        tile["tokens"].flatten().to_numpy(), arrays.list_lengths(tile["tokens"])
    )
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    for probe, similar in find_similar_sets(sets, np.flatnonzero(is_probe), threshold):
        matches = similar[is_target[similar] & (similar != probe)]
        link_counts[probe] += copies[matches].sum()
        link_counts[matches[~is_probe[matches]]] += copies[probe]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[matches]] = merge_mask[roots[probe]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    linked = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "set_id": set_ids[linked],
            "root": set_ids[roots[linked]],
            "links": link_counts[linked],
        }
    )


def _compute_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's connected component (`group`), that component's smallest doc_id, and links per document."""
    components = connected_components(
        links.select("set_id", "root"), join=skew_join
    ).toDF("set_id", "group")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled = sets.join(components.hint("merge"), "set_id", "left").join(
        link_counts.hint("merge"), "set_id", "left"
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    group = coalesce("group", "set_id").alias("group")
    labelled = store(labelled.select("checksum", "size", "first_id", n_links, group))
    component_ids = labelled.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(labelled.drop("first_id"), component_ids, ["group"])
