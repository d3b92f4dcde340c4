"""Tests for the predefined queries, run against the sample tables."""

import hashlib
import zlib

import pandas as pd
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import tokenize
from tillhouse.llm import queries


@pytest.fixture
def beside_documents(spark, small_tables):
    def run_and_join_documents(query) -> pd.DataFrame:
        docs = pd.read_parquet(f"{small_tables}/documents.parquet")
        result = query(spark, small_tables).toPandas()
        assert len(result) == len(docs)
        return result.merge(docs, on="doc_id", validate="1:1")

    return run_and_join_documents


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.similar_documents, queries.SIMILAR_DOCUMENTS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["urls", "similarity", "benchmark"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, sql):
    assert_matches_sql(query(spark, medium_tables), medium_tables, sql)


def test_reports_exactly_the_documents_with_license_notices(beside_documents):
    rows = beside_documents(queries.license_notices)

    assert rows.licenses.notna().any()
    assert (
        rows.licenses.notna() == rows.text.str.contains("icense|rights reserved")
    ).all()


def test_predicts_held_out_quality_labels(spark, medium_tables):
    rows = queries.quality_scores(spark, medium_tables).toPandas()
    labelled = rows[rows.held_out].merge(
        pd.read_parquet(f"{medium_tables}/labels.parquet")
    )

    assert (
        rows.held_out
        == [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id]
    ).all()
    assert (labelled.predicted == labelled.quality).mean() > 0.97


def test_held_out_bits_per_byte_is_low_but_above_training(beside_documents):
    rows = beside_documents(queries.language_model_scores)
    median_bits = rows.groupby("held_out").bits_per_byte.median()

    assert (rows.n_tokens == [len(tokenize(text)) + 1 for text in rows.text]).all()
    assert (rows.train_tokens == rows.n_tokens[~rows.held_out].sum()).all()
    assert median_bits[False] < median_bits[True] < 3.5


def test_each_source_is_within_one_document_of_target(beside_documents):
    rows = beside_documents(queries.source_mix)
    sources = rows.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )

    assert (
        sources.target.sum() == pytest.approx(rows["size"].sum())
        and (rows.taken <= 3 * rows["size"]).all()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()


def test_duplicates_are_fully_removed_and_unchanged_texts_keep_digest(beside_documents):
    rows = beside_documents(queries.repeated_substrings)
    duplicates = rows[rows.text.duplicated(keep=False) & (rows.n_bytes >= 400)]
    unchanged = rows[rows.n_spans == 0]

    assert (
        len(duplicates)
        and (duplicates.n_removed == duplicates.n_bytes).all()
        and len(unchanged) > len(rows) / 2
    )
    assert (
        unchanged.kept_sha256
        == [hashlib.sha256(text.encode()).hexdigest() for text in unchanged.text]
    ).all()


def test_slots_are_contiguous_in_forty_shards(beside_documents):
    rows = beside_documents(queries.hilbert_shards).sort_values(["shard", "slot"])

    assert (
        rows.shard.between(0, 39).all()
        and (rows.slot == rows.groupby("shard").cumcount()).all()
    )
    assert (rows.text_crc32 == [zlib.crc32(text.encode()) for text in rows.text]).all()
