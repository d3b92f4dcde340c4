from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    collect_and_verify,
    document,
    documents,
    junk,
    make_edge_case_documents,
    prose,
    tokenize,
)
from tests.rows import make_df
from tillhouse.sources.scratch import store


def write_corpus(
    spark, folder, docs: list[dict], labels: list[tuple], benchmark: list[tuple]
) -> str:
    make_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, tmp_path):
    question = prose(30, 900)
    clean = [document(n, prose(60 + n, n), f"s{n % 3}") for n in range(100, 220)]
    low_quality = [document(n, junk(n - 240, n)) for n in range(300, 360)]
    duplicates = [
        document(400, clean[0]["text"]),
        document(401, clean[1]["text"] + " Indeed."),
    ]
    contaminated = [document(500, f"{prose(50, 901)} {question} {prose(50, 902)}")]
    labels = [
        (row["doc_id"], int(row in clean)) for row in (clean + low_quality)[::2]
    ] + [(-n, 1) for n in range(1, 10)]
    folder = write_corpus(spark, tmp_path, [], labels, [(1, question), (None, None)])
    docs = documents(
        spark,
        clean + low_quality + duplicates + contaminated + make_edge_case_documents(),
    )
    results = []
    columns = docs.columns

    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, folder))
        results.append(collect_and_verify(docs))

    filtered, deduplicated, decontaminated = (
        [row for row in rows if (row["doc_id"] or 0) > 0] for rows in results[:3]
    )
    assert to_multiset(filtered) == to_multiset(clean + duplicates + contaminated)
    assert to_multiset(deduplicated) == to_multiset(
        clean + contaminated
    ) and to_multiset(decontaminated) == to_multiset(clean)
    mixed, sharded, word_counts = *results[3:], Counter()
    for row in mixed:
        word_counts[row["source"]] += len(tokenize(row["text"]))
    assert word_counts["s0"] > sum(
        len(tokenize(row["text"])) for row in clean if row["source"] == "s0"
    )
    assert to_multiset(sharded) == to_multiset(mixed) and len(
        {(row["shard"], row["slot"]) for row in sharded}
    ) == len(mixed)


def test_empty_tables_produce_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))

    assert result.collect() == [] and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
