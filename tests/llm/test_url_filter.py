import numpy as np
from pyspark.sql.functions import col, struct, xxhash64

from tests.compare import physical_plan
from tests.llm.corpus import collect_and_verify, with_conflicting_columns
from tests.rows import make_df
from tillhouse.llm import bloom_cascade
from tillhouse.llm.bloom_cascade import build_cascade, is_member, with_matched_keys
from tillhouse.llm.recipe import URL_RULES
from tillhouse.llm.url_filter import classify_urls

RULES_SCHEMA = "verdict string, host string, path string"
# Each case is (url, host, path, rule, verdict). All URLs are fictitious.
CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    (
        "HTTP://Blog.EXAMPLE.com/en/A?q=/es/",
        "blog.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/#x",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://net/es/", "net", "/es/", "net/es/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("x://É.net?u=http://b.net/fr/", "É.net", "", None, "allow"),
    ("http://spam.com/", "spam.com", "/", "com/", "allow"),
    ("http://spam.com", "spam.com", "", None, "block"),
    ("http://www.spam.org/a\nb", "www.spam.org", "/a\nb", None, "block"),
    ("http://nospam.org/", "nospam.org", "/", None, "allow"),
    ("http://tie.org/a", "tie.org", "/a", "tie.org/a", "block"),
    ("http://whole.org", "whole.org", "", "whole.org", "block"),
    (
        f"http://{'a.' * 50_000}net/fr/",
        f"{'a.' * 50_000}net",
        "/fr/",
        "net/fr/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_rule_takes_precedence_with_blocklist_fallback(spark):
    edge_case_rules = [
        ("allow", "tie.org", "/a"),
        ("block", "TIE.org", "a"),
        ("block", "whole.org", None),
    ]
    rules = make_df(
        spark,
        [*URL_RULES * 2, *edge_case_rules, ("block", None, "/"), (None, "org", "/")],
        RULES_SCHEMA,
    )
    blocklist = make_df(
        spark,
        [("Spam.org",), ("spam.com",), ("spam.com",), (None,), ("",)],
        "host string",
    )
    pages = with_conflicting_columns(
        make_df(
            spark,
            [(case[0], "old") for case in CASES * 2],
            "url string, verdict string",
        )
    )

    classified_df = classify_urls(pages, rules, blocklist)

    actual = [
        tuple(row[column] for column in ("url", "host", "path", "rule", "verdict"))
        for row in collect_and_verify(classified_df)
    ]
    assert sorted(actual, key=repr) == sorted(CASES * 2, key=repr)
    assert "Join" not in physical_plan(
        classified_df
    ) and "Exchange" not in physical_plan(classified_df)


def test_bloom_cascade_is_exact_and_compact(spark):
    hash_col = struct(xxhash64("id").alias("low"), col("id").alias("high")).alias(
        "hash"
    )
    universe = spark.range(200_000).select(
        hash_col, (col("id") % 10 == 0).alias("is_listed")
    )

    levels = build_cascade(universe)
    keys = universe.toArrow()

    assert len(levels) > 2 and sum(bitset.nbytes for bitset, _ in levels) < 2 * 20_000
    np.testing.assert_array_equal(
        is_member(levels, keys["hash"].combine_chunks()), keys["is_listed"]
    )


def test_large_key_list_is_split_across_cascades(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "KEYS_PER_CASCADE", 60)
    df = spark.range(300).selectExpr("id", "array(string(id), NULL, 'hot') AS keys")

    actual = with_matched_keys(
        df, "keys", spark.range(0, 900, 3).selectExpr("string(id)"), "listed"
    ).collect()

    assert {row.id: row.listed for row in actual} == {
        n: [] if n % 3 else [str(n)] for n in range(300)
    }


def test_empty_tables(spark):
    rules = make_df(spark, [], RULES_SCHEMA)
    blocklist = make_df(spark, [], "host string")

    assert (
        classify_urls(
            make_df(spark, [("http://a.com/",)], "url string"), rules, blocklist
        )
        .first()
        .verdict
        == "allow"
    )
    assert (
        classify_urls(
            make_df(spark, [], "url string"),
            make_df(spark, URL_RULES, RULES_SCHEMA),
            blocklist,
        ).collect()
        == []
    )
