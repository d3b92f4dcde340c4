"""URL filtering against allow/block rules and blocklists of any size, using a Bloom filter cascade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from tillhouse.llm.bloom_cascade import with_matched_keys
from tillhouse.llm.frames import unique_column_name

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# One-character key prefixes that identify an entry's source list.
_ALLOW, _BLOCK, _LISTED = "a", "b", "l"


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `listed_host` and `verdict` for each `url`.

    `rules` has `verdict` (allow or block), `host` and `path`; `blocked_hosts` has `host`. Both kinds
    of entry match their host and all its subdomains, and a rule's path must also be a prefix of the
    URL's path. The longest matching rule applies, with ties broken by longer host, then block over allow.
    If no rule matches, `rule` is null and the URL is blocked if and only if it matches the blocklist.

    A null URL, or one without `://`, has an empty host and path, and is allowed. Entries without a
    host or a known verdict are ignored, and a rule without a path matches any path. Host matching is
    ASCII case-insensitive. Duplicate rows and entries do not affect verdicts, URLs may be of any length,
    and any of the three tables may be empty.
    """
    kind = when(col("verdict") == "allow", _ALLOW).when(
        col("verdict") == "block", _BLOCK
    )
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    entries_df = rules.select(
        kind.alias("kind"), _ascii_lower(col("host")).alias("host"), path.alias("path")
    )
    entries_df = entries_df.union(
        blocked_hosts.select(lit(_LISTED), _ascii_lower(col("host")), lit(""))
    )
    entries_df = entries_df.filter("kind IS NOT NULL AND host != ''")

    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)),
            "path": regexp_extract(url, _URL_PATTERN, 2),
        }
    )
    keys_col = unique_column_name(pages, "keys")
    matches_col = unique_column_name(pages, "fitting")
    keyed_df = parsed_df.withColumn(keys_col, _candidate_keys(entries_df))
    matched_df = with_matched_keys(
        keyed_df,
        keys_col,
        entries_df.select(concat("kind", "host", "path")),
        matches_col,
    )

    rule = _longest_match(matches_col, _ALLOW, _BLOCK)
    blocklist_match = _longest_match(matches_col, _LISTED)
    is_blocked = coalesce(rule["kind"] == _BLOCK, blocklist_match.isNotNull())
    verdict = when(is_blocked, "block").otherwise("allow")
    classified_df = matched_df.withColumns(
        {
            "rule": rule["entry"],
            "listed_host": blocklist_match["entry"],
            "verdict": verdict,
        }
    )
    return classified_df.drop(keys_col, matches_col)


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _candidate_keys(entries_df: DataFrame) -> Column:
    """Build a URL's lookup keys: one per distinct entry shape (kind, host label count, path length), not per entry."""
    label_count = size(split("host", r"\.")).alias("labels")
    path_length = length("path").alias("length")
    shapes_json = entries_df.agg(
        to_json(collect_set(struct("kind", label_count, path_length)))
    ).first()[0]

    def build_key(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return concat(shape["kind"], host_suffix, left("path", shape["length"]))

    return transform(
        from_json(lit(shapes_json), "array<struct<kind:string,labels:int,length:int>>"),
        build_key,
    )


def _longest_match(keys_col: str, *kinds: str) -> Column:
    """Return the `kind` and `entry` of the longest key of the given kinds, or null if there is none."""

    def build_sort_key(key: Column) -> Column:
        host_length = length(substring_index(key, "/", 1))
        kind = substring(key, 1, 1).alias("kind")
        entry = substr(key, lit(2)).alias("entry")
        return when(kind.isin(*kinds), struct(length(key), host_length, kind, entry))

    return array_max(transform(keys_col, build_sort_key))
