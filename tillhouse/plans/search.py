"""Dashboard searches, as single lookups or in batch over a table of requests.

A request has a `request_id`, a `search_by` type and the raw `search_text`. Every request produces
one row, with nulls if there is no match. Each distinct search key is looked up once and the result
is joined back to its requests, so a frequently requested id does not cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim

from tillhouse.functions.text import ascii_upper, parse_customer_id
from tillhouse.operators.joins import join_back
from tillhouse.operators.substrings import with_min_substring_match
from tillhouse.plans.invoices import SUMMARY_COLUMNS
from tillhouse.sources.scratch import materialize

BY_CUSTOMER = "Customer ID"
BY_INVOICE = "Invoice ID"

_CUSTOMER_RESULT_COLUMNS = [
    "customer_id",
    "frequency",
    "total_revenue",
    "average_basket_value",
    "recency_days",
]


def find_customer(customers: DataFrame, text: str) -> DataFrame:
    """Return the full record for this customer id, if any. The filter is pushed down to the file scan."""
    return customers.filter(col("customer_id") == parse_numeric_id(lit(text)))


def find_invoice(invoices: DataFrame, text: str) -> DataFrame:
    """Return the full invoice document whose id exactly matches `text`, if any."""
    return invoices.filter(col("invoice_id") == text)


def find_containing(mart: DataFrame, key: str, text: str) -> DataFrame:
    """Return the first record, in string order of `key`, whose key contains `text`.

    Matching ignores ASCII case and spaces around `text`.
    """
    identifier = col(key).cast("string")
    return (
        mart.filter(ascii_upper(identifier).contains(_normalize_search_text(lit(text))))
        .orderBy(identifier)
        .limit(1)
    )


def lookup_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Look up customers by numeric id."""
    customer_id = parse_numeric_id(col("search_text"))
    return _lookup(
        requests,
        BY_CUSTOMER,
        customer_id,
        customers.select(*_CUSTOMER_RESULT_COLUMNS),
        "customer_id",
    )


def lookup_invoices(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Look up invoices whose id exactly matches the search text."""
    return _lookup(
        requests,
        BY_INVOICE,
        col("search_text"),
        invoices.select(*SUMMARY_COLUMNS),
        "invoice_id",
    )


def requested_customer_ids(requests: DataFrame) -> DataFrame:
    """Return each distinct requested `customer_id` with its lowest `request_id`."""
    return _first_request_per_key(
        requests, BY_CUSTOMER, parse_numeric_id(col("search_text")).alias("customer_id")
    )


def requested_invoice_ids(requests: DataFrame) -> DataFrame:
    """Return each distinct requested `invoice_id` with its lowest `request_id`."""
    return _first_request_per_key(
        requests, BY_INVOICE, col("search_text").alias("invoice_id")
    )


def search_id_substrings(
    requests: DataFrame, customers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """For each request, find the first id in string order that contains the search text.

    Matching ignores ASCII case and spaces around the search text.
    """

    def select_ids(scope: str, mart: DataFrame, key: str) -> DataFrame:
        identifier = col(key).cast("string")
        return mart.select(
            lit(scope).alias("scope"),
            ascii_upper(identifier).alias("text"),
            identifier.alias("id"),
        )

    join_keys = ["scope", "fragment"]
    normalized_requests = requests.select(
        "request_id",
        col("search_by").alias("scope"),
        _normalize_search_text(col("search_text")).alias("fragment"),
    )
    distinct_searches = materialize(
        normalized_requests.groupBy(*join_keys).agg(count("*").alias("weight"))
    )
    candidates = select_ids(BY_CUSTOMER, customers, "customer_id").union(
        select_ids(BY_INVOICE, invoices, "invoice_id")
    )
    matches = with_min_substring_match(distinct_searches, candidates)
    return join_back(normalized_requests, matches, join_keys).select(
        "request_id", col("id").alias("matched_id")
    )


def _first_request_per_key(requests: DataFrame, scope: str, key: Column) -> DataFrame:
    scoped_requests = requests.filter(col("search_by") == scope)
    return (
        scoped_requests.groupBy(key)
        .agg(F.min("request_id").alias("request_id"))
        .dropna()
    )


def parse_numeric_id(text: Column) -> Column:
    """Parse a numeric id, ignoring surrounding spaces, leading zeros and a trailing '.0'."""
    return parse_customer_id(trim(text), digits="[0-9]{1,18}")


def _normalize_search_text(text: Column) -> Column:
    return ascii_upper(trim(text))


def _lookup(
    requests: DataFrame, scope: str, search_key: Column, mart: DataFrame, mart_key: str
) -> DataFrame:
    scoped_requests = requests.filter(col("search_by") == scope).select(
        "request_id", search_key.alias("wanted")
    )
    distinct_searches = scoped_requests.groupBy("wanted").agg(
        count("*").alias("weight")
    )
    matches = distinct_searches.join(mart, col("wanted") == col(mart_key), "left")
    return join_back(scoped_requests, matches, ["wanted"]).drop("wanted")
