"""Check that every query with reference SQL returns exactly what DuckDB computes from that SQL."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_same_table, run_sql
from tests.sizes import LARGE_DATA_CONF, lower_size_limits
from tillhouse.queries.catalog import all_queries, get_query_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}

# Queries that choose their execution plan based on measured data sizes.
SIZE_DEPENDENT_QUERIES = [
    "basket_by_country",
    "batch_monitor_alerts",
    "cancellation_matching",
    "dim_customers_refresh",
    "dim_products_refresh",
    "document_audit",
    "fact_invoices_upsert",
    "gold_features",
    "lookup_invoice",
    "monthly_batch_features",
    "monthly_batch_load",
    "popularity_join_by_code",
    "product_pairs",
    "search_ids_contains",
    "silver_merge",
    "snapshot_except",
]


def run_selected(
    request, data_dir: str, spark_conf: dict[str, str]
) -> Callable[[str], None]:
    """Run the queries for a class's selected tests concurrently and return a function that checks one result by name.

    On tables this small, query planning dominates the runtime, so concurrent queries make good use of the cores.
    """
    spark = request.getfixturevalue("spark")

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return QUERIES_WITH_SQL[name](session, data_dir).toArrow()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
    return lambda name: assert_same_table(
        futures[name].result(), run_sql(data_dir, get_query_sql(QUERIES_WITH_SQL[name]))
    )


class TestUsualTables:
    @pytest.fixture(scope="class")
    @classmethod
    def assert_as_stated(cls, request, small_tables):
        return run_selected(request, small_tables, {})

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, assert_as_stated, name):
        assert_as_stated(name)


class TestOddRowsInAZoneWithDaylightSaving:
    @pytest.fixture(scope="class")
    @classmethod
    def assert_as_stated(cls, request, odd_tables):
        return run_selected(
            request, odd_tables, {"spark.sql.session.timeZone": "Europe/Berlin"}
        )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, assert_as_stated, name):
        assert_as_stated(name)


class TestHotKeysInDataTooLargeToBroadcast:
    @pytest.fixture(scope="class")
    @classmethod
    def assert_as_stated(cls, request, odd_tables):
        with pytest.MonkeyPatch.context() as monkeypatch:
            lower_size_limits(monkeypatch)
            return run_selected(request, odd_tables, LARGE_DATA_CONF)

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_query(self, assert_as_stated, name):
        assert_as_stated(name)
