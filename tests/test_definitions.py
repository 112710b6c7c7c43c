"""Test each built-in query against its DuckDB definition on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerspark.definitions import load_definition, get_definition_path
from ledgerspark.ready_made import discover_queries
from tests.compare import assert_tables_equal, run_sql
from tests.conftest import LARGE_DATA_CONF

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if get_definition_path(query).exists()
]

CONF_BY_DATASET = {
    "small_dir": {},
    "awkward_dir": {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    },
    "empty_dir": {},
}

# These queries register views under the same names, so they must not run concurrently.
QUERIES_WITH_VIEWS = {
    "job_full_refresh",
    "job_stated_grain_refresh",
    "job_tested_refresh",
    "job_gold_build",
    "staging_views",
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def outcomes(request, spark):
    """Map query names to (Spark, DuckDB) result futures, run concurrently as small jobs mostly wait."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in CONF_BY_DATASET[request.param].items():
        session.conf.set(key, value)

    def run_query(name):
        query = QUERIES[name]
        return query(session, data_dir).toArrow(), run_sql(
            load_definition(query), data_dir
        )

    with ThreadPoolExecutor(5) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        return {
            name: (serial_pool if name in QUERIES_WITH_VIEWS else parallel_pool).submit(
                run_query, name
            )
            for name in QUERIES_WITH_DEFINITIONS
        }


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(outcomes, name):
    assert_tables_equal(*outcomes[name].result())


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(QUERIES_WITH_DEFINITIONS)))
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
