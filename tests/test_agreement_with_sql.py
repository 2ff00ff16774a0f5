"""Test that every built-in query with reference SQL returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from proofbox.analytics import summaries
from proofbox.models import sql as models_sql
from proofbox.models.lineage import MODELS_ON_FACT, read_models
from tests.examples import AS_OF
from tests.support import assert_matches_sql, with_sample_dates


def pair_queries_with_sql(query_module, sql_module):
    """Map each query function to its ``<NAME>_SQL`` constant, skipping queries without one."""
    return {
        query: getattr(sql_module, f"{name.upper()}_SQL")
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if query.__module__ == query_module.__name__
        and hasattr(sql_module, f"{name.upper()}_SQL")
    }


def load_query_sql_pairs(package):
    return pair_queries_with_sql(
        *[import_module(f"proofbox.{package}.{m}") for m in ("queries", "sql")]
    )


BUILDS = load_query_sql_pairs("plans")
QUERIES = pair_queries_with_sql(summaries, summaries)
for _package in ("sources", "models", "quality", "analytics", "failures", "repairs"):
    QUERIES |= load_query_sql_pairs(_package)


def compare(dataset, query, statement):
    spark, location = dataset
    assert_matches_sql(with_sample_dates(query)(spark, location), statement, location)


@pytest.fixture(scope="module")
def comparisons(dataset):
    """Run the comparisons concurrently, since queries on tables this small leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(compare, dataset, query, QUERIES[query])
            for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("name", [mart.name for mart in MODELS_ON_FACT])
def test_mart_built_from_fact_table_matches_sql(dataset, name):
    """Cover the build path via the fact table; the standalone mart query reads silver directly."""
    spark, location = dataset
    (mart_df,) = read_models(spark, location, name, as_of=AS_OF)
    assert_matches_sql(mart_df, getattr(models_sql, f"{name.upper()}_SQL"), location)
