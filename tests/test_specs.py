"""Tests that every query with an exact result matches its SQL spec run in DuckDB."""

import pytest

from catalytics.cli import QUERIES
from catalytics.specs import spec_sql
from tests.support import assert_matches_sql_spec

exact_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in QUERIES.items()
        if spec_sql(query)
    ],
)


@exact_queries
def test_matches_sql_spec_on_sample_data(spark, sample, query):
    assert_matches_sql_spec(spark, query, sample)


@exact_queries
def test_matches_sql_spec_on_edge_cases_across_partitions(
    spark, odd, as_on_a_cluster, query
):
    assert_matches_sql_spec(spark, query, odd)
