"""Compare each query with its SQL equivalent, where its package's ``sql`` module defines one."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

PACKAGES = ("cleaning", "history", "matching", "plans", "quality", "reports", "star")


def _iter_query_sql_pairs():
    for package in PACKAGES:
        queries, sql = (
            import_module(f"wattshed.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in vars(queries).items():
            if getattr(query, "__module__", None) == queries.__name__ and hasattr(
                sql, name.upper()
            ):
                yield pytest.param(query, getattr(sql, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(_iter_query_sql_pairs()))
def test_query_matches_sql_equivalent(spark, data, query, sql):
    assert_matches_sql(query(spark, data), sql, data)
