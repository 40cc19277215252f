"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from loadwright.plans import landed
from loadwright.streaming import loads, silence
from loadwright.sql import oracle_statements
from tests.frames import compare

STATEMENTS = oracle_statements()


def query(name):
    return next(getattr(m, name) for m in (landed, loads, silence) if hasattr(m, name))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, sf001, name):
    compare(query(name)(spark, sf001), sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    compare(query(name)(spark, odd_dir), odd_dir, STATEMENTS[name])
