"""Every query with a SQL statement of its result matches DuckDB on the same tables.

Run on the smallest scale and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from registry import sql_checked_queries

QUERIES = sql_checked_queries()


def _folders(data_root):
    found = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.fixture(scope="module")
def connections(data_root):
    return {folder: duck(folder) for folder in _folders(data_root)}


@pytest.mark.parametrize("name,run,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_query_matches_sql(spark, data_root, connections, name, run, sql):
    for folder, con in connections.items():
        assert_same(run(spark, folder), con, sql)


def test_registry_is_broad():
    assert len(QUERIES) >= 50
