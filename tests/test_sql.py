"""Compare catalog queries with their DuckDB SQL equivalents on the sample tables."""

from datetime import UTC, datetime

import duckdb
import pytest

from tests.support import assert_same_rows, run_queries
from threatsift.plans.sql import SQL_QUERY_NAMES, load_sql
from threatsift.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        yield connection


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir):
    return run_queries(spark, sample_dir, SQL_QUERY_NAMES)


def in_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_duckdb(name, database, sample_results):
    expected = database.sql(load_sql(name))
    rows = sample_results(name)
    assert list(rows[0]) == expected.columns
    assert_same_rows(
        rows, [dict(zip(rows[0], map(in_utc, row))) for row in expected.fetchall()]
    )
