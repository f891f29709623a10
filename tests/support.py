"""Test helpers for comparing DataFrames with expected rows and writing small input tables."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from threatsift.plans.catalog import QUERIES
from threatsift.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows_of(frame):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dicts with the schema of an input table; missing values are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def run_queries(spark, folder, query_names, fetch=rows_of):
    """Run catalog queries concurrently and return a function that looks up results by query name."""

    def run_query(name):
        return fetch(QUERIES[name](spark, folder))

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
    return lambda name: futures[name].result()


def write_table(path, table_name, rows):
    """Write dicts as a Parquet file with the schema of an input table; missing values are null."""
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path; unspecified tables are empty."""
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing only the columns in ``expected``."""
    actual, expected = list(actual), list(expected)
    if not expected:
        assert actual == []
        return
    float_columns = [
        name
        for name in expected[0]
        if any(isinstance(row[name], float) for row in expected)
    ]
    exact_columns = [name for name in expected[0] if name not in float_columns]

    def get_key(row):
        return tuple(row[name] for name in exact_columns)

    actual_counts = Counter(map(get_key, actual))
    expected_counts = Counter(map(get_key, expected))
    extra = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not extra and not missing
    ), f"{exact_columns}: surplus {extra}, missing {missing}"

    key_order = {key: index for index, key in enumerate(expected_counts)}

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: (
                key_order[get_key(row)],
                [(row[n] is None, round(row[n] or 0, 7)) for n in float_columns],
            ),
        )

    for row, expected_row in (
        zip(sort_rows(actual), sort_rows(expected)) if float_columns else ()
    ):
        for name in float_columns:
            if row[name] != expected_row[name]:
                assert row[name] == pytest.approx(expected_row[name], abs=1e-9), (
                    name,
                    get_key(row),
                )


def get_physical_plan(frame):
    """Return the formatted physical plan of a DataFrame."""
    execution = frame._jdf.queryExecution()
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def parse_shuffles(plan):
    """Return the partition keys and input columns of every Exchange node in formatted plans."""
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan
    )
    return [
        (set(re.findall(r"(\w+)#\d+", keys)), set(re.findall(r"(\w+)#\d+", columns)))
        for columns, keys in exchanges
    ]


def _to_arrow_table(table_name, rows):
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)
