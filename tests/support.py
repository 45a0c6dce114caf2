"""Helpers shared by the tests."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recgraph import open_table
from recgraph.definitions import build_table_sql
from recgraph.folders import Folder
from recgraph.sources.schemas import ALL_SOURCES, ARRIVAL_COLUMN, Source

DEFAULT_ARRIVAL_TIME = datetime(2020, 1, 1, 12)


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def jan(day: int) -> date:
    return date(2020, 1, day)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def collect_rows(table: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (table.select(*columns) if columns else table).collect()
    )


def collect_values_by_key(table: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns into a dict, asserting that keys are unique."""
    pairs = table.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is repeated"
    return dict(pairs)


def collect_rows_by_key(table: pa.Table, key: Sequence[str]) -> dict[tuple, dict]:
    """Index rows by the ``key`` columns, asserting that keys are unique."""
    rows = {tuple(row[name] for name in key): row for row in table.to_pylist()}
    assert len(rows) == table.num_rows, f"{key} is repeated"
    return rows


def stored(table: Folder) -> DataFrame:
    """Read the current rows of a stored table."""
    return open_table(table.spark, table.path).read()


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


@contextmanager
def stopping_before_commit(table: str, under: Path = Path("/")) -> Iterator[None]:
    """Fail every write to the named table after the data is written but before the commit marker."""
    original_write_text = Folder.write_text

    def write_or_fail(folder: Folder, file_name: str, text: str) -> None:
        if Path(folder.path).parent.name == table and Path(folder.path).is_relative_to(
            under
        ):
            raise SimulatedFailure(table)
        original_write_text(folder, file_name, text)

    with mock.patch.object(Folder, "write_text", write_or_fail):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(table: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        table.explain("formatted")
    return buffer.getvalue()


def write_source(path: Path, source: Source, rows: Iterable[tuple]) -> None:
    """Write flat rows using the nested schema of ``source``. Omitted trailing fields get defaults."""
    records = []
    for row in rows:
        record = {ARRIVAL_COLUMN: DEFAULT_ARRIVAL_TIME}
        for field_path, value in zip(source.fields.values(), row):
            parent, _, child = field_path.partition(".")
            record[parent] = (
                {**record.get(parent, {}), child: value} if child else value
            )
        records.append(record)
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(source.schema))
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all seven raw tables and return their directory. Tables not passed are written empty."""
    for source in ALL_SOURCES:
        write_source(
            data_dir / f"{source.name}.parquet", source, tables.pop(source.name, [])
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def connect_duckdb(data_dir: str, **filters: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view per raw table, applying any per-table SQL filters."""
    connection = duckdb.connect()
    for source in ALL_SOURCES:
        connection.execute(
            f"CREATE VIEW {source.name} AS SELECT * FROM '{data_dir}/{source.name}.parquet' "
            f"WHERE {filters.get(source.name, 'true')}"
        )
    return connection


def run_reference_sql(table_name: str, data_dir: str, **filters: str) -> pa.Table:
    """Run the SQL definition of ``table_name`` in DuckDB and return the result."""
    return (
        connect_duckdb(data_dir, **filters)
        .sql(build_table_sql(table_name))
        .to_arrow_table()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, order, types and rows, allowing float error from summation order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = enumerate(zip(actual[name], expected[name]))
            mismatch_index = next(
                index for index, (left, right) in pairs if left != right
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-8, atol=1e-10, err_msg=name
        )
