"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from codeassay.schemas import TABLES, to_ddl
from codeassay.sources.tables import create_local_df


def table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build the named input table from partial records, filling missing columns with null."""
    rows = [[record.get(column) for column in TABLES[table_name]] for record in records]
    return create_local_df(spark, rows, to_ddl(TABLES[table_name]))


def create_code_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (file_id, code) DataFrame, using each text's index as its file_id."""
    return create_local_df(spark, list(enumerate(texts)), "file_id bigint, code string")


def read_parquet_records(base_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without using Spark."""
    path = next(
        Path(base_dir).glob(f"*/table={table_name}"), f"{base_dir}/{table_name}.parquet"
    )
    return pq.read_table(path, partitioning=None).to_pylist()


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in records(selected_df)), key=_sort_key
    )


def _sort_key(values: Sequence) -> list[tuple]:
    """Build a sort key with exact values first, so floating-point error can't reorder rows."""
    exact_values = [
        (v is not None, v) for v in values if not isinstance(v, (float, list, dict))
    ]
    return [*exact_values, repr([round(v, 6) for v in values if isinstance(v, float)])]


def _is_close(actual, expected) -> bool:
    if isinstance(expected, float) and isinstance(actual, (int, float)):
        both_nan = math.isnan(expected) and math.isnan(actual)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Sequence[Mapping], expected: Sequence[Mapping]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    columns = sorted(expected[0]) if expected else []
    float_columns = {
        c
        for rows in (actual, expected)
        for r in rows
        for c in r
        if isinstance(r[c], float)
    }

    def row_sort_key(record: Mapping) -> tuple:
        exact_values = [record[c] for c in columns if c not in float_columns]
        return repr(exact_values), repr(
            [record[c] and round(record[c], 6) for c in columns if c in float_columns]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert sorted(actual_row) == columns
        if not all(
            _is_close(actual_row[column], expected_row[column]) for column in columns
        ):
            pytest.fail(f"got\n  {actual_row}\nexpected\n  {dict(expected_row)}"[:4000])
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]
