"""Test helpers for building small DataFrames and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.operators.lookup import create_dataframe


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_lines_df(spark, lines) -> DataFrame:
    return create_dataframe(
        spark, list(enumerate(lines, start=1)), "line_id bigint, line string"
    )


def _normalise_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return {key: _normalise_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_normalise_value(item) for item in value]
    return value


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps converted to UTC."""
    return _normalise_value(
        (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    )


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([None if isinstance(value, float) else value for value in row]), floats


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = (row.values() for row in collect_dicts(rows))
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or repr(
            one
        ) == repr(other)
    return one == other or repr(one) == repr(other)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(conn.sql(sql))


def reference_roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores, dtype=float)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
