"""Test helpers for building small tables and comparing Spark results with SQL or each other."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from offblock.models.fitting import BOOSTED, FOREST
from offblock.sources.outputs import OutputFolder
from offblock.sources.schemas import SCHEMAS

SMALL_FOREST = FOREST.with_params(numTrees=20, maxDepth=6)
SMALL_BOOSTED = BOOSTED.with_params(maxIter=12, maxDepth=3, stepSize=0.2)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "long": pa.int64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SQL_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
_NON_NULL_DEFAULTS = {
    "loaded_at": datetime(2025, 1, 1),
    "sent_at": datetime(2025, 6, 20, 8, 30),
}


def _arrow_schema(ddl: str) -> pa.Schema:
    columns = [column.split() for column in ddl.split(", ")]
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = _arrow_schema(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_file(path: Path, text: str) -> str:
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Missing IDs, ``loaded_at`` and ``sent_at`` get defaults; other missing columns are null.
    """
    schema = _arrow_schema(SCHEMAS[table_name])
    id_col = schema.names[0] if schema.names[0].endswith("_id") else "unused"
    records = [
        {id_col: row_id, **_NON_NULL_DEFAULTS, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data directory as Parquet, with all other tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def link_tables(folder: Path, data_dir: str, without: Sequence[str] = ()) -> str:
    """Symlink the tables of ``data_dir`` into ``folder``, except those listed in ``without``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in set(SCHEMAS) - set(without):
        (folder / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source_path = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source_path}'"
            )
        column_info = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SQL_TYPES.get(dtype, dtype)) for name, dtype, *_ in column_info
        ]
        return dtypes, connection.sql(sql).fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order, with a tolerance of 1e-9 for floats."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the SQL query over ``data_dir``."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got {result_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected_rows)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_publish() -> Iterator[None]:
    """Simulate a crash after the enclosed job has written its data but before it commits."""
    with patch.object(
        OutputFolder, "publish", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        yield


def _count_flagged(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return len(scores) - np.searchsorted(np.sort(scores), thresholds)


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute the mean precision, using each positive (delayed) flight's score as a threshold."""
    positive_scores = scores[labels == 1]
    return np.mean(
        _count_flagged(positive_scores, positive_scores)
        / _count_flagged(scores, positive_scores)
    )


def reference_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC as the share of correctly ranked positive-negative pairs; ties count half."""
    positive_scores = scores[labels == 1]
    negative_scores = np.sort(scores[labels == 0])
    negatives_below = [
        np.searchsorted(negative_scores, positive_scores, side)
        for side in ("left", "right")
    ]
    return np.mean(negatives_below) / len(negative_scores)


def f1_at_thresholds(
    labels: np.ndarray, scores: np.ndarray, thresholds: np.ndarray | float
) -> np.ndarray:
    """Compute F1 at each threshold, treating scores at or above it as positive predictions."""
    true_positives = _count_flagged(scores[labels == 1], thresholds)
    return 2 * true_positives / (_count_flagged(scores, thresholds) + labels.sum())


def best_f1(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the maximum F1 score over all thresholds."""
    return f1_at_thresholds(labels, scores, scores).max()
