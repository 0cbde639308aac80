"""Helpers for building small test DataFrames and comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, time
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.schema import ADDRESS_FIELDS, CHANGES_DDL
from snapledger.session import override_settings
from tests.awkward_tables import SCHEMAS, python_fingerprint


def jan(day: int) -> date:
    return date(2025, 1, day)


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset, for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_comparable, row)) for row in rows)


def sql(data_dir, query: str):
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    cursor = connection.execute(query)
    return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(actual_df, data_dir, query: str) -> None:
    expected_columns, expected_rows = sql(data_dir, query)
    assert actual_df.columns == expected_columns
    assert row_multiset(actual_df) == row_multiset(expected_rows)


def make_df(spark, rows, ddl: str):
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark, *rows):
    """Create a DataFrame with key column ``k`` and value column ``v``."""
    return make_df(spark, list(rows), "k string, v string")


def make_change_log(spark, *rows):
    """Create a change log from (day of January, operation, k, v) tuples, with sequential IDs."""
    log_rows = [
        (change_id, jan(day), *rest) for change_id, (day, *rest) in enumerate(rows)
    ]
    ddl = "change_id bigint, day date, operation string, k string, v string"
    return make_df(spark, log_rows, ddl)


def address(key, **fields) -> dict:
    return dict.fromkeys(ADDRESS_FIELDS) | {"cle_interop": key} | fields


def make_change_rows(*changes) -> list[dict]:
    """Build change log rows from (day, operation, address) tuples.

    Change IDs are sequential, and ``written_at`` is the start of each change's day.
    """
    return [
        fields
        | {"change_id": change_id, "day": day, "operation": operation}
        | {
            "hash_value": python_fingerprint(fields),
            "written_at": datetime.combine(day, time.min),
        }
        for change_id, (day, operation, fields) in enumerate(changes)
    ]


def make_address_log(spark, *changes):
    return make_df(spark, make_change_rows(*changes), CHANGES_DDL)


def local(uri) -> Path:
    return Path(str(uri).removeprefix("file:"))


def read_files_recursively(folder) -> dict[Path, bytes]:
    """Return the contents of every file under ``folder``, keyed by path."""
    return {
        path: path.read_bytes() for path in local(folder).rglob("*") if path.is_file()
    }


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_write_plans(spark):
    """Capture the physical plan of each Parquet write in the block, with untruncated input paths."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    with (
        override_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}),
        patch.object(DataFrameWriter, "parquet", capture_and_write),
    ):
        yield plans
