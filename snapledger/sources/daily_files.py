"""Supported input formats for daily full snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapledger.errors import MissingDataError
from snapledger.operators.series import filter_by_day
from snapledger.sources.csv_files import parse_lines, read_csv, read_lines

FORMATS = ("csv", "multiline-csv", "strict-csv", "parquet", "archive")


def read_daily_file(
    spark: SparkSession, path: str, day: date, file_format: str = "csv"
) -> DataFrame:
    """Read a daily file, or a directory of part files, in one of the supported ``FORMATS``.

    ``csv`` treats unescaped quotes as literal text, ``multiline-csv`` also allows newlines in
    quoted fields, and ``strict-csv`` skips lines with malformed quoting. ``archive`` is a multi-day
    Parquet dataset with a ``day`` column. An archive with no rows for ``day`` raises
    ``MissingDataError``, as it would otherwise be mistaken for an empty snapshot.
    """
    match file_format:
        case "csv" | "multiline-csv":
            return read_csv(spark, path, multiline=file_format == "multiline-csv")
        case "strict-csv":
            return parse_lines(*read_lines(spark, path))
        case "parquet":
            return spark.read.parquet(path)
        case "archive":
            snapshot = filter_by_day(spark.read.parquet(path), day)
            if snapshot.isEmpty():
                raise MissingDataError(f"{path} holds no file of {day}")
            return snapshot
    raise ValueError(f"{file_format!r} is not one of {FORMATS}")
