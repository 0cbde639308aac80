"""Read and write address CSV files: ``;``-delimited UTF-8 with a header and string columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from snapledger.errors import MissingDataError
from snapledger.functions.delimited import SEPARATOR, is_record, split_fields
from snapledger.functions.rows import image, quoted
from snapledger.schema import escape_column_name
from snapledger.sources.datasets import check_safe_to_overwrite
from snapledger.sources.files import Location

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_BYTE_ORDER_MARK = "\ufeff"
# Spark's CSV reader skips lines that contain only these characters.
_BLANK_CHARS = "".join(map(chr, range(0x21))) + _BYTE_ORDER_MARK
_MAX_HEADERS_PER_BATCH = 16

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def _group_paths_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group input paths by header, reading only the first non-blank line of each file."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    with ThreadPoolExecutor(_MAX_HEADERS_PER_BATCH) as pool:
        headers = list(
            pool.map(lambda file: Location(spark, file).first_line(_BLANK_CHARS), files)
        )
    paths_by_header: dict[str, list[str]] = {}
    for file, header in zip(files, headers):
        if header:
            escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
            paths_by_header.setdefault(
                header.removeprefix(_BYTE_ORDER_MARK), []
            ).append(escaped_path)
    if not paths_by_header:
        raise MissingDataError(f"{path} has no header")
    return (
        dict.fromkeys(paths_by_header, [path])
        if len(set(headers)) == 1
        else paths_by_header
    )


def _line_id() -> Column:
    """Build a sort key that follows file order, however Spark splits or combines the files."""
    position = monotonically_increasing_id().alias("place")
    return struct("_metadata.file_path", "_metadata.file_block_start", position).alias(
        "line_id"
    )


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file or directory, optionally compressed, and add a ``line_id`` column.

    Each file is parsed with its own header, and the results are unioned by name. Empty and missing
    fields become null, extra fields are dropped and whitespace is preserved. Unescaped quotes are
    treated as literal text. ``multiline`` allows newlines in quoted fields but limits parallelism
    to one task per file. Gzip files are not splittable either, so very large inputs should be
    delivered as multiple files.
    """
    path_groups = _group_paths_by_header(spark, path).values()
    return reduce(
        _union_by_name,
        (_read_header_group(spark, paths, multiline) for paths in path_groups),
    )


def _read_header_group(
    spark: SparkSession, paths: list[str], multiline: bool
) -> DataFrame:
    reader = spark.read.options(header=True, enforceSchema=False, **_CSV_OPTIONS)
    raw_df = reader.csv(paths)
    if multiline:
        raw_df = reader.csv(paths, raw_df.schema, multiLine=True)
    if _is_single_gzip_file(raw_df) and not multiline:
        parsed_df = _parse_in_parallel(spark.read.text(paths), raw_df.schema)
    else:
        parsed_df = raw_df.select(_line_id(), image(raw_df.columns).alias("fields"))
    return parsed_df.select("line_id", "fields.*").toDF(
        "line_id", *map(escape_column_name, raw_df.columns)
    )


def _is_single_gzip_file(df: DataFrame) -> bool:
    files = df.inputFiles()
    return len(files) == 1 and files[0].endswith(".gz")


def _parse_in_parallel(text_df: DataFrame, schema: StructType) -> DataFrame:
    """Repartition lines before parsing so that only decompression runs in a single task.

    Like Spark's CSV reader, this skips whitespace-only lines and then the header.
    """
    lines = text_df.filter(col("value").rlike(r"[^\x00-\x20]")).select(
        _line_id(), "value"
    )
    records = lines.filter(col("line_id.place") > 0).repartition("line_id.place")
    return records.select(
        "line_id", from_csv("value", schema.toDDL(), _CSV_OPTIONS).alias("fields")
    )


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the raw lines and distinct headers of a file or directory.

    Each row has a ``line_id``, its ``line_text`` and the ``header_text`` of its source file.
    Headers are dropped by position, so later lines with identical text are preserved.
    """

    def read_data_lines(header: str, paths: list[str]) -> DataFrame:
        text_df = spark.read.text(paths)
        lines = text_df.select(_line_id(), col("value").alias("line_text"))
        data_lines = lines.filter(col("line_text") != header)
        if _is_single_gzip_file(text_df):
            data_lines = data_lines.repartition("line_id.place")
        row_num = row_number().over(
            Window.partitionBy("line_id.file_path").orderBy("line_id")
        )
        repeated_headers = (
            lines.filter(col("line_text") == header)
            .withColumn("nth", row_num)
            .filter("nth > 1")
        )
        return data_lines.union(repeated_headers.drop("nth")).withColumn(
            "header_text", lit(header)
        )

    paths_by_header = _group_paths_by_header(spark, path)
    return reduce(
        DataFrame.union, map(read_data_lines, paths_by_header, paths_by_header.values())
    ), list(paths_by_header)


def parse_lines(lines: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Parse valid CSV lines into ``line_id`` and the union of the columns in ``headers``.

    With multiple headers, each line must identify its own in ``header_text``. Fields are parsed as
    in ``read_csv``, except that lines with malformed quoting are skipped.
    """
    layouts = [header.split(SEPARATOR) for header in headers]
    layout_index = (
        array_position(lit(list(headers)), col("header_text"))
        if layouts[1:]
        else lit(1)
    )

    def build_field_expr(name: str) -> str:
        indexes = ", ".join(
            str(names.index(name) if name in names else -1) for names in layouts
        )
        field = f"get(fields, element_at(array({indexes}), int(layout)))"
        return f"nullif({field}, '') AS {quoted(escape_column_name(name))}"

    records = lines.filter(is_record("line_text"))
    split_df = records.withColumns(
        {"fields": split_fields("line_text"), "layout": layout_index}
    )
    return split_df.selectExpr(
        "line_id", *map(build_field_expr, dict.fromkeys(sum(layouts, [])))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write gzipped CSV part files, each with a header, overwriting any previous export."""
    check_safe_to_overwrite(df.sparkSession, path)
    # The writer quotes the first field if it starts with the comment character ("#" by default).
    writer = df.write.option("comment", SEPARATOR)
    writer.csv(
        path,
        "overwrite",
        header=True,
        compression="gzip",
        emptyValue="",
        **_CSV_OPTIONS,
    )
