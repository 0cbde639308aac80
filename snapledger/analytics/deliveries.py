"""Validate delivered CSV files, represented as a file manifest and a table of raw lines.

The manifest has one row per delivery, so it grows over time but not with data volume. It is
therefore small enough to broadcast, which avoids shuffling all of a file's lines to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    lit,
    nullif,
    posexplode,
    split,
    when,
)

from snapledger.functions.delimited import SEPARATOR, field_at, is_record, split_fields
from snapledger.functions.parsing import parse_strict_date
from snapledger.schema import ADDRESS_FIELDS


def join_headers(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the file's ``header_text`` to each line, or null if the file is not in the manifest."""
    return lines.join(
        broadcast(deliveries.select("file_id", "header_text")), "file_id", "left"
    )


def parse_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each record's address fields, resolving columns by name across file layouts."""
    header = split("header_text", SEPARATOR)
    indexes = [
        (array_position(header, name) - 1).cast("int") for name in ADDRESS_FIELDS
    ]
    layouts = deliveries.select("file_id", array(*indexes).alias("indexes"))
    records = lines.filter(is_record("line_text")).join(broadcast(layouts), "file_id")
    return records.withColumn("fields", split_fields("line_text")).select(
        "line_id",
        "file_id",
        *(
            field_at("fields", col("indexes")[i]).alias(name)
            for i, name in enumerate(ADDRESS_FIELDS)
        ),
    )


def check_delivery_dates(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each file's date as malformed, out of order, a rerun or a new day."""
    preceding_window = Window.orderBy("received_at", "file_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    day, watermark = col("day"), col("mark")
    status = (
        when(day.isNull(), "bad_date")
        .when(day < watermark, "out_of_order")
        .when(day == watermark, "rerun")
        .otherwise("new_day")
    )
    skipped_days = when(
        status == "new_day", coalesce(datediff(day, watermark) - 1, lit(0))
    )
    return (
        deliveries.withColumn("day", parse_strict_date("day_text"))
        .withColumn("mark", F.max("day").over(preceding_window))
        .join(lines.groupBy("file_id").count(), "file_id", "left")
        .select(
            "file_id",
            "day",
            status.alias("status"),
            skipped_days.alias("skipped_days"),
            coalesce("count", lit(0)).alias("line_count"),
        )
    )


def detect_schema_drift(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Flag each file's added, missing and moved columns, and count non-empty values per column."""
    expected_columns = lit(list(ADDRESS_FIELDS))
    header = split("header_text", SEPARATOR)
    name = col("column_name")
    exploded = deliveries.withColumn(
        "column_name", explode(array_union(header, expected_columns))
    )
    column_positions = exploded.select(
        "file_id",
        name,
        nullif(array_position(header, name), lit(0)).cast("int").alias("place"),
        array_position(expected_columns, name).alias("standard_place"),
    )
    non_empty_counts = (
        lines.filter(is_record("line_text"))
        .select(
            "file_id", posexplode(split_fields("line_text")).alias("index", "value")
        )
        .filter(col("value") != "")
        .groupBy("file_id", (col("index") + 1).alias("place"))
        .count()
    )
    status = (
        when(col("standard_place") == 0, "added")
        .when(col("place").isNull(), "missing")
        .when(col("place") != col("standard_place"), "moved")
        .otherwise("same")
    )
    return column_positions.join(non_empty_counts, ["file_id", "place"], "left").select(
        "file_id",
        name,
        "place",
        status.alias("status"),
        coalesce("count", lit(0)).alias("filled"),
    )
