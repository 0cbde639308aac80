"""Quarantine invalid records before ingestion.

A single write partitions rows into ``verdict=clean`` and ``verdict=quarantine`` under the output
directory, so the input is read once and every row lands in exactly one partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, array_size, col, split, trim, when

from snapledger.functions.delimited import (
    SEPARATOR,
    field_at,
    is_blank,
    is_record,
    split_fields,
)
from snapledger.functions.parsing import (
    DECIMAL_PATTERN,
    matches_fully,
    parse_strict_date,
)
from snapledger.functions.rows import labels_where
from snapledger.schema import KEY
from snapledger.session import override_settings
from snapledger.sources.datasets import write_dataset

COMMUNE_PATTERN = "[0-9][0-9AB][0-9]{3}"
KEY_PATTERN = COMMUNE_PATTERN + "_[0-9a-z]{4,6}_[0-9]{5}(?:_[0-9a-z]++)*+"


@dataclass(frozen=True)
class QuarantineResult:
    """The clean and quarantined rows, as written to storage."""

    clean: DataFrame
    quarantined: DataFrame


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and ``reason``, the first failed check (null for a valid line).

    Each line must include its file's ``header_text``, which is null if the file is unknown.
    """
    is_parseable = col("header_text").isNotNull() & is_record("line_text")
    field_count = array_size("fields")
    key = field_at("fields", (array_position("header", KEY) - 1).cast("int"))
    reason = (
        when(col("header_text").isNull(), "unknown_file")
        .when(is_blank("line_text"), "blank")
        .when(col("fields").isNull(), "misquoted")
        .when(field_count < array_size("header"), "too_few_fields")
        .when(field_count > array_size("header"), "too_many_fields")
        .when(key.isNull(), "no_key")
    )
    return (
        lines.withColumn("header", split("header_text", SEPARATOR))
        .withColumn("fields", when(is_parseable, split_fields("line_text")))
        .withColumns({"reason": reason, "field_count": field_count})
        .drop("header", "fields")
    )


def broken_rules() -> Column:
    """Return the names of the format rules an address violates. Requires a ``day`` column."""
    x_valid, y_valid, lon_valid, lat_valid = (
        matches_fully(c, DECIMAL_PATTERN) for c in ("x", "y", "long", "lat")
    )
    rules = {
        "key": matches_fully(KEY, KEY_PATTERN),
        "commune": matches_fully("commune_insee", COMMUNE_PATTERN),
        "street": trim("voie_nom") != "",
        "number": matches_fully("numero", "[0-9]+"),
        "coordinates": x_valid & y_valid & lon_valid & lat_valid,
        "date": col("date_der_maj").isNull()
        | (parse_strict_date("date_der_maj") <= col("day")),
        "flag": col("certification_commune").isin("0", "1"),
    }
    return labels_where(
        {name: ~is_valid.eqNullSafe(True) for name, is_valid in rules.items()}
    )


def quarantine_lines(lines: DataFrame, output: str) -> QuarantineResult:
    """Split CSV lines into clean and quarantined rows. Requires a ``header_text`` column."""
    return _split_and_quarantine(
        validate_lines(lines), col("reason").isNotNull(), output
    )


def quarantine_addresses(df: DataFrame, output: str) -> QuarantineResult:
    """Split addresses into clean and quarantined rows, listing violations in ``broken_rules``."""
    validated_df = df.withColumn("broken_rules", broken_rules())
    return _split_and_quarantine(validated_df, array_size("broken_rules") > 0, output)


def _split_and_quarantine(
    df: DataFrame, is_invalid: Column, output: str
) -> QuarantineResult:
    verdict = when(is_invalid, "quarantine").otherwise("clean")
    # Concurrent writers keep a file open per verdict, so tasks avoid sorting before the write.
    with override_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
    ):
        written_df = write_dataset(df.withColumn("verdict", verdict), output, "verdict")
    return QuarantineResult(
        clean=written_df.filter("verdict = 'clean'").drop("verdict"),
        quarantined=written_df.filter("verdict = 'quarantine'").drop("verdict"),
    )
