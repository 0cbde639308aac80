"""Publish the address table for downstream consumers as a typed dataset or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sort_array, when

from snapledger.functions.address import departement, parcels, extract_tagged_uid
from snapledger.functions.parsing import (
    parse_strict_date,
    parse_strict_double,
    parse_strict_bool,
    parse_strict_int,
)
from snapledger.functions.rows import quoted
from snapledger.schema import ADDRESS_FIELDS, KEY, content_columns, unescape_column_name
from snapledger.sources.csv_files import write_csv
from snapledger.sources.datasets import write_partitioned


def cast_address_columns(snapshot: DataFrame) -> DataFrame:
    """Cast address fields to numeric, date, boolean and array types. Invalid values become null."""
    return snapshot.select(
        KEY,
        departement(),
        "commune_insee",
        extract_tagged_uid("a").alias("address_uid"),
        extract_tagged_uid("v").alias("street_uid"),
        parse_strict_int("numero").alias("numero"),
        *(parse_strict_double(name).alias(name) for name in ("x", "y", "long", "lat")),
        parse_strict_date("date_der_maj").alias("date_der_maj"),
        parse_strict_bool("certification_commune").alias("certified"),
        sort_array(parcels()).alias("parcels"),
    )


def publish_typed_table(snapshot: DataFrame, output: str) -> DataFrame:
    """Write the typed addresses partitioned by department, and return the written dataset."""
    written_df = write_partitioned(
        cast_address_columns(snapshot), output, "departement"
    )
    # Empty partition values are read back as null, so restore them from the commune code.
    department_col = when(col("commune_insee") == "", "").otherwise(col("departement"))
    return written_df.withColumn("departement", department_col)


def export_csv(df: DataFrame, output: str) -> None:
    """Write CSV in the source format: address fields in standard order, then any extra columns."""
    address_cols = [name for name in ADDRESS_FIELDS if name in df.columns]
    extra_cols = [name for name in content_columns(df) if name not in ADDRESS_FIELDS]
    output_cols = (
        col(quoted(name)).alias(unescape_column_name(name))
        for name in address_cols + extra_cols
    )
    write_csv(df.select(*output_cols), output)
