"""Snapshot reporting: totals, the largest departments and summary statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    format_number,
    posexplode,
    sort_array,
    struct,
)

from snapledger.errors import MissingDataError
from snapledger.functions.address import departement
from snapledger.sources.datasets import has_data
from snapledger.sources.store import Store

logger = logging.getLogger(__name__)

EMPTY_STORE_MESSAGE = "The store holds no addresses; integrate a daily file first"
EMPTY_FOLDER_MESSAGE = "There are no addresses in %s"
TOTAL_COLUMNS = ("total_addresses", "total_communes")
TOP_COLUMNS = ("place", "departement", "addresses", "communes")
SUMMARY_COLUMNS = ("departments", "avg_addresses", "min_addresses", "max_addresses")


def count_by_commune(snapshot: DataFrame) -> DataFrame:
    """Count ``addresses`` per commune code."""
    return snapshot.groupBy("commune_insee").agg(count("*").alias("addresses"))


def roll_up_to_departments(
    commune_counts: DataFrame, prefix_length: int = 2
) -> DataFrame:
    """Aggregate commune counts by department. The ``communes`` count excludes null codes."""
    return commune_counts.groupBy(departement(length=prefix_length)).agg(
        F.sum("addresses").alias("addresses"), count("commune_insee").alias("communes")
    )


def count_by_department(snapshot: DataFrame, prefix_length: int = 2) -> DataFrame:
    """Count ``addresses`` and distinct ``communes`` per department."""
    return roll_up_to_departments(count_by_commune(snapshot), prefix_length)


def build_snapshot_report(
    snapshot: DataFrame, top_n: int = 10, prefix_length: int = 2
) -> DataFrame:
    """Return the ``top_n`` departments by address count, with totals and statistics on each row.

    The report needs one scan of a single column. Ranking collects one entry per department,
    regardless of the number of addresses. ``total_communes`` counts a null code as one commune.
    """
    rank_entry = struct(
        (-col("addresses")).alias("order"), "departement", "addresses", "communes"
    )
    summary_df = count_by_department(snapshot, prefix_length).agg(
        F.slice(sort_array(collect_list(rank_entry)), 1, top_n).alias("largest"),
        F.sum("addresses").alias("total_addresses"),
        (F.sum("communes") + count_if(col("departement").isNull())).alias(
            "total_communes"
        ),
        count("*").alias("departments"),
        format_number(avg("addresses"), 0).alias("avg_addresses"),
        format_number(F.min("addresses"), 0).alias("min_addresses"),
        format_number(F.max("addresses"), 0).alias("max_addresses"),
    )
    return summary_df.select("*", posexplode("largest").alias("index", "entry")).select(
        (col("index") + 1).alias("place"),
        "entry.departement",
        format_number("entry.addresses", 0).alias("addresses"),
        "entry.communes",
        *TOTAL_COLUMNS,
        *SUMMARY_COLUMNS,
    )


def report(store: Store, top_n: int = 10, prefix_length: int = 2) -> DataFrame:
    """Report on the latest snapshot. If the store is empty, log a warning and return no rows."""
    latest = store.latest()
    if latest is None:
        logger.warning(EMPTY_STORE_MESSAGE)
        latest = _create_empty_addresses_df(store.spark)
    return build_snapshot_report(latest, top_n, prefix_length)


def report_folder(
    spark: SparkSession, path: str, top_n: int = 10, prefix_length: int = 2
) -> DataFrame:
    """Report on all rows of any Parquet dataset with a ``commune_insee`` column, such as a dump.

    Only that column is read, and nothing is written. If the directory is missing or empty, log a
    warning and return no rows.
    """
    if not has_data(spark, path):
        logger.warning(EMPTY_FOLDER_MESSAGE, path)
        return build_snapshot_report(_create_empty_addresses_df(spark))
    df = spark.read.parquet(path)
    if "commune_insee" not in df.columns:
        raise MissingDataError(f"{path} has no column commune_insee")
    return build_snapshot_report(df, top_n, prefix_length)


def _create_empty_addresses_df(spark: SparkSession) -> DataFrame:
    return spark.range(0).selectExpr("string(NULL) AS commune_insee")
