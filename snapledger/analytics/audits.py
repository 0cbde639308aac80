"""Integrity checks for the change log and its replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    lower,
    sha2,
    struct,
    when,
)

from snapledger.functions.address import departement
from snapledger.functions.rows import fingerprint, image, is_live, labels_where
from snapledger.operators.dedup import dedup_by_key, dedup_changes, top_n_per_group
from snapledger.operators.sequence import pair_consecutive_changes
from snapledger.schema import (
    ADDRESS_FIELDS,
    DELETE,
    INSERT,
    KEY,
    KEYS,
    UPDATE,
    content_columns,
)


def find_sequence_violations(changes: DataFrame) -> DataFrame:
    """Find changes that valid daily loads could not produce, one row per change and violation."""
    operation = col("operation")
    was_live = is_live("previous.operation").eqNullSafe(True)
    same_hash = col("current.hash_value") == col("previous.hash_value")
    violations = {
        "repeated": col("repeated"),
        "same_day": col("previous.day") == col("day"),
        "insert_on_live": (operation == INSERT) & was_live,
        "update_on_absent": (operation == UPDATE) & ~was_live,
        "delete_on_absent": (operation == DELETE) & ~was_live,
        "empty_update": (operation == UPDATE) & was_live & same_hash,
        "delete_mismatch": (operation == DELETE) & was_live & ~same_hash,
    }
    pairs = pair_consecutive_changes(changes, KEYS, ["hash_value"])
    return pairs.select(
        "change_id", explode(labels_where(violations)).alias("finding"), "day", KEY
    )


def find_hash_mismatches(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the distinct records whose stored hash differs from their content fingerprint."""
    stored_hash = col("stored_hash")
    actual_hash = col("actual_hash")
    return (
        rows.select(
            col(id_column).alias("record_id"),
            KEY,
            col("hash_value").alias("stored_hash"),
            fingerprint(content_columns(rows)).alias("actual_hash"),
        )
        .filter(stored_hash != actual_hash)
        .distinct()
        .withColumn("case_only", lower(stored_hash) == actual_hash)
    )


def reconcile(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile a replica with the log, returning each key's status and last matching change date.

    Uses a union and an aggregation by content instead of a join, so a hot key's history is
    aggregated map-side rather than shuffled to the same task as its replica row.
    """
    content = image(ADDRESS_FIELDS).alias("content")
    replica_rows = dedup_by_key(replica, KEYS).select(
        KEY, content, lit(True).alias("copied")
    )
    log_rows = changes.select(
        KEY,
        when(is_live(), content).alias("content"),
        lit(False).alias("copied"),
        struct("day", "change_id", is_live().alias("live")).alias("change"),
    )
    status = (
        when(~col("copied"), "missing")
        .when(col("last").isNull(), "unknown")
        .when(~col("last.live"), "deleted")
        .when(col("match") == col("last"), "current")
        .when(col("match").isNotNull(), "stale")
        .otherwise("edited")
    )
    return (
        log_rows.unionByName(replica_rows, allowMissingColumns=True)
        .groupBy(KEY, "content")
        .agg(bool_or("copied").alias("copied"), F.max("change").alias("change"))
        .groupBy(KEY)
        .agg(
            bool_or("copied").alias("copied"),
            F.max("change").alias("last"),
            F.max(when(col("copied"), col("change"))).alias("match"),
        )
        .filter(col("copied") | col("last.live"))
        .select(KEY, status.alias("status"), col("match.day").alias("matched_day"))
    )


def audit_sample(changes: DataFrame, size: int = 20) -> DataFrame:
    """Return a deterministic sample of changes, stratified by department and operation."""
    stratum = struct(departement(), "operation").alias("stratum")
    deduplicated = dedup_changes(changes, stratum, "day", KEY)
    hashed = deduplicated.withColumn("lot", sha2(col("change_id").cast("string"), 256))
    stratum_sizes = deduplicated.groupBy("stratum").agg(count("*").alias("population"))
    return (
        top_n_per_group(hashed, ["stratum"], ["lot"], size, "place")
        .join(stratum_sizes, "stratum")
        .select("change_id", "stratum.*", "place", "day", KEY, "population")
    )
