"""Entity resolution for rekeyed addresses, merged communes and addresses that share parcels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from snapledger.functions.address import address_identifier, key_part, parcels
from snapledger.operators.graph import resolve_chain_ends, group_by_shared_tokens
from snapledger.schema import DELETE, INSERT, KEY


def rekeyings(changes: DataFrame) -> DataFrame:
    """Detect key changes by matching same-day deletes and inserts on the address identifier.

    ``kind`` names the first key component that differs. Ambiguous identifiers are excluded.
    """

    def get_unique_key(operation: str) -> Column:
        key = when(col("operation") == operation, col(KEY))
        return when(F.min(key) == F.max(key), F.min(key))

    kind = (
        when(key_part("old_key", 1) != key_part("new_key", 1), "commune")
        .when(key_part("old_key", 2) != key_part("new_key", 2), "street")
        .otherwise("number")
    )
    return (
        changes.filter(col("operation").isin(DELETE, INSERT))
        .withColumn("address_uid", address_identifier())
        .filter(col("address_uid").isNotNull())
        .groupBy("day", "address_uid")
        .agg(
            get_unique_key(DELETE).alias("old_key"),
            get_unique_key(INSERT).alias("new_key"),
        )
        .filter(col("old_key") != col("new_key"))
        .withColumn("kind", kind)
    )


def identities(changes: DataFrame) -> DataFrame:
    """Assign a canonical identity to all keys transitively linked by shared identifiers."""
    edges = changes.filter(col(KEY).isNotNull()).select(
        col(KEY).alias("member"), address_identifier().alias("token")
    )
    return group_by_shared_tokens(edges).select(
        col("member").alias(KEY),
        col("leader").alias("identity_key"),
        col("members").alias("group_size"),
    )


def sites(snapshot: DataFrame) -> DataFrame:
    """Group addresses that have parcels into sites: components connected by shared parcels."""
    edges = snapshot.filter(col(KEY).isNotNull()).select(
        col(KEY).alias("member"), explode(parcels()).alias("token")
    )
    return group_by_shared_tokens(edges).select(
        col("member").alias(KEY),
        col("leader").alias("site_key"),
        col("members").alias("addresses"),
        col("tokens").alias("parcels"),
    )


def resolve_commune_successors(communes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Resolve each commune to its final successor after mergers, with address counts for both."""
    merger_edges = communes.select("commune_insee", "merged_into").toDF("node", "next")
    resolved = (
        resolve_chain_ends(merger_edges)
        .toDF("commune_insee", "successor", "hops")
        .join(snapshot.groupBy("commune_insee").count(), "commune_insee", "left")
        .withColumn("addresses", coalesce("count", lit(0)))
    )
    totals = resolved.groupBy("successor").agg(
        F.sum("addresses").alias("successor_addresses")
    )
    return resolved.join(totals, "successor", "left").select(
        "commune_insee",
        "successor",
        col("hops").cast("int"),
        "addresses",
        "successor_addresses",
    )
