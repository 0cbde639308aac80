"""Row-level expressions for hashing, comparison and change detection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    pmod,
    split,
    to_json,
    when,
    xxhash64,
)

from snapledger.schema import DELETE, INSERT, UPDATE, content_columns


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def _fields_to_sql(fields: Iterable[str], struct_col: str | None) -> str:
    """Render the fields as SQL, which takes one JVM call instead of several per field."""
    prefix = f"{quoted(struct_col)}." if struct_col else ""
    return ", ".join(prefix + quoted(field) for field in fields)


def image(fields: Iterable[str], struct_col: str | None = None) -> Column:
    """Build a row image: a struct of the fields, taken from the row or from ``struct_col``.

    Images are compared field by field with null-safe equality.
    """
    return expr(f"struct({_fields_to_sql(fields, struct_col)})")


def fingerprint(fields: Iterable[str], struct_col: str | None = None) -> Column:
    """Compute a SHA-256 change-detection hash of non-null fields, joined by ``||`` in name order.

    The hash ignores column order and null columns. As a result, it does not detect a value moving
    into an adjacent null field; compare row images where that matters.
    """
    return expr(
        f"sha2(concat_ws('||', {_fields_to_sql(sorted(fields), struct_col)}), 256)"
    )


def with_fingerprint(df: DataFrame, if_missing: bool = False) -> DataFrame:
    """Set ``hash_value`` from the content columns. With ``if_missing``, keep an existing hash."""
    if if_missing and "hash_value" in df.columns:
        return df
    return df.withColumn("hash_value", fingerprint(content_columns(df)))


def derive_surrogate_id(columns: Iterable[str]) -> Column:
    """Hash the columns into a 37-digit surrogate ID. A 64-bit hash would collide in a large log."""
    row_json = to_json(image(columns))
    high = xxhash64(row_json)
    low = xxhash64(row_json, row_json)
    return high.cast("decimal(19, 0)") * 10**18 + pmod(low, lit(10**18))


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    labels = concat_ws(
        "\n", *(when(condition, label) for label, condition in conditions.items())
    )
    # Unlike a lambda filter over an array, these functions stay in whole-stage code generation.
    return array_remove(split(labels, "\n"), "")


def differing_fields(fields: Iterable[str], old_col: str, new_col: str) -> Column:
    """Return the sorted names of the fields that differ between two struct columns."""
    before, after = col(old_col), col(new_col)
    return labels_where(
        {name: ~before[name].eqNullSafe(after[name]) for name in sorted(fields)}
    )


def is_live(operation_col: str = "operation") -> Column:
    """Check that the operation is not a delete. Returns null if the operation is null."""
    return col(operation_col) != DELETE


def operation_counts() -> list[Column]:
    """Return aggregate expressions that count ``insertions``, ``updates`` and ``deletions``."""
    aliases = {INSERT: "insertions", UPDATE: "updates", DELETE: "deletions"}
    return [
        count_if(col("operation") == op).alias(name) for op, name in aliases.items()
    ]
