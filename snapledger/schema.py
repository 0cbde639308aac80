"""The address schema and the metadata columns added by the ledger."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

# Fields of the national address file, in published order.
ADDRESS_FIELDS = (
    "uid_adresse",
    "cle_interop",
    "commune_insee",
    "commune_nom",
    "commune_deleguee_insee",
    "commune_deleguee_nom",
    "voie_nom",
    "lieudit_complement_nom",
    "numero",
    "suffixe",
    "position",
    "x",
    "y",
    "long",
    "lat",
    "cad_parcelles",
    "source",
    "date_der_maj",
    "certification_commune",
)
POSITION_FIELDS = ("position", "x", "y", "long", "lat")
KEY = "cle_interop"
KEYS = (KEY,)

INSERT, UPDATE, DELETE = OPERATIONS = ("INSERT", "UPDATE", "DELETE")

# Columns that record a row's position in its source file or table, in ascending order.
ORDER_COLUMNS = ("line_id", "row_id")

# Columns that describe a change.
CHANGE_COLUMNS = ("change_id", "day", "operation", "written_at")

# Reserved metadata columns, which are not part of a row's content.
METADATA_COLUMNS = (*ORDER_COLUMNS, *CHANGE_COLUMNS, "hash_value")

# Appended to source columns that collide with a reserved name. Preserves column name sort order.
_ESCAPE_SUFFIX = " (delivered)"

_ADDRESS_DDL = ", ".join(f"`{field}` string" for field in ADDRESS_FIELDS)
SNAPSHOTS_DDL = f"line_id bigint, day date, {_ADDRESS_DDL}"
CHANGES_DDL = (
    f"change_id bigint, {_ADDRESS_DDL}, hash_value string, operation string, day date, "
    "written_at timestamp_ntz"
)
REPLICA_DDL = f"row_id bigint, {_ADDRESS_DDL}, hash_value string"
LOOKUPS_DDL = (
    "lookup_id bigint, cle_interop string, as_of date, requested_at timestamp_ntz"
)
COMMUNES_DDL = (
    "commune_insee string, commune_nom string, merged_into string, merged_on date"
)
DELIVERIES_DDL = (
    "file_id bigint, file_name string, day_text string, received_at timestamp_ntz, "
    "header_text string"
)
DELIVERY_LINES_DDL = "line_id bigint, file_id bigint, line_text string"


def content_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that are hashed and compared, including keys."""
    return [name for name in df.columns if name not in METADATA_COLUMNS]


def escape_column_name(name: str) -> str:
    """Escape a source column name if it collides with a reserved metadata column."""
    return name + _ESCAPE_SUFFIX if name.lower() in METADATA_COLUMNS else name


def unescape_column_name(name: str) -> str:
    """Return the original column name, reversing ``escape_column_name``."""
    unescaped = name.removesuffix(_ESCAPE_SUFFIX)
    return unescaped if unescaped.lower() in METADATA_COLUMNS else name


def escape_keys(keys: Sequence[str]) -> tuple[str, ...]:
    return tuple(map(escape_column_name, keys))


def escape_reserved_columns(
    df: DataFrame, keys: Sequence[str] = (), own: Sequence[str] = ()
) -> DataFrame:
    """Escape external columns such as ``operation`` or ``day`` so they are treated as content.

    Ordering columns and ``hash_value`` remain metadata unless their escaped names are in ``keys``.
    Columns listed in ``own`` are never escaped.
    """
    preserved = {
        name
        for name in (*ORDER_COLUMNS, "hash_value")
        if escape_column_name(name) not in keys
    }
    return _rename_columns(
        df,
        lambda name: name if name in {*preserved, *own} else escape_column_name(name),
    )


def unescape_reserved_columns(df: DataFrame) -> DataFrame:
    """Restore original column names for external consumers.

    Only names that ``escape_reserved_columns`` will escape again are restored.
    """
    original_names = {name: unescape_column_name(name) for name in df.columns}
    return _rename_columns(
        df,
        lambda name: (
            original_names[name]
            if original_names[name].lower() in CHANGE_COLUMNS
            else name
        ),
    )


def _rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    new_names = list(map(rename, df.columns))
    return df if new_names == df.columns else df.toDF(*new_names)
