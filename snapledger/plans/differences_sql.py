"""DuckDB reference queries for the diff plans."""

from snapledger.plans.shared_sql import (
    DAY_JOIN_KEYS,
    FIELDS,
    LATEST,
    REPLICA,
    SAME_FINGERPRINT,
    SNAPSHOTS,
    previous_snapshots,
    diff_sql,
    qualify_fields,
    fingerprint,
    parcel_list,
    same,
    same_key,
)
from snapledger.schema import ADDRESS_FIELDS, POSITION_FIELDS

_AFTER_FIRST_DAY = "day > (SELECT min(day) FROM address_snapshots)"
_COMMON_FIELDS = [name for name in ADDRESS_FIELDS if name != "lieudit_complement_nom"]
_ALL_FIELDS = (*ADDRESS_FIELDS, "voie_nom_regional")
_NON_POSITION_FIELDS = [name for name in ADDRESS_FIELDS if name not in POSITION_FIELDS]
_SNAPSHOTS_BY_POSITION = """(
    SELECT * FROM address_snapshots
    QUALIFY row_number() OVER (PARTITION BY day, cle_interop, "position" ORDER BY line_id) = 1)"""
_FIELD_CHANGES = f"""(
    SELECT * FROM (
        SELECT n.day, n.cle_interop, {fingerprint("o")} AS old_hash, {fingerprint("n")} AS new_hash,
            unnest({list(ADDRESS_FIELDS)}) AS field, unnest([{qualify_fields("o")}]) AS old_value,
            unnest([{qualify_fields("n")}]) AS new_value
        FROM {previous_snapshots()} o JOIN {SNAPSHOTS} n ON o.day = n.day AND {same_key("o", "n")})
    WHERE old_value IS DISTINCT FROM new_value)"""

DIFF_DATASETS = f"""
SELECT count(*) FILTER (operation = 'INSERT') AS insertions,
    count(*) FILTER (operation = 'DELETE') AS deletions,
    count(*) FILTER (operation = 'UPDATE') AS updates
FROM {diff_sql(REPLICA, LATEST, f"o.hash_value = {fingerprint('n')}")}
"""

DIFF_ROWS_STRICT = f"SELECT * FROM {diff_sql(REPLICA, LATEST)}"

DIFF_ACROSS_LAYOUTS = f"""
WITH ours AS (SELECT *, NULL::VARCHAR AS voie_nom_regional FROM {LATEST}),
theirs AS (
    SELECT *, NULL::VARCHAR AS lieudit_complement_nom FROM address_export
    QUALIFY row_number() OVER (PARTITION BY cle_interop ORDER BY row_id) = 1)
SELECT *, operation = 'UPDATE' AND EXISTS (
    SELECT 1 FROM ours WHERE {same("ours", "c", _COMMON_FIELDS)}) AS layout_only
FROM {diff_sql("(FROM ours)", "(FROM theirs)", same("o", "n", _ALL_FIELDS), names=_ALL_FIELDS)} c
"""

DIFF_BY_KEY_AND_POSITION = f"""
SELECT day, operation, {FIELDS}
FROM {diff_sql(previous_snapshots(_SNAPSHOTS_BY_POSITION), _SNAPSHOTS_BY_POSITION, SAME_FINGERPRINT, (*DAY_JOIN_KEYS, "position"))}
"""

DIFF_IGNORING_POSITION = f"""
SELECT day, operation, {FIELDS}
FROM {diff_sql(previous_snapshots(), SNAPSHOTS, same("o", "n", _NON_POSITION_FIELDS), DAY_JOIN_KEYS)}
WHERE {_AFTER_FIRST_DAY}
"""

DIFF_FIELD_LEVEL = (
    f"SELECT day, cle_interop, field, old_value, new_value FROM {_FIELD_CHANGES}"
)

FINGERPRINT_BLIND_SPOTS = f"""
SELECT day, cle_interop, new_hash AS hash_value,
    string_agg(field, ',' ORDER BY field) AS changed_fields
FROM {_FIELD_CHANGES} WHERE old_hash = new_hash GROUP BY ALL
"""

PARCEL_LINK_CHANGES = f"""
WITH links AS (
    SELECT day, cle_interop, unnest({parcel_list("cad_parcelles")}) AS parcel FROM {SNAPSHOTS}),
earlier AS {previous_snapshots("links")}
SELECT *, 'added' AS link FROM (FROM links WHERE {_AFTER_FIRST_DAY} EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM links)
"""
