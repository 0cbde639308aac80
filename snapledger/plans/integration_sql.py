"""DuckDB reference queries for the snapshot integration plans."""

from snapledger.plans.shared_sql import (
    DAY_JOIN_KEYS,
    FIELDS,
    FILE_DAYS,
    LATEST,
    SAME_FINGERPRINT,
    SNAPSHOTS,
    SPLIT_LINES,
    select_csv_fields,
    previous_snapshots,
    diff_sql,
    fingerprint,
    parse_date_sql,
    same_key,
    state_at,
)
from snapledger.schema import ADDRESS_FIELDS

_FIRST_DAY = "(SELECT min(day) FROM address_snapshots)"
_FIRST_SNAPSHOT = f"(SELECT * FROM {SNAPSHOTS} WHERE day = {_FIRST_DAY})"
_DELIVERY_FIELDS = (*ADDRESS_FIELDS, "voie_nom_regional")

INTEGRATE_FIRST_DAY = f"""
SELECT day, 'INSERT' AS operation, {FIELDS}, {fingerprint("s")} AS hash_value
FROM {_FIRST_SNAPSHOT} s
"""

INTEGRATE_ALL_DAYS = f"""
SELECT day, operation, {FIELDS}, {fingerprint("c")} AS hash_value
FROM {diff_sql(previous_snapshots(), SNAPSHOTS, SAME_FINGERPRINT, DAY_JOIN_KEYS)} c
"""

INTEGRATE_NEXT_DAY = (
    f"{INTEGRATE_ALL_DAYS} WHERE day = (SELECT max(day) FROM address_snapshots)"
)

INTEGRATE_AFTER_LOST_LATEST = f"""
SELECT {_FIRST_DAY} AS day, operation, {FIELDS}, {fingerprint("c")} AS hash_value
FROM {diff_sql(state_at(f"{_FIRST_DAY} - 1"), _FIRST_SNAPSHOT, SAME_FINGERPRINT)} c
"""

_DELIVERY_CHANGES = diff_sql(
    "(SELECT * REPLACE (next_day AS day) FROM kept WHERE next_day IS NOT NULL)",
    "(SELECT * FROM kept)",
    "o.hash_value = n.hash_value",
    DAY_JOIN_KEYS,
    (*_DELIVERY_FIELDS, "hash_value"),
)

INTEGRATE_DELIVERIES = f"""
WITH dated AS (SELECT *, {parse_date_sql("day_text")} AS day FROM csv_files),
accepted AS (SELECT * FROM dated QUALIFY day = max(day) OVER (ORDER BY received_at, file_id)),
counting AS (
    SELECT day, last(file_id ORDER BY received_at, file_id) AS file_id,
        lead(day) OVER (ORDER BY day) AS next_day
    FROM accepted GROUP BY day),
kept AS (
    SELECT * FROM (
        SELECT day, next_day, line_id, {select_csv_fields(_DELIVERY_FIELDS)},
            sha256(array_to_string(list_filter(
                list_transform(list_sort(names), lambda name: cells[list_position(names, name)]),
                lambda cell: cell <> ''), '||')) AS hash_value
        FROM {SPLIT_LINES} JOIN counting USING (file_id) WHERE cells IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY day, cle_interop ORDER BY line_id) = 1)
SELECT day, operation, {FIELDS}, voie_nom_regional, hash_value FROM {_DELIVERY_CHANGES}
"""

PUBLISH_LATEST_SNAPSHOT = (
    f"SELECT {FIELDS}, {fingerprint('s')} AS hash_value FROM {LATEST} s"
)

REPLAY_DRIFT = f"""
WITH last_changes AS (
    SELECT * FROM ({INTEGRATE_ALL_DAYS})
    QUALIFY row_number() OVER (PARTITION BY cle_interop ORDER BY day DESC) = 1)
SELECT operation, {FIELDS}
FROM {diff_sql("(FROM last_changes WHERE operation <> 'DELETE')", LATEST)}
"""

BACKFILL_LATE_DAY = f"""
SELECT day, operation, {FIELDS} FROM {diff_sql(previous_snapshots(), SNAPSHOTS, on=DAY_JOIN_KEYS)}
WHERE day IN (SELECT day FROM {FILE_DAYS} WHERE nth IN (3, 4))
"""

FULL_CYCLE_COMMANDS = f"""
WITH hashed AS (SELECT day, cle_interop, {fingerprint("s")} AS hash FROM {SNAPSHOTS} s),
sizes AS (SELECT day, count(*) AS addresses FROM hashed GROUP BY day),
common AS (
    SELECT o.day AS old_day, n.day AS new_day, count(*) AS keys,
        count(*) FILTER (o.hash <> n.hash) AS updates
    FROM hashed o JOIN hashed n ON {same_key("o", "n")} GROUP BY ALL)
SELECT o.day AS old_day, n.day AS new_day, o.addresses AS old_addresses,
    n.addresses AS new_addresses, n.addresses - coalesce(keys, 0) AS insertions,
    o.addresses - coalesce(keys, 0) AS deletions, coalesce(updates, 0) AS updates
FROM sizes o JOIN sizes n ON o.day < n.day
LEFT JOIN common ON old_day = o.day AND new_day = n.day
"""
