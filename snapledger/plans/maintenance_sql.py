"""DuckDB reference queries for change log maintenance and audits."""

from snapledger.plans.shared_sql import (
    DAY_JOIN_KEYS,
    CHANGES,
    DEPARTEMENT,
    FIELDS,
    LOG_DAYS,
    REPLICA,
    CHANGES_WITH_PRIOR,
    diff_sql,
    fingerprint,
    last_changes,
    same,
    same_key,
    state_at,
    states_by_day,
)

_PERIOD_DIFF = diff_sql("(FROM earlier)", "(FROM ends)", on=DAY_JOIN_KEYS)

LOG_RANGE_EXTRACT = f"""
SELECT change_id, day, operation, {FIELDS}, hash_value, written_at FROM {CHANGES}
WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

LOG_RETENTION_REBASE = f"""
SELECT change_id, day, operation, {FIELDS}, hash_value FROM {CHANGES} WHERE day > DATE '2024-01-01'
UNION ALL
SELECT change_id, DATE '2024-01-01', 'INSERT', {FIELDS}, hash_value
FROM {state_at("DATE '2024-01-01'")}
"""

LOG_COMPACT_TO_MONTHS = f"""
WITH months AS (SELECT DISTINCT last_day(day) AS day FROM {LOG_DAYS}),
ends AS {states_by_day("months")},
earlier AS (SELECT * REPLACE (last_day(day + 1) AS day) FROM ends)
SELECT day AS month_end, operation, {FIELDS} FROM {_PERIOD_DIFF}
WHERE day IN (FROM months)
"""

LOG_REPAIR = f"""
WITH ends AS {states_by_day(LOG_DAYS)},
earlier AS (SELECT * REPLACE (day + 1 AS day) FROM ends)
SELECT day, operation, {FIELDS}, {fingerprint("c")} AS hash_value FROM {_PERIOD_DIFF} c
WHERE day <= (SELECT max(day) FROM address_changes)
"""

REVERT_BAD_DAY = f"""
SELECT *, EXISTS (
    SELECT 1 FROM address_changes later
    WHERE later.day > DATE '2024-09-17' AND {same_key("later", "c")}) AS conflict
FROM {diff_sql(state_at("DATE '2024-09-17'"), state_at("DATE '2024-09-16'"))} c
"""

LOG_SEQUENCE_AUDIT = f"""
WITH judged AS (
    SELECT *, coalesce(prior.operation <> 'DELETE', false) AS live
    FROM {CHANGES_WITH_PRIOR} JOIN (
        SELECT change_id, count(*) AS copies FROM address_changes GROUP BY 1) USING (change_id))
SELECT change_id, finding, day, cle_interop FROM judged, LATERAL (VALUES
    ('repeated', copies > 1),
    ('same_day', prior.day = day),
    ('insert_on_live', operation = 'INSERT' AND live),
    ('update_on_absent', operation = 'UPDATE' AND NOT live),
    ('delete_on_absent', operation = 'DELETE' AND NOT live),
    ('empty_update', operation = 'UPDATE' AND live AND hash_value = prior.hash_value),
    ('delete_mismatch', operation = 'DELETE' AND live AND hash_value <> prior.hash_value))
    AS findings(finding, applies)
WHERE applies
"""

STORED_HASH_AUDIT = f"""
SELECT table_name, record_id, cle_interop, hash_value AS stored_hash,
    {fingerprint("r")} AS actual_hash, lower(stored_hash) = actual_hash AS case_only
FROM (
    SELECT 'address_changes' AS table_name, change_id AS record_id, {FIELDS}, hash_value
    FROM address_changes
    UNION SELECT 'address_replica', row_id, {FIELDS}, hash_value FROM address_replica) r
WHERE stored_hash <> actual_hash
"""

RECONCILE_REPLICA_WITH_LOG = f"""
WITH copied AS (
    SELECT *, (SELECT max(day) FROM address_changes c
        WHERE c.operation <> 'DELETE' AND {same("c", "r")}) AS matched_day
    FROM {REPLICA} r)
SELECT coalesce(r.cle_interop, l.cle_interop) AS cle_interop,
    CASE WHEN row_id IS NULL THEN 'missing' WHEN change_id IS NULL THEN 'unknown'
        WHEN operation = 'DELETE' THEN 'deleted' WHEN {same("l", "r")} THEN 'current'
        WHEN matched_day IS NOT NULL THEN 'stale' ELSE 'edited' END AS status,
    matched_day
FROM copied r FULL JOIN {last_changes()} l ON {same_key("r", "l")}
WHERE row_id IS NOT NULL OR operation <> 'DELETE'
"""

CHANGE_AUDIT_SAMPLE = f"""
SELECT change_id, {DEPARTEMENT} AS departement, operation,
    row_number() OVER (stratum ORDER BY sha256(change_id::VARCHAR))::INT AS place, day, cle_interop,
    count(*) OVER stratum AS population
FROM {CHANGES} WINDOW stratum AS (PARTITION BY {DEPARTEMENT}, operation) QUALIFY place <= 20
"""
