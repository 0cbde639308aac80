"""DuckDB reference queries for the expected streaming results after all input is processed."""

from snapledger.plans.integration_sql import INTEGRATE_ALL_DAYS
from snapledger.plans.shared_sql import CHANGES, DEPARTEMENT, FIELDS, last_changes

STREAM_INTEGRATE_SNAPSHOTS = INTEGRATE_ALL_DAYS

STREAM_LATEST_STATE = f"""
SELECT change_id, day, {FIELDS} FROM {last_changes()} WHERE operation <> 'DELETE'
"""

STREAM_DEPARTMENT_REPORT = f"""
SELECT {DEPARTEMENT} AS departement, count(*) AS addresses,
    count(DISTINCT commune_insee) AS communes
FROM ({STREAM_LATEST_STATE}) GROUP BY ALL
"""

STREAM_WEEKLY_CHANGE_COUNTS = f"""
SELECT date_trunc('week', day)::DATE AS week_start, {DEPARTEMENT} AS departement, operation,
    count(*) AS changes, count(*) FILTER (written_at::DATE > day) AS late_changes
FROM {CHANGES} GROUP BY ALL
"""

STREAM_EDIT_SESSIONS = f"""
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY commune_insee ORDER BY day) AS gap
    FROM {CHANGES} WHERE commune_insee IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY commune_insee ORDER BY day) AS burst
    FROM gaps)
SELECT commune_insee, min(day) AS first_day, max(day) AS last_day, count(*) AS changes,
    count(*) FILTER (operation = 'DELETE') AS deletions
FROM numbered GROUP BY commune_insee, burst
"""

STREAM_OUTDATED_LOOKUPS = """
SELECT DISTINCT lookup_id, change_id, cle_interop, requested_at, operation, day, written_at
FROM address_lookups JOIN address_changes USING (cle_interop)
WHERE written_at > requested_at AND written_at <= requested_at + INTERVAL 168 HOUR
"""
