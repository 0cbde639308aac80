"""DuckDB reference queries for the change log replay plans."""

from snapledger.plans.shared_sql import (
    DAY_JOIN_KEYS,
    CHANGES,
    FIELDS,
    LOG_DAYS,
    REPLICA,
    CHANGES_WITH_PRIOR,
    diff_sql,
    qualify_fields,
    last_changes,
    same_key,
    state_at,
    states_by_day,
)

_MID_2024 = "DATE '2024-06-30'"
_QUARTER_ENDS = """(
    SELECT last_day(DATE '2023-03-01' + INTERVAL (3 * n) MONTH) AS day FROM range(8) t(n))"""

RECOMPUTE_DUMP_AT_DATE = f"SELECT {FIELDS} FROM {state_at(_MID_2024)}"

RECOMPUTE_FROM_CHECKPOINTS = (
    f"SELECT day AS as_of, {FIELDS} FROM {states_by_day(_QUARTER_ENDS)}"
)

RECOMPUTE_AS_KNOWN_AT = f"""
SELECT k.change_id, {qualify_fields("k")}, k.change_id <> n.change_id AS revised
FROM {last_changes(f"day <= {_MID_2024} AND written_at < TIMESTAMP '2024-07-01'")} k
JOIN {last_changes(f"day <= {_MID_2024}")} n ON {same_key("k", "n")}
WHERE k.operation <> 'DELETE'
"""

EXPORT_DUMP_AS_CSV = f"""
SELECT cle_interop, array_to_string(list_transform([{FIELDS}], lambda v:
    CASE WHEN regexp_matches(v, '[;"\\r\\n]') THEN '"' || replace(v, '"', '""') || '"'
        ELSE coalesce(v, '') END), ';') AS line_text
FROM {state_at(_MID_2024)}
"""

OPERATION_BREAKDOWN = f"""
SELECT operation, count(*) AS count FROM address_changes WHERE day <= {_MID_2024} GROUP BY ALL
"""

LATEST_OPERATION_PER_KEY = f"""
SELECT change_id, day, operation, {FIELDS}, hash_value FROM {last_changes()}
"""

NET_CHANGES_BETWEEN_DATES = f"""
SELECT * FROM {diff_sql(state_at("DATE '2023-12-31'"), state_at(_MID_2024))}
"""

LOOKUP_AS_OF = f"""
WITH matched AS (
    SELECT lookup_id, l.cle_interop, as_of, c.change_id, c.day AS changed_on, c.operation
    FROM address_lookups l LEFT JOIN {CHANGES} c ON c.cle_interop = l.cle_interop AND c.day <= as_of
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY c.day DESC, c.change_id DESC) = 1)
SELECT lookup_id, m.cle_interop, as_of,
    CASE WHEN m.cle_interop IS NULL OR as_of IS NULL THEN 'invalid'
        WHEN m.change_id IS NULL THEN 'unknown' WHEN m.operation = 'DELETE' THEN 'deleted'
        ELSE 'live' END AS status,
    m.change_id, changed_on, commune_insee, voie_nom, numero, suffixe, long, lat
FROM matched m LEFT JOIN {CHANGES} c ON c.change_id = m.change_id AND c.operation <> 'DELETE'
"""

ADDRESS_VERSIONS = f"""
WITH numbered AS (
    SELECT *, day - row_number() OVER (PARTITION BY {FIELDS} ORDER BY day)::INT AS run
    FROM {states_by_day(LOG_DAYS)})
SELECT row_number() OVER (PARTITION BY cle_interop ORDER BY min(day))::INT AS version,
    min(day) AS valid_from,
    CASE WHEN max(day) < (SELECT max(day) FROM address_changes) THEN max(day) + 1 END AS valid_to,
    {FIELDS}
FROM numbered GROUP BY run, {FIELDS}
"""

CHANGE_FEED_WITH_BEFORE_IMAGES = f"""
SELECT change_id, 'after' AS image, day, operation, {FIELDS} FROM {CHANGES}
WHERE operation <> 'DELETE'
UNION ALL
SELECT change_id, 'before', day, operation, {qualify_fields("prior")} FROM {CHANGES_WITH_PRIOR}
WHERE prior.operation <> 'DELETE'
"""

MERGE_CHANGES_INTO_REPLICA = f"""
WITH recent AS {last_changes("day > DATE '2024-10-15'")}
SELECT {FIELDS}, hash_value, 'log' AS origin FROM recent WHERE operation <> 'DELETE'
UNION ALL
SELECT {FIELDS}, hash_value, 'replica'
FROM {REPLICA} r ANTI JOIN recent ON {same_key("r", "recent")}
"""

_MONTH_ENDS = f"(SELECT DISTINCT last_day(day) AS day FROM {LOG_DAYS})"
_PUBLISHED_DUMPS = f"""(
    SELECT m.day, {qualify_fields("c")}
    FROM {_MONTH_ENDS} m JOIN {CHANGES} c ON c.day <= m.day AND c.written_at::DATE <= m.day
    QUALIFY operation <> 'DELETE' AND row_number() OVER (
        PARTITION BY m.day, cle_interop ORDER BY c.day DESC, change_id DESC) = 1)"""

RESTATE_PUBLISHED_DUMPS = f"""
SELECT day AS as_of, operation, {FIELDS}
FROM {diff_sql(_PUBLISHED_DUMPS, states_by_day(_MONTH_ENDS), on=DAY_JOIN_KEYS)}
"""
