"""DuckDB reference queries for the address history analyses."""

from snapledger.plans.shared_sql import (
    CHANGES,
    FIELDS,
    IDENTIFIER,
    LATEST,
    LOG_DAYS,
    CHANGES_WITH_PRIOR,
    qualify_fields,
    number,
    parcel_list,
    same,
    same_key,
    states_by_day,
)
from snapledger.schema import ADDRESS_FIELDS

_UPDATES = f"(FROM {CHANGES_WITH_PRIOR} WHERE operation = 'UPDATE' AND prior.operation <> 'DELETE')"
# Transitive closure over ``links`` (key, token): all pairs of keys connected by shared tokens.
_REACHABLE_KEYS = """
    SELECT cle_interop, cle_interop AS other FROM links
    UNION
    SELECT reached.cle_interop, b.cle_interop
    FROM reached JOIN links a ON a.cle_interop = reached.other JOIN links b ON a.token = b.token"""
# DuckDB has no Unicode decomposition, but stripping accents is equivalent for Latin-script names.
_NORMALIZE_TEXT_TEMPLATE = (
    "regexp_replace(lower(strip_accents({})), '[^\\pL0-9]', '', 'g')"
)

ADDRESS_LIFECYCLE = f"""
WITH alive AS (SELECT cle_interop, count(*) AS days FROM {states_by_day(LOG_DAYS)} GROUP BY 1)
SELECT c.cle_interop, min(day) AS first_day, max(day) AS last_day,
    count(*) FILTER (operation = 'INSERT') AS insertions,
    count(*) FILTER (operation = 'UPDATE') AS updates,
    count(*) FILTER (operation = 'DELETE') AS deletions,
    last(operation ORDER BY day, change_id) <> 'DELETE' AS live, coalesce(max(days), 0) AS days_live
FROM {CHANGES} c LEFT JOIN alive ON {same_key("c", "alive")} GROUP BY 1
"""

DELETED_THEN_RESTORED = f"""
SELECT cle_interop, prior.day + 1 AS deleted_on, day AS restored_on,
    (day - prior.day - 1)::INT AS gap_days, {same("prior", "n")} AS unchanged
FROM (
    SELECT s.*, lag(s) OVER (PARTITION BY cle_interop ORDER BY day) AS prior
    FROM {states_by_day(LOG_DAYS)} s) n
WHERE day - prior.day > 1
"""

FLAPPING_ADDRESSES = f"""
WITH remaining AS (
    FROM {CHANGES} WHERE operation <> 'DELETE' QUALIFY hash_value IS DISTINCT FROM
        lag(hash_value) OVER (PARTITION BY cle_interop ORDER BY day, change_id)),
marked AS (
    SELECT *, hash_value = lag(hash_value, 2) OVER (
        PARTITION BY cle_interop ORDER BY day, change_id) AS reversal
    FROM remaining)
SELECT cle_interop, count(*) FILTER (reversal) AS reversals, count(DISTINCT hash_value) AS contents,
    min(day) FILTER (reversal) AS first_reversal, max(day) FILTER (reversal) AS last_reversal
FROM marked GROUP BY 1 HAVING reversals >= 3
"""

FIELD_CHANGE_FREQUENCY = f"""
SELECT date_trunc('month', day)::DATE AS month, field, count(*) FILTER (was IS NULL) AS filled,
    count(*) FILTER (became IS NULL) AS cleared, count(*) FILTER (was <> became) AS altered
FROM (
    SELECT day, unnest({list(ADDRESS_FIELDS)}) AS field, unnest([{qualify_fields("prior")}]) AS was,
        unnest([{FIELDS}]) AS became
    FROM {_UPDATES})
WHERE was IS DISTINCT FROM became GROUP BY ALL
"""

SILENT_UPDATES = f"""
SELECT year(day)::INT AS year, source, count(*) AS updates,
    count(*) FILTER ({same("prior", "u", ["date_der_maj"])}) AS silent,
    silent / updates AS silent_share
FROM {_UPDATES} u WHERE NOT {same("prior", "u", sorted({*ADDRESS_FIELDS} - {"date_der_maj"}))}
GROUP BY 1, 2
"""

STREET_RENAMES = f"""
SELECT day, regexp_extract(cle_interop, '^[^_]*_[^_]*') AS street, prior.voie_nom AS old_name,
    voie_nom AS new_name, count(DISTINCT cle_interop) AS addresses,
    {_NORMALIZE_TEXT_TEMPLATE.format("prior.voie_nom")} = {_NORMALIZE_TEXT_TEMPLATE.format("voie_nom")} AS respelling
FROM {_UPDATES} WHERE len(string_split(cle_interop, '_')) > 2 AND prior.voie_nom <> voie_nom
GROUP BY ALL
"""

POSITION_MOVES = f"""
SELECT change_id, day, cle_interop, prior.day AS previous_day,
    sqrt(pow({number("x")} - {number("prior.x")}, 2) + pow({number("y")} - {number("prior.y")}, 2))
        AS metres
FROM {_UPDATES} WHERE metres > 100
"""

REKEYED_ADDRESSES = f"""
WITH paired AS (
    SELECT day, {IDENTIFIER} AS address_uid,
        list(DISTINCT cle_interop) FILTER (operation = 'DELETE') AS deleted,
        list(DISTINCT cle_interop) FILTER (operation = 'INSERT') AS inserted
    FROM address_changes WHERE cle_interop IS NOT NULL GROUP BY ALL)
SELECT day, address_uid, deleted[1] AS old_key, inserted[1] AS new_key,
    CASE WHEN split_part(old_key, '_', 1) <> split_part(new_key, '_', 1) THEN 'commune'
        WHEN split_part(old_key, '_', 2) <> split_part(new_key, '_', 2) THEN 'street'
        ELSE 'number' END AS kind
FROM paired
WHERE trim(address_uid, '0-') <> '' AND len(deleted) = 1 AND len(inserted) = 1
    AND old_key <> new_key
"""

ADDRESS_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT cle_interop,
        CASE WHEN trim({IDENTIFIER}, '0-') <> '' THEN {IDENTIFIER} END AS token
    FROM address_changes WHERE cle_interop IS NOT NULL),
reached AS ({_REACHABLE_KEYS})
SELECT cle_interop, min(other) AS identity_key, count(*) AS group_size FROM reached GROUP BY 1
"""

PARCEL_SITE_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT cle_interop, unnest({parcel_list("cad_parcelles")}) AS token FROM {LATEST}
    WHERE cle_interop IS NOT NULL),
reached AS ({_REACHABLE_KEYS})
SELECT reached.cle_interop, min(other) AS site_key, count(DISTINCT other) AS addresses,
    count(DISTINCT token) AS parcels
FROM reached JOIN links ON links.cle_interop = other GROUP BY 1
"""

COMMUNE_SUCCESSOR_REPORT = f"""
WITH RECURSIVE walks AS (
    SELECT commune_insee, commune_insee AS reached, [commune_insee] AS path FROM communes
    UNION ALL
    SELECT w.commune_insee, merged_into, list_append(path, merged_into)
    FROM walks w JOIN communes c ON c.commune_insee = w.reached
    WHERE merged_into IS NOT NULL AND NOT list_contains(path, merged_into)),
ended AS (
    FROM walks
    WHERE reached NOT IN (SELECT commune_insee FROM communes WHERE merged_into IS NOT NULL)),
counted AS (SELECT commune_insee, count(*) AS n FROM {LATEST} GROUP BY 1)
SELECT commune_insee, reached AS successor, (len(path) - 1)::INT AS hops,
    coalesce(n, 0) AS addresses,
    CASE WHEN reached IS NOT NULL THEN sum(coalesce(n, 0)) OVER (PARTITION BY reached)::BIGINT END
        AS successor_addresses
FROM communes LEFT JOIN ended USING (commune_insee) LEFT JOIN counted USING (commune_insee)
"""
