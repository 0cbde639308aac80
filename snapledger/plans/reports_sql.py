"""DuckDB reference queries for the expected report results."""

from snapledger.plans.shared_sql import (
    CHANGES,
    DEPARTEMENT,
    FIELDS,
    LATEST,
    LOG_DAYS,
    number,
    parcel_list,
    parse_date_sql,
    state_at,
    states_by_day,
)

_MONTH = "date_trunc('month', day)::DATE"
_ROW_BYTES = f"strlen(concat({FIELDS})) + 19"
_MEASURES = """count(*) FILTER (operation = 'INSERT') AS insertions,
    count(*) FILTER (operation = 'UPDATE') AS updates,
    count(*) FILTER (operation = 'DELETE') AS deletions, count(DISTINCT cle_interop) AS addresses"""


def _department_stats_sql(relation: str) -> str:
    return f"""
SELECT {DEPARTEMENT} AS departement, count(*) AS addresses,
    count(DISTINCT commune_insee) AS communes
FROM {relation} GROUP BY ALL
"""


def _report_sql(relation: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY d.addresses DESC, departement NULLS FIRST)::INT AS place,
    departement, format('{{:,}}', d.addresses) AS addresses, communes,
    (SELECT count(*) FROM {relation}) AS total_addresses,
    (SELECT count(*) FROM (SELECT DISTINCT commune_insee FROM {relation})) AS total_communes,
    count(*) OVER () AS departments,
    format('{{:,}}', round_even(avg(d.addresses) OVER (), 0)::BIGINT) AS avg_addresses,
    format('{{:,}}', min(d.addresses) OVER ()) AS min_addresses,
    format('{{:,}}', max(d.addresses) OVER ()) AS max_addresses
FROM ({_department_stats_sql(relation)}) d QUALIFY place <= 10
"""


DEPARTMENT_STATS = _department_stats_sql(LATEST)

REPORT_LATEST = _report_sql(LATEST)

REPORT_SNAPSHOT_FOLDER = f"""
SELECT 'dump' AS dataset, * FROM ({_report_sql(state_at("DATE '2024-06-30'"))})
UNION ALL
SELECT 'export', * FROM ({_report_sql("address_export")})
"""

TYPED_ADDRESS_TABLE = f"""
SELECT cle_interop, {DEPARTEMENT} AS departement,
    nullif(regexp_extract(uid_adresse, '@a:([^ ]*)', 1), '') AS address_uid,
    nullif(regexp_extract(uid_adresse, '@v:([^ ]*)', 1), '') AS street_uid,
    CASE WHEN regexp_full_match(numero, '[0-9]{{1,9}}') THEN numero::INT END AS numero,
    {number("x")} AS x, {number("y")} AS y, {number("long")} AS long, {number("lat")} AS lat,
    {parse_date_sql("date_der_maj")} AS date_der_maj,
    CASE certification_commune WHEN '1' THEN true WHEN '0' THEN false END AS certified,
    {parcel_list("cad_parcelles")} AS parcels
FROM {LATEST}
"""

DAILY_ADDRESS_COUNTS = f"""
SELECT day, {DEPARTEMENT} AS departement, count(*) AS addresses,
    count(*) FILTER (certification_commune = '1') AS certified
FROM {states_by_day(LOG_DAYS)} GROUP BY ALL
"""

MONTHLY_DEPARTMENT_REPORT = f"""
WITH counted AS (
    SELECT day AS month_end, {DEPARTEMENT} AS departement, count(*) AS addresses,
        count(DISTINCT commune_insee) AS communes
    FROM {states_by_day(f"(SELECT DISTINCT last_day(day) AS day FROM {LOG_DAYS})")} GROUP BY ALL)
SELECT n.*, row_number() OVER (
        PARTITION BY n.month_end
        ORDER BY n.addresses DESC, n.departement NULLS FIRST)::INT AS place,
    n.addresses - coalesce(o.addresses, 0) AS growth
FROM counted n LEFT JOIN counted o
    ON last_day(o.month_end + 1) = n.month_end AND o.departement IS NOT DISTINCT FROM n.departement
"""

CHANGE_ROLLUP = f"""
SELECT {_MONTH} AS month, 'commune' AS level, {DEPARTEMENT} AS departement, commune_insee,
    {_MEASURES}
FROM {CHANGES} GROUP BY 1, 3, 4
UNION ALL SELECT {_MONTH}, 'departement', {DEPARTEMENT}, NULL, {_MEASURES}
FROM {CHANGES} GROUP BY 1, 3
UNION ALL SELECT {_MONTH}, 'all', NULL, NULL, {_MEASURES} FROM {CHANGES} GROUP BY 1
"""

TOP_CHANGED_COMMUNES = f"""
SELECT year, departement, row_number() OVER (
        PARTITION BY year, departement ORDER BY addresses DESC, commune_insee)::INT AS place,
    commune_insee, addresses
FROM (
    SELECT year(day)::INT AS year, {DEPARTEMENT} AS departement, commune_insee,
        count(DISTINCT cle_interop) AS addresses
    FROM address_changes
    WHERE operation IN ('UPDATE', 'DELETE')
        AND commune_insee IS NOT NULL AND cle_interop IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 3
"""

CHANGE_SPIKE_DAYS = f"""
WITH counted AS (
    SELECT day, {DEPARTEMENT} AS departement, count(*) AS changes FROM {CHANGES} GROUP BY ALL)
SELECT n.day, n.departement, n.changes, coalesce(sum(o.changes), 0) / 28 AS usual
FROM counted n LEFT JOIN counted o
    ON o.departement IS NOT DISTINCT FROM n.departement AND n.day - o.day BETWEEN 1 AND 28
WHERE n.day >= (SELECT min(day) + 28 FROM address_changes) AND n.changes >= 5
GROUP BY ALL HAVING 28 * n.changes > 10 * coalesce(sum(o.changes), 0)
"""

STORAGE_SAVINGS = f"""
SELECT month, coalesce(l.n, 0) AS log_rows, coalesce(l.size, 0)::BIGINT AS log_bytes,
    coalesce(f.n, 0) AS full_rows, coalesce(f.size, 0)::BIGINT AS full_bytes,
    1 - log_bytes / nullif(full_bytes, 0) AS saving
FROM (SELECT DISTINCT {_MONTH} AS month FROM {LOG_DAYS})
LEFT JOIN (
    SELECT {_MONTH} AS month, count(*) AS n, sum({_ROW_BYTES}) AS size FROM {CHANGES} GROUP BY 1) l
    USING (month)
LEFT JOIN (
    SELECT {_MONTH} AS month, count(*) AS n, sum({_ROW_BYTES}) AS size
    FROM {states_by_day(LOG_DAYS)} GROUP BY 1) f
    USING (month)
"""
