"""DuckDB reference queries for the data quality checks on delivered files."""

from snapledger.plans.shared_sql import (
    DECIMAL_PATTERN,
    FIELDS,
    LATEST,
    SNAPSHOTS,
    SPLIT_LINES,
    select_csv_fields,
    previous_snapshots,
    fingerprint,
    number,
    parse_date_sql,
    same_key,
)
from snapledger.schema import ADDRESS_FIELDS, POSITION_FIELDS

_STANDARD_COLUMN_ORDER = str(list(ADDRESS_FIELDS))
_UNPIVOTED_FIELDS = f"""(
    SELECT day, cle_interop, unnest({_STANDARD_COLUMN_ORDER}) AS field, unnest([{FIELDS}]) AS value
    FROM address_snapshots)"""

CSV_SNAPSHOT_SCAN = f"""
SELECT line_id, file_id, {select_csv_fields(ADDRESS_FIELDS)}
FROM {SPLIT_LINES} WHERE names IS NOT NULL AND cells IS NOT NULL
"""

CSV_LINE_QUARANTINE = f"""
SELECT line_id, file_id,
    CASE WHEN names IS NULL THEN 'unknown_file'
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN cells IS NULL THEN 'misquoted'
        WHEN len(cells) < len(names) THEN 'too_few_fields'
        WHEN len(cells) > len(names) THEN 'too_many_fields'
        WHEN cells[list_position(names, 'cle_interop')] = '' THEN 'no_key' END AS reason,
    CASE WHEN names IS NOT NULL THEN len(cells)::INT END AS field_count, line_text
FROM {SPLIT_LINES} WHERE reason IS NOT NULL
"""

DELIVERY_DATE_VALIDATION = f"""
WITH dated AS (SELECT *, {parse_date_sql("day_text")} AS day FROM csv_files),
marked AS (
    SELECT *, (SELECT max(day) FROM dated e
        WHERE (e.received_at, e.file_id) < (f.received_at, f.file_id)) AS mark
    FROM dated f)
SELECT file_id, day,
    CASE WHEN day IS NULL THEN 'bad_date' WHEN day < mark THEN 'out_of_order'
        WHEN day = mark THEN 'rerun' ELSE 'new_day' END AS status,
    CASE WHEN status = 'new_day' THEN coalesce(day - mark - 1, 0)::INT END AS skipped_days,
    (SELECT count(*) FROM csv_lines l WHERE l.file_id = marked.file_id) AS line_count
FROM marked
"""

CSV_LAYOUT_DRIFT = f"""
WITH headers AS (SELECT file_id, string_split(header_text, ';') AS names FROM csv_files),
listed AS (
    SELECT DISTINCT file_id, column_name, list_position(names, column_name) AS place
    FROM headers, unnest(names || {_STANDARD_COLUMN_ORDER}) AS u(column_name))
SELECT c.file_id, column_name, place,
    CASE WHEN NOT list_contains({_STANDARD_COLUMN_ORDER}, column_name) THEN 'added'
        WHEN place IS NULL THEN 'missing'
        WHEN place <> list_position({_STANDARD_COLUMN_ORDER}, column_name) THEN 'moved'
        ELSE 'same' END AS status,
    count(*) FILTER (cells[place] <> '') AS filled
FROM listed c LEFT JOIN {SPLIT_LINES} l ON l.file_id = c.file_id GROUP BY ALL
"""

VALIDATE_ADDRESSES = f"""
SELECT line_id, rule, day, cle_interop FROM address_snapshots, LATERAL (VALUES
    ('key', regexp_full_match(cle_interop,
        '[0-9][0-9AB][0-9]{{3}}_[0-9a-z]{{4,6}}_[0-9]{{5}}(_[0-9a-z]+)*')),
    ('commune', regexp_full_match(commune_insee, '[0-9][0-9AB][0-9]{{3}}')),
    ('street', regexp_matches(voie_nom, '[^ ]')),
    ('number', regexp_full_match(numero, '[0-9]+')),
    ('coordinates', regexp_full_match(x, {DECIMAL_PATTERN}) AND regexp_full_match(y, {DECIMAL_PATTERN})
        AND regexp_full_match(long, {DECIMAL_PATTERN}) AND regexp_full_match(lat, {DECIMAL_PATTERN})),
    ('date', date_der_maj IS NULL OR {parse_date_sql("date_der_maj")} <= day),
    ('flag', certification_commune IN ('0', '1'))) AS rules(rule, holds)
WHERE holds IS NOT TRUE
"""

TRUNCATED_FILE_GUARD = f"""
SELECT o.day, left(o.commune_insee, 2) AS departement, count(*) AS previous_addresses,
    count(*) - count(n.line_id) AS missing, missing / previous_addresses AS missing_share,
    2 * missing > previous_addresses AS suspect
FROM {previous_snapshots()} o LEFT JOIN {SNAPSHOTS} n ON o.day = n.day AND {same_key("o", "n")}
GROUP BY 1, 2
"""

FIELD_PROFILE_BY_DAY = f"""
SELECT day, field, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_values, min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length
FROM {_UNPIVOTED_FIELDS} GROUP BY ALL
"""

COMMUNE_REGISTER_CHECK = f"""
SELECT coalesce(s.commune_insee, c.commune_insee) AS commune_insee,
    CASE WHEN count(c.commune_insee) = 0 THEN 'unlisted' WHEN count(line_id) = 0 THEN 'empty'
        WHEN count(merged_into) > 0 THEN 'merged' ELSE 'ok' END AS status,
    count(line_id) AS addresses,
    CASE WHEN status <> 'unlisted'
        THEN count(line_id) FILTER (s.commune_nom IS DISTINCT FROM c.commune_nom) END AS other_names
FROM {LATEST} s FULL JOIN communes c ON s.commune_insee = c.commune_insee GROUP BY 1
"""

COMMUNE_CHECKSUMS = f"""
WITH sums AS (
    SELECT day, commune_insee, count(*) AS addresses,
        bit_xor(('0x' || left({fingerprint("s")}, 15))::BIGINT) AS checksum
    FROM {SNAPSHOTS} s GROUP BY ALL)
SELECT *, NOT EXISTS (
    SELECT 1 FROM {previous_snapshots("sums")} o
    WHERE o.day = n.day AND o.commune_insee IS NOT DISTINCT FROM n.commune_insee
        AND o.addresses = n.addresses AND o.checksum = n.checksum) AS changed
FROM sums n
"""

DEDUP_FIRST_OCCURRENCE = f"""
SELECT day, line_id, {FIELDS}, copies FROM address_snapshots JOIN (
    SELECT min(line_id) AS line_id, count(*) AS copies FROM address_snapshots
    GROUP BY day, cle_interop) USING (line_id)
"""

ROW_FINGERPRINTS = f"""
SELECT line_id, day, cle_interop, {fingerprint("s")} AS hash_value FROM address_snapshots s
"""

DUPLICATE_KEY_PROFILE = f"""
WITH repeated AS (
    SELECT day, cle_interop, count(*) AS copies, count(DISTINCT [{FIELDS}]) AS variants
    FROM address_snapshots GROUP BY ALL HAVING copies > 1),
unequal AS (
    SELECT day, cle_interop, field FROM {_UNPIVOTED_FIELDS} GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
SELECT r.day, r.cle_interop, copies, variants,
    coalesce(string_agg(field, ',' ORDER BY field), '') AS varying_fields,
    CASE WHEN count(field) = 0 THEN 'identical'
        WHEN bool_and(field IN {POSITION_FIELDS}) THEN 'position_only' ELSE 'conflict' END AS kind
FROM repeated r LEFT JOIN unequal u ON r.day = u.day AND {same_key("r", "u")} GROUP BY 1, 2, 3, 4
"""

FALSE_UPDATES_FROM_DUPLICATES = f"""
WITH listed AS (
    SELECT day, cle_interop, min(line_id) AS line_id, first([{FIELDS}] ORDER BY line_id) AS kept,
        list_sort(list(DISTINCT [{FIELDS}])) AS contents
    FROM address_snapshots GROUP BY ALL)
SELECT n.day, n.cle_interop, o.line_id AS old_line_id, n.line_id AS new_line_id,
    o.contents IS NOT DISTINCT FROM n.contents AS same_rows
FROM {previous_snapshots("listed")} o JOIN listed n ON o.day = n.day AND {same_key("o", "n")}
WHERE o.kept IS DISTINCT FROM n.kept AND list_contains(n.contents, o.kept)
"""

NEAR_DUPLICATE_ADDRESSES = f"""
WITH points AS (
    SELECT * FROM (SELECT * REPLACE ({number("x")} AS x, {number("y")} AS y) FROM {LATEST})
    WHERE NOT (x = 0 AND y = 0))
SELECT a.cle_interop AS key_a, b.cle_interop AS key_b,
    sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS metres,
    a.voie_nom IS NOT DISTINCT FROM b.voie_nom AS same_street
FROM points a JOIN points b ON a.numero = b.numero AND a.suffixe IS NOT DISTINCT FROM b.suffixe
WHERE key_a < key_b AND metres < 10
"""
