"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

Those modules are naive reference implementations that fully reconstruct every state they use. They
are intentionally slow and share no logic with the Spark code that is tested against them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from snapledger.schema import ADDRESS_FIELDS

FIELDS = ", ".join(f'"{name}"' for name in ADDRESS_FIELDS)
DEPARTEMENT = "left(commune_insee, 2)"
DECIMAL_PATTERN = "'-?[0-9]+([.][0-9]+)?'"
IDENTIFIER = "regexp_extract(uid_adresse, '@a:([^ ]*)', 1)"

CHANGES = "(SELECT DISTINCT * FROM address_changes)"
SNAPSHOTS = """(
    SELECT * FROM address_snapshots
    QUALIFY row_number() OVER (PARTITION BY day, cle_interop ORDER BY line_id) = 1)"""
LATEST = (
    f"(SELECT * FROM {SNAPSHOTS} WHERE day = (SELECT max(day) FROM address_snapshots))"
)
REPLICA = """(
    SELECT * FROM address_replica
    QUALIFY row_number() OVER (PARTITION BY cle_interop ORDER BY row_id) = 1)"""
FILE_DAYS = """(
    SELECT day, lag(day) OVER (ORDER BY day) AS previous_day,
        row_number() OVER (ORDER BY day) AS nth
    FROM (SELECT DISTINCT day FROM address_snapshots))"""
LOG_DAYS = """(
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM address_changes)"""
# Each change, with the previous change for the same key in the ``prior`` struct.
CHANGES_WITH_PRIOR = f"""(
    SELECT c.*, lag(c) OVER (PARTITION BY cle_interop ORDER BY day, change_id) AS prior
    FROM {CHANGES} c)"""


def qualify_fields(alias: str, names: Iterable[str] = ADDRESS_FIELDS) -> str:
    return ", ".join(f'{alias}."{name}"' for name in names)


def same(old_alias: str, new_alias: str, names: Iterable[str] = ADDRESS_FIELDS) -> str:
    return (
        "("
        + " AND ".join(
            f'{old_alias}."{n}" IS NOT DISTINCT FROM {new_alias}."{n}"' for n in names
        )
        + ")"
    )


def same_key(old_alias: str, new_alias: str) -> str:
    return same(old_alias, new_alias, ["cle_interop"])


def fingerprint(alias: str) -> str:
    return f"sha256(concat_ws('||', {qualify_fields(alias, sorted(ADDRESS_FIELDS))}))"


def parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"""


def number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) THEN try_cast({expr} AS DOUBLE) END"


def parcel_list(expr: str) -> str:
    entries = f"list_transform(string_split(coalesce({expr}, ''), '|'), lambda p: trim(p, ' '))"
    return f"list_sort(list_distinct(list_filter({entries}, lambda p: p <> '')))"


def last_changes(condition: str = "true") -> str:
    return f"""(
        SELECT * FROM {CHANGES} WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY cle_interop ORDER BY day DESC, change_id DESC) = 1)"""


def state_at(day: str) -> str:
    return (
        f"(SELECT * FROM {last_changes(f'day <= {day}')} WHERE operation <> 'DELETE')"
    )


def states_by_day(days: str) -> str:
    """Build a subquery returning the full table state for each ``day`` in the ``days`` relation."""
    return f"""(
        SELECT d.day, {qualify_fields("c")}
        FROM {days} d JOIN (
            SELECT *, lead(day, 1, DATE '9999-12-31') OVER (
                PARTITION BY cle_interop ORDER BY day, change_id) AS replaced_on
            FROM {CHANGES}) c
        ON c.day <= d.day AND d.day < c.replaced_on WHERE c.operation <> 'DELETE')"""


def previous_snapshots(snapshots: str = SNAPSHOTS) -> str:
    """Build a subquery that shifts each snapshot's ``day`` to the next available snapshot day."""
    return f"""(
        SELECT s.* REPLACE (d.day AS day) FROM {snapshots} s
        JOIN {FILE_DAYS} d ON s.day = d.previous_day)"""


def diff_sql(
    old: str,
    new: str,
    unchanged_condition: str = same("o", "n"),
    on: Sequence[str] = ("cle_interop",),
    names: Sequence[str] = ADDRESS_FIELDS,
) -> str:
    """Build a diff subquery from two anti joins and an inner join.

    It selects ``operation``, the ``names`` columns, and ``day`` if that is a join key.
    """
    columns = ["day", *names] if "day" in on else names
    return f"""(
        WITH o AS {old}, n AS {new}
        SELECT 'INSERT' AS operation, {qualify_fields("n", columns)}
        FROM n ANTI JOIN o ON {same("o", "n", on)}
        UNION ALL
        SELECT 'DELETE', {qualify_fields("o", columns)} FROM o ANTI JOIN n ON {same("o", "n", on)}
        UNION ALL
        SELECT 'UPDATE', {qualify_fields("n", columns)} FROM n JOIN o ON {same("o", "n", on)}
        WHERE NOT ({unchanged_condition}))"""


SAME_FINGERPRINT = f"{fingerprint('o')} = {fingerprint('n')}"
DAY_JOIN_KEYS = ("day", "cle_interop")

_CSV_FIELD = '("([^"]|"")*"|[^";]*)'
# Each line with its file's header ``names`` and its parsed ``cells`` (null if the line is blank or
# has malformed quoting).
SPLIT_LINES = f"""(
    SELECT l.*, string_split(f.header_text, ';') AS names,
        CASE WHEN trim(line_text, ' ') <> ''
            AND regexp_full_match(line_text, '{_CSV_FIELD}(;{_CSV_FIELD})*')
        THEN list_transform(
            regexp_extract_all(line_text || ';', '{_CSV_FIELD};', 1),
            lambda v: CASE WHEN v LIKE '"%' THEN replace(v[2:-2], '""', '"') ELSE v END)
        END AS cells
    FROM csv_lines l LEFT JOIN csv_files f USING (file_id))"""


def select_csv_fields(names: Iterable[str]) -> str:
    return ", ".join(
        f"nullif(cells[list_position(names, '{n}')], '') AS \"{n}\"" for n in names
    )
