"""Test data builders for the worked examples."""

from datetime import datetime

from tests.awkward_tables import python_fingerprint
from tests.support import address, make_change_rows, jan

INS, UPD, DEL = "INSERT", "UPDATE", "DELETE"


def make_address(key, street=None, commune=None, **fields):
    return address(key, voie_nom=street, commune_insee=commune, **fields)


def log(*changes, repeated=(), **overrides):
    """Build a change log from (day, operation, address) tuples, indexed from 0.

    An integer day means that day of January. Changes whose indices are in ``repeated`` are
    duplicated. Each keyword in ``overrides`` names a column and maps indices to replacement values.
    """
    rows = make_change_rows(
        *((jan(day) if isinstance(day, int) else day, *rest) for day, *rest in changes)
    )
    for column, values in overrides.items():
        for index, value in values.items():
            rows[index][column] = value
    return {"address_changes": rows + [rows[index] for index in repeated]}


def files(addresses_by_day):
    """Build daily address snapshots for January. Line IDs for day 2 are 200, 201 and so on."""
    rows = [
        fields | {"day": jan(day), "line_id": 100 * day + line_index}
        for day, addresses in addresses_by_day.items()
        for line_index, fields in enumerate(addresses)
    ]
    return {"address_snapshots": rows[::-1]}


def replica(*addresses):
    hashed_rows = (
        {"hash_value": python_fingerprint(fields)} | fields for fields in addresses
    )
    return {
        "address_replica": [
            fields | {"row_id": n} for n, fields in enumerate(hashed_rows)
        ]
    }


def make_commune_registry(*communes):
    columns = ("commune_insee", "commune_nom", "merged_into")
    return {"communes": [dict(zip(columns, commune)) for commune in communes]}


def deliveries(*file_specs):
    """Build CSV delivery tables from (raw date string, header, *lines) tuples.

    File IDs start at 1. Line IDs for file 2 are 200, 201 and so on.
    """
    file_rows, line_rows = [], []
    for n, (day_text, header, *lines) in enumerate(file_specs, 1):
        metadata = {
            "file_id": n,
            "file_name": f"{n}.csv",
            "received_at": datetime(2025, 2, n),
        }
        file_rows.append(metadata | {"day_text": day_text, "header_text": header})
        line_rows += [
            {"file_id": n, "line_id": 100 * n + i, "line_text": line}
            for i, line in enumerate(lines)
        ]
    return {"csv_files": file_rows, "csv_lines": line_rows}
