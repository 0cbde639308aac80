"""Generate a small dataset of edge cases that the schemas allow but clean data lacks.

All values, including the malformed ones, are synthetic. They are drawn from small pools so that
keys, contents, days and identifiers collide often. One hot key holds a third of the rows.
"""

import hashlib
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapledger.schema import ADDRESS_FIELDS

HOT_KEY = "01001_aaaa_00001"
KEYS = [
    *(
        None,
        "",
        " ",
        "one",
        "one_two",
        "one_two_",
        "01001_AAAA_00001",
        "01001_aaaa_00001 ",
    ),
    *(
        "01001_aaaa_00002\n",
        "é_à_1",
        "～_a_1",
        "\U0001f3e0_a_1",
        "2A004_bbbb_00003_bis",
    ),
    *(f"0{n % 3}001_{'abc'[n % 2] * 4}_{n:05d}" for n in range(3, 40)),
]
_COORDINATES = [
    None,
    "",
    "0",
    "-0",
    "0.0",
    "3",
    "-4",
    "9.99",
    "10",
    "39.5",
    "41",
    "150",
    "1,5",
]
VALUE_POOLS = {
    "uid_adresse": [
        *(
            None,
            "",
            "@a:",
            " @a: @v:s",
            " @a:000-00 @v:s",
            "@v:s @a:1 @a:2",
            "x@a:1\tb",
            "@A:1",
        ),
        *(f" @a:{n} @v:s{n % 2}" for n in range(1, 90)),
    ],
    "commune_insee": [
        None,
        "",
        "1",
        "01001",
        "01002",
        "2A004",
        "2a004",
        "97101",
        " 1001",
        "%/=01",
    ],
    "commune_nom": [None, "", "Aville", "aville"],
    "commune_deleguee_insee": [None, "", "m", "m||n"],
    "commune_deleguee_nom": [None, "", "m", "n"],
    "voie_nom": [
        *(
            None,
            "",
            "  ",
            "\t",
            "Rue de l'Été",
            "RUE DE L ETE",
            "Rue de l'E\u0301te\u0301",
        ),
        *('Rue "A"; b\\', "Rue\nB", "Rue\rB", "Rue 2", "Rue ²"),
    ],
    "lieudit_complement_nom": [None, "\U0001f332", "long " * 500],
    "numero": [None, "", "1", "1", "1", "007", "12bis", "1\n", "1234567890", "٣"],
    "suffixe": [None, None, "", "bis"],
    "position": [None, "", "entrée", "bâtiment"],
    "x": [*_COORDINATES, "NaN", "1e3", "5\n", "9" * 30],
    "y": [*_COORDINATES, "3", "3", "3"],
    "long": [None, "2.5", "2.", "+2"],
    "lat": [None, "48.1", ".5"],
    "cad_parcelles": [
        *(None, "", "|", " | ", "p1|p1", " p1 | p2 ", "p2|p1", "P1", "p 3", "\tp1"),
        *(f"q{n}||q{n + 1}" for n in range(12)),
    ],
    "source": [None, "", "commune", "Commune"],
    "date_der_maj": [
        *(None, "", "2023-01-01", "2024-02-29", "2023-02-29", "2024-1-1", "2030-01-01"),
        *("2023-01-01 ", "2023-01-01\n", "0000-01-01", "1500-03-01", "2023-01-01T00"),
    ],
    "certification_commune": [None, "0", "1", "1 ", "oui"],
}
FILE_DAYS = [date(2025, 1, day) for day in (1, 2, 4, 5, 9)]
LOG_DAYS = [
    date.fromisoformat(day)
    for day in """2023-02-27 2023-03-31 2023-04-01 2023-12-31 2024-01-01 2024-01-02 2024-02-29
        2024-03-01 2024-03-08 2024-03-16 2024-03-31 2024-04-01 2024-06-30 2024-07-01 2024-09-16
        2024-09-17 2024-09-30 2024-10-15 2024-10-16 2024-12-05""".split()
]

_ADDRESS_SCHEMA = [(name, pa.string()) for name in ADDRESS_FIELDS]
_EXPORTED_FIELDS = sorted(
    {*ADDRESS_FIELDS, "voie_nom_regional"} - {"lieudit_complement_nom"}
)
_ID = pa.int64()
_TEXT = pa.string()
_DATE = pa.date32()
_MOMENT = pa.timestamp("us")
SCHEMAS = {
    "address_snapshots": [("line_id", _ID), ("day", _DATE), *_ADDRESS_SCHEMA],
    "address_changes": [
        *(
            ("change_id", _ID),
            *_ADDRESS_SCHEMA,
            ("hash_value", _TEXT),
            ("operation", _TEXT),
        ),
        *(("day", _DATE), ("written_at", _MOMENT)),
    ],
    "address_replica": [
        ("row_id", _ID),
        *reversed(_ADDRESS_SCHEMA),
        ("hash_value", _TEXT),
    ],
    "address_export": [("row_id", _ID), *((name, _TEXT) for name in _EXPORTED_FIELDS)],
    "address_lookups": [
        *(
            ("lookup_id", _ID),
            ("cle_interop", _TEXT),
            ("as_of", _DATE),
            ("requested_at", _MOMENT),
        )
    ],
    "communes": [
        *(("commune_insee", _TEXT), ("commune_nom", _TEXT)),
        *(("merged_into", _TEXT), ("merged_on", _DATE)),
    ],
    "csv_files": [
        *(("file_id", _ID), ("file_name", _TEXT), ("day_text", _TEXT)),
        *(("received_at", _MOMENT), ("header_text", _TEXT)),
    ],
    "csv_lines": [("line_id", _ID), ("file_id", _ID), ("line_text", _TEXT)],
}


def python_fingerprint(fields: dict) -> str:
    values = (fields[name] for name in sorted(fields))
    return hashlib.sha256(
        "||".join(v for v in values if v is not None).encode()
    ).hexdigest()


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write every table as Parquet. Omitted tables are empty and omitted fields are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema=pa.schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


class _DataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.variants = {key: self._variants(key) for key in [HOT_KEY, *KEYS]}

    def _variants(self, key):
        """Generate record variants for a key, including two with a fingerprint collision."""
        choice = self.random.choice
        base = {name: choice(pool) for name, pool in VALUE_POOLS.items()}
        base |= {
            "cle_interop": key,
            "commune_deleguee_insee": "m",
            "commune_deleguee_nom": None,
        }
        colliding = base | {"commune_deleguee_insee": None, "commune_deleguee_nom": "m"}
        random_fields = self.random.sample(list(VALUE_POOLS), 8)
        edits = (["x", "position"], ["voie_nom", "cad_parcelles"], random_fields)
        edited = [
            base | {name: choice(VALUE_POOLS[name]) for name in names}
            for names in edits
        ]
        return [base, base, colliding, *edited]

    def key(self):
        return HOT_KEY if self.random.random() < 1 / 3 else self.random.choice(KEYS)

    def address(self):
        return self.random.choice(self.variants[self.key()])

    def hashed_address(self):
        fields = self.address()
        digest = python_fingerprint(fields)
        return fields | {
            "hash_value": self.random.choice([*[digest] * 8, digest.upper(), "stale"])
        }

    def ids(self, count):
        return self.random.sample(range(-5_000, 20_000), count)

    def moment_after(self, day):
        hours = self.random.choice([0, 0, 1, 23, 24, 167, 168, 169, 900])
        return datetime.combine(day, time.min) + timedelta(hours=hours)

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + rows[:1] * 60
        return self.random.sample(rows, len(rows))

    def changes(self):
        rows = []
        for change_id in self.ids(700):
            day = self.random.choice(LOG_DAYS)
            operation = self.random.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
            metadata = {
                "change_id": change_id,
                "day": day,
                "written_at": self.moment_after(day),
            }
            rows.append(self.hashed_address() | metadata | {"operation": operation})
        for deleted in [row for row in rows if row["operation"] == "DELETE"][:12]:
            rekeyed = {"cle_interop": self.key(), "operation": "INSERT"}
            rows.append(
                deleted | rekeyed | {"change_id": deleted["change_id"] + 30_000}
            )
        return self.with_copies(rows)

    def lookups(self):
        choice = self.random.choice
        dates = [None, date(1999, 1, 1), date(2024, 5, 5), date(2030, 1, 1), *LOG_DAYS]
        return self.with_copies(
            [
                {
                    "lookup_id": lookup_id,
                    "cle_interop": self.key(),
                    "as_of": choice(dates),
                }
                | {"requested_at": self.moment_after(choice(LOG_DAYS))}
                for lookup_id in self.ids(300)
            ]
        )

    def line(self, header):
        fields = self.address()
        cells = [
            fields.get(name, self.random.choice(["", "extra"])) or "" for name in header
        ]
        line = ";".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if set(cell) & set(';"') or self.random.random() < 0.05
                else cell
            )
            for cell in cells
        )
        malformed = ["", "  ", "\t", ";", '""']
        malformed += [f'{line}"', f'"{line}', f"{line};", line[:40], '"a" ;b']
        return self.random.choice(malformed) if self.random.random() < 0.25 else line

    def deliveries(self):
        standard_header = list(ADDRESS_FIELDS)
        extended_header = [
            *standard_header,
            "voie_nom_regional",
            "a.b c",
            "day",
            "line_id",
        ]
        layouts = [
            ("2025-02-30", standard_header),
            ("2025-02-01", standard_header),
            ("2025-02-03", standard_header[::-1]),
            ("2025-02-03", extended_header),
            ("2025-02-02", standard_header),
            (None, standard_header),
            ("2025-02-09 ", standard_header),
            ("2025-02-04", ["x", "cle_interop"]),
            ("2025-02-06", standard_header),
        ]
        files = []
        lines = []
        line_ids = iter(self.ids(600))
        for index, (day_text, header) in enumerate(layouts):
            received_at = datetime(2025, 2, 1) + timedelta(hours=index // 2)
            files.append(
                {"file_id": index, "file_name": f"{index}.csv", "day_text": day_text}
                | {"received_at": received_at, "header_text": ";".join(header)}
            )
            # Leave the last file empty by assigning its lines to an unknown file_id.
            file_id = index if index < len(layouts) - 1 else 99
            for _ in range(60):
                lines.append(
                    {
                        "line_id": next(line_ids),
                        "file_id": file_id,
                        "line_text": self.line(header),
                    }
                )
        return files, lines


def _communes():
    mergers = {
        "01001": "01002",
        "01002": "2A004",
        "2A004": None,
        "": "gone",
        "97101": "97101",
    }
    mergers |= {"a": "b", "b": "c", "c": "b", "1": None, "idle": None}
    mergers |= {f"c{n}": f"c{n + 1}" for n in range(20)} | {"c20": "01001"}
    return [
        {"commune_insee": code, "commune_nom": "Aville", "merged_into": merged_into}
        for code, merged_into in mergers.items()
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> Path:
    generator = _DataGenerator(seed)
    files, lines = generator.deliveries()
    return write_tables(
        data_dir,
        address_snapshots=[
            generator.address()
            | {"line_id": line_id, "day": generator.random.choice(FILE_DAYS)}
            for line_id in generator.ids(800)
        ],
        address_changes=generator.changes(),
        address_replica=generator.with_copies(
            [
                generator.hashed_address() | {"row_id": row_id}
                for row_id in generator.ids(100)
            ]
            + [{"row_id": 99_999, "cle_interop": "local", "hash_value": ""}]
        ),
        address_export=[
            generator.address()
            | {
                "row_id": n,
                "voie_nom_regional": generator.random.choice([None, "Karrio"]),
            }
            for n in generator.ids(120)
        ],
        address_lookups=generator.lookups(),
        communes=_communes(),
        csv_files=files,
        csv_lines=lines,
    )
