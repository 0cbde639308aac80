"""Edge case tests for CSV delivery and daily snapshot plans, with hand-computed expected results."""

from datetime import date
from hashlib import sha256

from snapledger.schema import ADDRESS_FIELDS
from tests.support import jan
from tests.worked.rows import (
    DEL,
    INS,
    UPD,
    make_address,
    deliveries,
    files,
    log,
    make_commune_registry,
    replica,
)

THREE_DAY_SNAPSHOTS = files(
    {
        1: [
            make_address("a", "1"),
            make_address("a", "ignored"),
            make_address(None, "1"),
        ],
        2: [make_address("a", "2"), make_address("b", "1")],
        4: [make_address("a", numero="2"), make_address("b", "1")],
    }
)
INITIAL_LOAD_CHANGES = [(jan(1), INS, "a", "1"), (jan(1), INS, None, "1")]
SECOND_DAY_CHANGES = [
    (jan(2), UPD, "a", "2"),
    (jan(2), INS, "b", "1"),
    (jan(2), DEL, None, "1"),
]
CHANGE_COLUMNS = "day operation cle_interop voie_nom"


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_integration_misses_only_updates_with_unchanged_fingerprint(expect):
    expect(
        "integrate_first_day",
        THREE_DAY_SNAPSHOTS,
        CHANGE_COLUMNS,
        *INITIAL_LOAD_CHANGES,
    )
    expect("integrate_next_day", THREE_DAY_SNAPSHOTS, CHANGE_COLUMNS)
    for plan in ("integrate_all_days", "stream_integrate_snapshots"):
        expect(
            plan,
            THREE_DAY_SNAPSHOTS,
            CHANGE_COLUMNS,
            *INITIAL_LOAD_CHANGES,
            *SECOND_DAY_CHANGES,
        )
    expect(
        "replay_drift",
        THREE_DAY_SNAPSHOTS,
        "operation cle_interop numero",
        (UPD, "a", "2"),
    )
    expect(
        "publish_latest_snapshot",
        THREE_DAY_SNAPSHOTS,
        "cle_interop numero",
        ("a", "2"),
        ("b", None),
    )
    columns = "day cle_interop hash_value changed_fields"
    expect(
        "fingerprint_blind_spots",
        THREE_DAY_SNAPSHOTS,
        columns,
        (jan(4), "a", digest("a||2"), "numero,voie_nom"),
    )


def test_backfill_compares_field_values_instead_of_fingerprints(expect):
    expect(
        "backfill_late_day",
        THREE_DAY_SNAPSHOTS,
        CHANGE_COLUMNS,
        (jan(4), UPD, "a", None),
    )


def test_full_cycle_diffs_every_pair_of_dumps(expect):
    expect(
        "full_cycle_commands",
        THREE_DAY_SNAPSHOTS,
        "old_day new_day insertions deletions updates",
        *[
            (jan(1), jan(2), 1, 1, 1),
            (jan(1), jan(4), 1, 1, 1),
            (jan(2), jan(4), 0, 0, 0),
        ],
    )


def test_rebuilt_snapshot_ignores_stored_hashes(expect):
    previous_day = date(2024, 12, 31)
    history = log(
        (previous_day, INS, make_address("a", "1")),
        (previous_day, INS, make_address("z")),
        (1, DEL, make_address("z")),
        hash_value={0: "stale"},
    )
    expected = [(jan(1), INS, None, "1"), (jan(1), DEL, "z", None)]
    expect(
        "integrate_after_lost_latest",
        THREE_DAY_SNAPSHOTS | history,
        CHANGE_COLUMNS,
        *expected,
    )


def test_deliveries_are_validated_and_integrated_by_date(expect):
    tables = deliveries(
        ("2025-01-02", "cle_interop;voie_nom", "a;wrong"),
        ("2025-01-02", "voie_nom;cle_interop", "1;a", ""),
        ("2025-01-01", "cle_interop", "early"),
        ("2025-02-30", "cle_interop", "undated"),
        ("2025-01-05", "cle_interop"),
    )
    expect(
        "delivery_date_validation",
        tables,
        "file_id status skipped_days line_count",
        *[(1, "new_day", 0, 1), (2, "rerun", None, 2), (3, "out_of_order", None, 1)],
        *[(4, "bad_date", None, 1), (5, "new_day", 2, 0)],
    )
    expect(
        "integrate_deliveries",
        tables,
        CHANGE_COLUMNS,
        (jan(2), INS, "a", "1"),
        (jan(5), DEL, "a", "1"),
    )


def test_csv_lines_are_parsed_profiled_and_validated_against_header(expect):
    tables = deliveries(
        (
            None,
            "numero;cle_interop;extra",
            '007;"a;""b";',
            " ",
            'a"b',
            "1",
            ";k; ;",
            '1;"";',
        )
    )
    expect(
        "csv_snapshot_scan",
        tables,
        "line_id numero cle_interop",
        *[(100, "007", 'a;"b'), (103, "1", None), (104, None, "k"), (105, "1", None)],
    )
    missing = [
        (name, None, "missing", 0)
        for name in set(ADDRESS_FIELDS) - {"numero", "cle_interop"}
    ]
    present = [
        ("numero", 1, "moved", 3),
        ("cle_interop", 2, "same", 2),
        ("extra", 3, "added", 1),
    ]
    expect(
        "csv_layout_drift",
        tables,
        "column_name place status filled",
        *present,
        *missing,
    )
    tables["csv_lines"].append({"file_id": 9, "line_id": 900, "line_text": ""})
    expect(
        "csv_line_quarantine",
        tables,
        "line_id reason field_count",
        *[(101, "blank", None), (102, "misquoted", None), (103, "too_few_fields", 1)],
        *[(104, "too_many_fields", 4), (105, "no_key", 3), (900, "unknown_file", None)],
    )


def test_address_fields_are_strictly_validated_and_cast(expect):
    valid_row = make_address(
        "2A001_abcd_00001_bis", "Rue", "2A001", numero="007", certification_commune="0"
    )
    valid_row |= dict.fromkeys(["x", "y", "long", "lat"], "-1.5") | {
        "date_der_maj": "2025-01-01"
    }
    valid_row |= {"uid_adresse": " @a:u @v:", "cad_parcelles": "b| a||b"}
    invalid_row = valid_row | {
        "cle_interop": "2A001_abc_00001",
        "commune_insee": "1001",
        "voie_nom": " ",
    }
    invalid_row |= {
        "numero": "1 ",
        "lat": "1,5",
        "date_der_maj": "2025-01-02",
        "certification_commune": None,
    }
    tables = files({1: [valid_row, invalid_row]})
    rules = ("key", "commune", "street", "number", "coordinates", "date", "flag")
    expect(
        "validate_addresses", tables, "line_id rule", *((101, rule) for rule in rules)
    )
    expect(
        "typed_address_table",
        tables,
        "departement address_uid street_uid numero lat date_der_maj certified parcels",
        ("2A", "u", None, 7, -1.5, jan(1), False, ["a", "b"]),
        ("10", "u", None, None, None, jan(2), None, ["a", "b"]),
    )


def test_fingerprints_and_profiles_distinguish_empty_string_from_null(expect):
    tables = files(
        {1: [make_address(None), make_address("k", ""), make_address("k", "é😀")]}
    )
    hashes = [(100, digest("")), (101, digest("k||")), (102, digest("k||é😀"))]
    expect("row_fingerprints", tables, "line_id hash_value", *hashes)
    null_profiles = [
        (name, 3, 0, None, None)
        for name in set(ADDRESS_FIELDS) - {"cle_interop", "voie_nom"}
    ]
    populated_profiles = [("cle_interop", 1, 1, 1, 1), ("voie_nom", 1, 2, 0, 2)]
    columns = "field null_count distinct_values min_length max_length"
    expect("field_profile_by_day", tables, columns, *populated_profiles, *null_profiles)


def test_duplicate_keys_are_deduplicated_profiled_and_linked_to_false_updates(expect):
    original = make_address("a", x="1")
    moved = make_address("a", x="2")
    tables = files(
        {
            1: [original, moved, make_address(None), make_address(None)],
            2: [moved, original, make_address("a", "other")],
        }
    )
    expect(
        "dedup_first_occurrence", tables, "line_id copies", (100, 2), (102, 2), (200, 3)
    )
    expect(
        "duplicate_key_profile",
        tables,
        "cle_interop variants varying_fields kind",
        *[
            ("a", 2, "x", "position_only"),
            (None, 1, "", "identical"),
            ("a", 3, "voie_nom,x", "conflict"),
        ],
    )
    columns = "old_line_id new_line_id same_rows"
    expect("false_updates_from_duplicates", tables, columns, (100, 200, False))


def test_truncation_guard_allows_exactly_half_missing_and_treats_moved_keys_as_present(
    expect,
):
    initial_rows = [
        make_address("a", commune="01001"),
        make_address("b", commune="01001"),
        make_address("c"),
    ]
    tables = files({1: initial_rows, 3: [make_address("a", commune="02001")]})
    columns = "departement missing missing_share suspect"
    expect(
        "truncated_file_guard",
        tables,
        columns,
        ("01", 1, 0.5, False),
        (None, 1, 1.0, True),
    )


def test_checksum_is_independent_of_row_order(expect):
    checksum = int(digest("a")[:15], 16) ^ int(digest("b")[:15], 16)
    tables = files(
        {
            1: [make_address("a"), make_address("b")],
            3: [make_address("b"), make_address("a"), make_address("a")],
        }
    )
    columns = "day addresses checksum changed"
    expect(
        "commune_checksums",
        tables,
        columns,
        (jan(1), 2, checksum, True),
        (jan(3), 2, checksum, False),
    )


def test_communes_are_validated_against_registry_and_resolved_to_successors(expect):
    rows = [
        make_address("a", commune="A", commune_nom="Ay"),
        make_address("b", commune="A"),
        make_address("c", commune="C"),
        make_address("d"),
    ]
    communes = [("A", "Ay", "B"), ("B", "Be", "C"), ("C", "Ce", None), ("L", "El", "L")]
    tables = files({1: rows}) | make_commune_registry(*communes)
    expect(
        "commune_register_check",
        tables,
        "commune_insee status addresses other_names",
        *[
            ("A", "merged", 2, 1),
            ("B", "empty", 0, 0),
            ("C", "ok", 1, 1),
            ("L", "empty", 0, 0),
        ],
        (None, "unlisted", 1, None),
    )
    expect(
        "commune_successor_report",
        tables,
        "commune_insee successor hops successor_addresses",
        *[
            ("A", "C", 2, 3),
            ("B", "C", 1, 3),
            ("C", "C", 0, 3),
            ("L", None, None, None),
        ],
    )


def test_points_exactly_ten_metres_apart_are_not_near_duplicates(expect):
    coordinates = {"a": (1, 0), "b": (4, 4), "c": (7, 8), "unknown": (0, 0)}
    rows = [
        make_address(key, numero="1", x=str(x), y=str(y))
        for key, (x, y) in coordinates.items()
    ]
    tables = files(
        {1: [*rows, make_address("bis", numero="1", suffixe="bis", x="1", y="0")]}
    )
    expect(
        "near_duplicate_addresses",
        tables,
        "key_a key_b metres",
        ("a", "b", 5.0),
        ("b", "c", 5.0),
    )


def test_diff_counts_use_stored_hashes_and_strict_diff_compares_fields(expect):
    replica_tables = replica(
        make_address("stale") | {"hash_value": "stale"},
        make_address("moved", "1"),
        make_address("gone"),
    )
    tables = replica_tables | files(
        {
            1: [
                make_address("stale"),
                make_address("moved", numero="1"),
                make_address(None),
            ]
        }
    )
    expect("diff_datasets", tables, "insertions deletions updates", (1, 1, 1))
    expect(
        "diff_rows_strict",
        tables,
        "operation cle_interop",
        (UPD, "moved"),
        (DEL, "gone"),
        (INS, None),
    )


def test_flags_updates_caused_only_by_dropped_or_added_columns(expect):
    old_rows = [
        make_address("lost", lieudit_complement_nom="x"),
        make_address("added"),
        make_address("edited"),
        make_address("same"),
    ]
    new_rows = [
        make_address("lost"),
        make_address("added", voie_nom_regional="x"),
        make_address("edited", "x"),
        make_address("same"),
    ]
    tables = files({1: old_rows}) | {
        "address_export": [row | {"row_id": n} for n, row in enumerate(new_rows)]
    }
    expected = [("lost", True), ("added", True), ("edited", False)]
    expect("diff_across_layouts", tables, "cle_interop layout_only", *expected)


def test_diffs_treat_position_as_key_ignored_column_or_compared_field(expect):
    tables = files(
        {
            1: [make_address("a"), make_address("b")],
            2: [make_address("a", position="door"), make_address("b", "")],
        }
    )
    expect(
        "diff_by_key_and_position",
        tables,
        "day operation cle_interop",
        *[
            (jan(1), INS, "a"),
            (jan(1), INS, "b"),
            (jan(2), DEL, "a"),
            (jan(2), INS, "a"),
        ],
        (jan(2), UPD, "b"),
    )
    expect("diff_ignoring_position", tables, CHANGE_COLUMNS, (jan(2), UPD, "b", ""))
    field_changes = [("position", None, "door"), ("voie_nom", None, "")]
    expect("diff_field_level", tables, "field old_value new_value", *field_changes)


def test_parcels_are_compared_as_sets_and_group_addresses_into_sites(expect):
    def make_parcel_rows(**parcels_by_key):
        return [
            make_address(key, cad_parcelles=parcels)
            for key, parcels in parcels_by_key.items()
        ]

    tables = files(
        {
            1: make_parcel_rows(a="p|q", b="q|r", c="r", z="s"),
            2: make_parcel_rows(a="q| p|p", b="q|r", c="r|P", d="|"),
        }
    )
    link_changes = [("c", "P", "added"), ("z", "s", "removed")]
    expect("parcel_link_changes", tables, "cle_interop parcel link", *link_changes)
    site_rows = [(key, "a", 3, 4) for key in "abc"]
    expect(
        "parcel_site_groups",
        tables,
        "cle_interop site_key addresses parcels",
        *site_rows,
    )


def test_department_reports_are_sorted_and_round_mean_half_to_even(expect):
    codes = [*["97101"] * 1_003, "97201", "2A001", "2A001", "1", "1", None, None]
    rows = [make_address(str(n), commune=code) for n, code in enumerate(codes)]
    expect(
        "department_stats",
        files({1: rows}),
        "departement addresses communes",
        *[(None, 2, 0), ("1", 2, 1), ("2A", 2, 1), ("97", 1_004, 2)],
        ordered=True,
    )
    ranked = [(1, "97", "1,004"), (2, None, "2"), (3, "1", "2"), (4, "2A", "2")]
    columns = "place departement addresses total_communes avg_addresses"
    expect(
        "report_latest",
        files({1: rows}),
        columns,
        *((*row, 5, "252") for row in ranked),
    )
    export = {
        "address_export": [
            {"row_id": n, "commune_insee": code} for n, code in enumerate(codes)
        ]
    }
    history = log((date(2024, 6, 30), INS, rows[0]), (date(2024, 7, 1), DEL, rows[0]))
    export_rows = (("export", *row, 5, "252") for row in ranked)
    dump_row = ("dump", 1, "97", "1", 1, "1")
    expect(
        "report_snapshot_folder",
        export | history,
        f"dataset {columns}",
        dump_row,
        *export_rows,
    )
