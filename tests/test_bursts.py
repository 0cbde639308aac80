"""Tests that bulk edits in a synthetic log are detected and classified, and routine edits ignored."""

from datetime import date, timedelta

from snapledger.analytics.bursts import bulk_edits, count_changes_by_cause
from snapledger.plans.history import change_burst_causes
from snapledger.sources import tables
from tests.support import address, make_address_log, row_multiset

COMMUNES = ("01001", "01002", "01003", "02001")


def on(day_offset):
    return date(2024, 1, 1) + timedelta(days=day_offset)


def make_commune_changes(
    day_offset, operation, *communes, moved_to=None, first_number=0, **overrides
):
    """Yield one change per address, with ten addresses across two streets in each commune."""
    for commune in communes:
        for house in range(10):
            commune_code = moved_to or commune
            uid = f"@a:{commune}-{house}"
            fields = {
                "uid_adresse": uid,
                "commune_insee": commune_code,
                "voie_nom": "Rue",
            }
            key = f"{commune_code}_s{house % 2}_{first_number + house:05d}"
            yield on(day_offset), operation, address(key, **fields | overrides)


def test_each_bulk_edit_is_reported_once_with_its_cause(spark):
    log_df = make_address_log(
        spark,
        *make_commune_changes(0, "INSERT", *COMMUNES),
        *make_commune_changes(10, "DELETE", *COMMUNES[:3]),
        *make_commune_changes(11, "INSERT", *COMMUNES[:3]),
        *make_commune_changes(20, "UPDATE", *COMMUNES, voie_nom="RUE"),
        *make_commune_changes(30, "UPDATE", "01001", voie_nom="RUE", x="5"),
        *list(make_commune_changes(40, "UPDATE", "01001", voie_nom="Quai", x="5"))[::2],
        *make_commune_changes(50, "DELETE", "01002"),
        *make_commune_changes(50, "INSERT", "01002", moved_to="01009"),
        *make_commune_changes(60, "DELETE", "01003"),
        *make_commune_changes(60, "INSERT", "01003", first_number=100),
        *make_commune_changes(70, "DELETE", "02001"),
        *(
            (on(day), "UPDATE", address("03001_s_1", x=str(day)))
            for day in range(1, 200)
        ),
    )
    assert row_multiset(bulk_edits(log_df.union(log_df))) == row_multiset(
        [
            (on(0), "first_load", "national", None, 4, 40, 40),
            (on(10), "truncated_file", "departement", "01", 3, 30, 30),
            (on(11), "restoration", "departement", "01", 3, 30, 30),
            (on(20), "faulty_release", "national", None, 4, 40, 40),
            (on(30), "resurvey", "commune", "01001", 1, 10, 10),
            (on(40), "street_renaming", "street", "01001_s0", 1, 5, 5),
            (on(50), "merger", "commune", "01009", 1, 20, 20),
            (on(60), "renumbering", "commune", "01003", 1, 20, 20),
            (on(70), "removal", "commune", "02001", 1, 10, 10),
        ]
    )


def test_constant_change_volume_is_not_a_burst(spark):
    daily_changes = (
        change
        for day in range(40)
        for change in make_commune_changes(day, "UPDATE", "01001", x=str(day))
    )
    assert [
        row.cause
        for row in bulk_edits(make_address_log(spark, *daily_changes)).collect()
    ] == ["first_load"]


def test_every_edge_case_change_is_assigned_one_cause(spark, awkward_dir):
    changes_df = tables.changes(spark, awkward_dir)
    cause_counts = (
        count_changes_by_cause(changes_df).filter("cause IS NOT NULL").collect()
    )
    assert (
        sum(row.changes for row in cause_counts)
        == changes_df.select("change_id").distinct().count()
    )


def test_detects_known_incidents_in_sample_data(spark, data_root):
    edits_df = change_burst_causes(spark, str(data_root / "sf0.1"))
    national_edits = {
        (row.day, row.cause) for row in edits_df.filter("scope = 'national'").collect()
    }
    assert {
        (date(2024, 3, 12), "truncated_file"),
        (date(2024, 9, 17), "faulty_release"),
    } <= national_edits
    assert len(national_edits) <= 8
