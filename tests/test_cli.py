"""Tests for the CLI commands, using three small daily files of synthetic addresses."""

import shutil

import pytest

from snapledger import cli
from snapledger.jobs.integration import DayReport
from tests.awkward_tables import FILE_DAYS
from tests.support import address, row_multiset, read_files_recursively, make_df, jan

COMMUNES = "01001 01001 01002 01003 02001 02002 02003 03001 03001 03002".split()
FIRST_SNAPSHOT = {
    f"{commune}_rue_{n:05d}": f"{commune};{n}" for n, commune in enumerate(COMMUNES)
}
TEMPORARILY_MISSING_KEYS = ("02002_rue_00005", "03002_rue_00009")
SECOND_SNAPSHOT = {
    key: fields
    for key, fields in FIRST_SNAPSHOT.items()
    if key not in TEMPORARILY_MISSING_KEYS
} | {
    "01004_rue_00010": "01004;10",
    "01001_rue_00000": "01001;50",
    "01001_rue_00001": "01001;51",
}
THIRD_SNAPSHOT = FIRST_SNAPSHOT | SECOND_SNAPSHOT | {"02003_rue_00006": "02003;56"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory containing the three daily files and a store built by integrating them."""
    folder = tmp_path_factory.mktemp("commands")
    reports = []
    for day, snapshot in enumerate(
        [FIRST_SNAPSHOT, SECOND_SNAPSHOT, THIRD_SNAPSHOT], start=1
    ):
        lines = ["cle_interop;commune_insee;numero", *map(";".join, snapshot.items())]
        (folder / f"{day}.csv").write_text("\n".join(lines))
        args = (
            "integration",
            jan(day),
            folder / f"{day}.csv",
            "--store",
            folder / "store",
        )
        reports.append(cli.run(spark, *args).result)
    assert reports == [
        DayReport(jan(1), insertions=10),
        DayReport(jan(2), insertions=1, deletions=2, updates=2),
        DayReport(jan(3), insertions=2, updates=1),
    ]
    return folder


def test_report_shows_totals_top_departments_and_summary(spark, folder, capsys):
    assert cli.main(["report", "--store", str(folder / "store")]) == 0
    numeric_rows = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line[-1:].isdigit()
    ]
    assert numeric_rows == [
        ["11", "9"],
        *(["1", "01", "5", "4"], ["2", "02", "3", "3"], ["3", "03", "3", "2"]),
        ["3", "4", "3", "5"],
    ]


def test_recomputed_dumps_match_daily_files(spark, folder, tmp_path):
    dumps = [
        cli.run(
            spark,
            "recompute",
            jan(day),
            tmp_path / str(day),
            "--store",
            folder / "store",
        ).result
        for day in (1, 2, 3)
    ]
    assert [dump.addresses for dump in dumps] == [10, 9, 11]
    assert [sum(dump.replayed.values()) for dump in dumps] == [10, 15, 18]

    paths = [dump.path for dump in dumps]
    pairwise_diffs = cli.run(spark, "diff", *paths, "--rows", tmp_path / "rows").result
    assert [diff[-3:] for diff in pairwise_diffs] == [(1, 2, 2), (1, 0, 3), (2, 0, 1)]
    operations_df = spark.read.parquet(str(tmp_path / "rows")).select("operation")
    assert row_multiset(operations_df) == row_multiset(
        [("INSERT",), *[("UPDATE",)] * 3]
    )


def test_report_accepts_any_directory_without_a_store(
    spark, folder, tmp_path, monkeypatch
):
    expected = cli.run(spark, "report", "--store", folder / "store").text
    cli.run(spark, "recompute", jan(3), tmp_path / "dump", "--store", folder / "store")
    monkeypatch.setattr("snapledger.ChangeLog.read", None)
    latest_path = cli.run(spark, "latest", "--store", folder / "store").text
    for path in (tmp_path / "dump", latest_path):
        assert cli.run(spark, "report", path).text == expected
    (tmp_path / "empty").mkdir()
    for path in (tmp_path / "empty", tmp_path / "absent"):
        assert (
            cli.run(spark, "report", path).text == f"There are no addresses in {path}"
        )


@pytest.mark.parametrize(("keys", "counts"), [("k", (0, 0, 2)), ("k,day", (1, 1, 1))])
def test_columns_clashing_with_log_metadata_are_treated_as_data(
    spark, tmp_path, keys, counts
):
    ddl = "k string, operation string, day date, change_id int, Written_At string"
    old_rows = [("a", "buy", jan(9), 1, "x"), ("b", "buy", jan(9), 2, "y")]
    new_rows = [("a", "sell", jan(9), 1, "x"), ("b", "buy", jan(8), 2, "y")]
    options = ("--keys", keys, "--store", tmp_path / "store")
    for day, rows in ((1, old_rows), (2, new_rows)):
        make_df(spark, rows, ddl).write.parquet(str(tmp_path / str(day)))
        outcome = cli.run(
            spark,
            "integration",
            jan(day),
            tmp_path / str(day),
            "--format",
            "parquet",
            *options,
        )
    assert outcome.result == DayReport(jan(2), *counts)
    dump_df = cli.run(
        spark, "recompute", jan(2), tmp_path / "dump", *options
    ).result.rows
    assert (dump_df.columns, row_multiset(dump_df)) == (
        make_df(spark, [], ddl).columns,
        row_multiset(new_rows),
    )

    diff_args = ("diff", tmp_path / "1", tmp_path / "dump", "--rows", tmp_path / "rows")
    assert cli.run(spark, *diff_args, "--keys", keys).result[0][-3:] == counts
    assert spark.read.parquet(str(tmp_path / "rows")).count() == sum(counts)
    assert cli.run(spark, *diff_args, "--keys", "k", "--ignore", "day").result[0][
        -3:
    ] == (0, 0, 1)


def test_export_can_be_integrated_into_another_store(spark, folder, tmp_path):
    cli.run(spark, "export", jan(2), tmp_path / "csv", "--store", folder / "store")
    store_args = ("--store", tmp_path / "store")
    cli.run(spark, "integration", jan(2), tmp_path / "csv", *store_args)
    outcome = cli.run(spark, "integration", jan(3), folder / "2.csv", *store_args)
    assert outcome.result == DayReport(jan(3))


def test_maintenance_commands_work_together(spark, folder, tmp_path):
    cli.run(spark, "repair", tmp_path / "store" / "log", "--store", folder / "store")

    def run(*args):
        return cli.run(spark, *args, "--store", tmp_path / "store").result

    assert run("extract", jan(2), jan(3), tmp_path / "extract").count() == 8
    assert run("compact", tmp_path / "months").count() == 11
    backfill_reports = run("backfill", jan(2), folder / "1.csv")
    assert backfill_reports == [DayReport(jan(2)), DayReport(jan(3), 1, 0, 3)]
    assert run("revert", jan(3), tmp_path / "review").logged.count() == 4
    assert len(run("rebase", jan(3))) == 2
    run("checkpoint", jan(3), tmp_path / "dumps")
    dump = run(
        "recompute", jan(4), tmp_path / "dump", "--checkpoints", tmp_path / "dumps"
    )
    assert dump.addresses == 10


def test_restate_issues_month_end_corrections_after_backfill(spark, folder, tmp_path):
    def run(*args):
        return cli.run(spark, *args, "--store", tmp_path / "store").result

    run("integration", jan(1), folder / "1.csv")
    run("integration", "2025-02-01", folder / "3.csv")
    assert run("restate", tmp_path / "dumps", tmp_path / "issued").isEmpty()
    run("backfill", jan(2), folder / "2.csv")
    corrections_df = run("restate", tmp_path / "dumps", tmp_path / "issued")
    assert row_multiset(corrections_df.select("as_of")) == row_multiset(
        [(jan(31),)] * 5
    )
    assert spark.read.parquet(str(tmp_path / "dumps")).count() == len(SECOND_SNAPSHOT)


def test_status_verify_and_analyse_succeed_on_valid_store(spark, folder, tmp_path):
    store_args = ("--store", folder / "store")
    status = cli.run(spark, "status", *store_args)
    assert [day.addresses for day in status.result] == [10, 9, 11]
    assert spark.read.parquet(status.text.split()[-1]).count() == 11
    assert (
        "gives the latest snapshot"
        in cli.run(spark, "verify", "--strict", *store_args).text
    )
    assert (
        cli.run(spark, "analyse", "versions", tmp_path, *store_args).result.count()
        == 16
    )


def test_verify_fails_when_day_partition_is_missing(spark, folder, tmp_path, capsys):
    shutil.copytree(
        folder / "store", tmp_path / "store", ignore=shutil.ignore_patterns("day=*-02")
    )
    assert cli.main(["verify", "--store", str(tmp_path / "store")]) == 1
    assert "disagree on 3 keys" in capsys.readouterr().err


def test_screen_splits_lines_into_clean_and_quarantined(spark, tmp_path):
    valid_record = address("01001_abcd_00001", commune_insee="01001", voie_nom="Rue")
    valid_record |= dict.fromkeys(
        ["numero", "x", "y", "long", "lat", "certification_commune"], "1"
    )
    records = [valid_record, valid_record | {"numero": "s/n"}]
    lines = [";".join(value or "" for value in record.values()) for record in records]
    # The malformed lines are synthetic test data.
    (tmp_path / "day.csv").write_text(
        "\n".join([";".join(valid_record), *lines, 'a"b', "short"])
    )
    outcome = cli.run(
        spark, "screen", jan(1), tmp_path / "day.csv", tmp_path / "sorted"
    )
    lines, addresses = outcome.result
    assert row_multiset(lines.quarantined.select("reason")) == row_multiset(
        [("misquoted",), ("too_few_fields",)]
    )
    assert row_multiset(addresses.quarantined.select("broken_rules")) == row_multiset(
        [(["number"],)]
    )
    assert row_multiset(addresses.clean.select(*valid_record)) == row_multiset(
        [valid_record.values()]
    )


@pytest.mark.parametrize(("form", "insertions"), [("csv", 2), ("strict-csv", 1)])
def test_only_strict_format_skips_misquoted_lines(spark, tmp_path, form, insertions):
    (tmp_path / "day.csv").write_text('cle_interop;voie_nom\na;Rue\nb;Rue "B"')
    args = (
        jan(1),
        tmp_path / "day.csv",
        "--format",
        form,
        "--store",
        tmp_path / "store",
    )
    assert cli.run(spark, "integration", *args).result == DayReport(jan(1), insertions)


def test_integration_fails_on_missing_file_or_day(spark, awkward_dir, tmp_path):
    args = ["integration", "--store", str(tmp_path / "store"), "2025-01-03"]
    archive_path = str(awkward_dir / "address_snapshots.parquet")
    assert cli.main([*args, str(tmp_path / "absent.csv")]) == 1
    assert cli.main([*args, archive_path, "--format", "archive"]) == 1
    assert not (tmp_path / "store").exists()


def test_watch_processes_each_day_exactly_once(spark, awkward_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(awkward_dir / "address_snapshots.parquet", tmp_path / "landing")
    args = ("watch", tmp_path / "landing", "--store", tmp_path / "store")
    assert cli.run(spark, *args).result == FILE_DAYS
    log_files = read_files_recursively(tmp_path / "store" / "log")
    cli.run(spark, *args)
    assert read_files_recursively(tmp_path / "store" / "log") == log_files


def test_report_prints_notice_for_empty_store(spark, tmp_path, capsys):
    assert cli.main(["report", "--store", str(tmp_path)]) == 0
    assert "integrate a daily file first" in capsys.readouterr().out


def test_integration_fails_on_out_of_order_day(spark, folder, capsys):
    args = [
        "integration",
        "2025-01-01",
        str(folder / "1.csv"),
        "--store",
        str(folder / "store"),
    ]
    assert cli.main(args) == 1
    assert "precedes" in capsys.readouterr().err


@pytest.mark.parametrize(
    "words",
    ["", "launch", "integration 2025-01-01", "recompute 2025-1-1 out", "diff one"],
)
def test_invalid_arguments_exit_with_usage_error(words):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(words.split())
    assert exc_info.value.code == 2
