"""Command-line entry point for the jobs that run against a store."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from snapledger.analytics.catalog import LOG_ANALYSES
from snapledger.days import parse_day
from snapledger.errors import InvalidDateError, LedgerError, MissingDataError
from snapledger.jobs import (
    compare,
    integration,
    maintenance,
    publish,
    quarantine,
    recompute,
    report,
    status,
)
from snapledger.jobs.guard import CutFileGuard
from snapledger.jobs.restatement import MonthEndDumps
from snapledger.operators.skew import measure_spread
from snapledger.schema import KEY, SNAPSHOTS_DDL, escape_keys
from snapledger.session import session_builder
from snapledger.sources.csv_files import parse_lines, read_lines
from snapledger.sources.daily_files import FORMATS, read_daily_file
from snapledger.sources.datasets import check_no_path_overlap, write_dataset
from snapledger.sources.store import Store
from snapledger.streaming.integration import start_integration
from snapledger.streaming.runner import read_landing_stream


@dataclass(frozen=True)
class CommandResult:
    """A command's output text and its underlying result."""

    text: str
    result: Any = None


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, args.keys, args.strict, args.log, args.latest)


def _open_store_with_output_check(
    spark: SparkSession, args: argparse.Namespace
) -> Store:
    """Open the store and check that the output path does not overlap its log or snapshots."""
    store = _open_store(spark, args)
    check_no_path_overlap(spark, args.output, store.log.folder, store.snapshots.folder)
    return store


def _load_daily_file(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_daily_file(spark, args.file, args.day, args.format)


def _table(title: str, rows: Sequence[Row], columns: Sequence[str]) -> str:
    cells = [columns, *([str(row[name]) for name in columns] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join(
        [title, *("  ".join(map(str.rjust, line, widths)) for line in cells)]
    )


def _cmd_integrate(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    guard = None
    if args.max_missing is not None:
        guard = CutFileGuard(args.max_missing, accepted=frozenset(args.accept_loss))
    result = integration.integrate_day(
        _open_store(spark, args), args.day, _load_daily_file(spark, args), guard
    )
    return CommandResult(str(result), result)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    if args.dataset:
        rows = report.report_folder(
            spark, args.dataset, args.top, args.prefix_length
        ).collect()
        empty_message = report.EMPTY_FOLDER_MESSAGE % args.dataset
    else:
        rows = report.report(
            _open_store(spark, args), args.top, args.prefix_length
        ).collect()
        empty_message = report.EMPTY_STORE_MESSAGE
    if not rows:
        return CommandResult(empty_message, rows)
    tables = (
        _table("Totals", rows[:1], report.TOTAL_COLUMNS),
        _table("Largest departments", rows, report.TOP_COLUMNS),
        _table("All departments", rows[:1], report.SUMMARY_COLUMNS),
    )
    return CommandResult("\n\n".join(tables), rows)


def _cmd_recompute(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    store = _open_store_with_output_check(spark, args)
    checkpoints = None
    if args.checkpoints:
        checkpoints = recompute.Checkpoints(store.log, args.checkpoints, store.keys)
    dump = recompute.recompute(
        store.log, args.day, args.output, store.keys, checkpoints, args.from_dump
    )
    return CommandResult(str(dump), dump)


def _cmd_diff(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    paths = [args.old, *args.new]
    if args.rows:
        check_no_path_overlap(spark, args.rows, *paths)
        old, new = (
            compare.read_dataset(spark, paths[index], args.ignore) for index in (0, -1)
        )
        write_dataset(compare.differing_rows(old, new, args.keys), args.rows)
    pairs = sorted(
        compare.compare_folders(spark, paths, args.keys, args.ignore).collect()
    )
    lines = (
        f"{paths[pair.old]} -> {paths[pair.new]}: {pair.insertions} insertions, "
        f"{pair.deletions} deletions, {pair.updates} updates"
        for pair in pairs
    )
    return CommandResult("\n".join(lines), pairs)


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    days = maintenance.backfill_day(
        _open_store(spark, args), args.day, _load_daily_file(spark, args)
    )
    return CommandResult("\n".join(map(str, days)), days)


def _cmd_revert(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    result = maintenance.revert_day(
        _open_store_with_output_check(spark, args), args.day, args.output
    )
    return CommandResult(
        f"{result.logged.count()} changes logged on {result.day}; "
        f"{result.conflicts.count()} conflicts written to {args.output}",
        result,
    )


def _cmd_rebase(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    expired = maintenance.rebase_log(_open_store(spark, args).log, args.day, args.keys)
    return CommandResult(
        "\n".join([f"{len(expired)} partitions can now be deleted", *expired]), expired
    )


def _checkpoint(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    log = _open_store_with_output_check(spark, args).log
    checkpoints = recompute.Checkpoints(log, args.output, args.keys)
    checkpoints.ensure([args.day])
    return CommandResult(
        f"The checkpoint of {args.day} is stored in {args.output}", checkpoints
    )


def _cmd_repair(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    changes = _open_store_with_output_check(spark, args).log.read()
    repaired_log = maintenance.repair_log(changes, args.output, args.keys)
    return CommandResult(f"The repaired log is in {args.output}", repaired_log)


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    changes = _open_store_with_output_check(spark, args).log.read()
    monthly_log = maintenance.compact_to_months(changes, args.output, args.keys)
    return CommandResult(f"The monthly log is in {args.output}", monthly_log)


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    store = _open_store_with_output_check(spark, args)
    store.log.require_retained(args.day)
    publish.export_csv(store.snapshot(args.day), args.output)
    return CommandResult(f"The file of {args.day} is in {args.output}")


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    store = _open_store(spark, args)
    stream = read_landing_stream(spark, args.landing, SNAPSHOTS_DDL)
    start_integration(stream, store, args.every).awaitTermination()
    days = store.log.days()
    return CommandResult(f"The store holds {len(days)} days", days)


def _cmd_analyse(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    result = LOG_ANALYSES[args.analysis](
        _open_store_with_output_check(spark, args).history()
    )
    output_df = write_dataset(result, args.output)
    return CommandResult(
        f"{output_df.count()} rows written to {args.output}", output_df
    )


def _cmd_screen(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    check_no_path_overlap(spark, args.output, args.file)
    raw_lines, headers = read_lines(spark, args.file)
    lines = quarantine.quarantine_lines(raw_lines, f"{args.output}/lines")
    records = parse_lines(lines.clean, headers).withColumn("day", lit(args.day))
    addresses = quarantine.quarantine_addresses(records, f"{args.output}/addresses")
    return CommandResult(
        f"{lines.quarantined.count()} lines and {addresses.quarantined.count()} addresses "
        f"set aside below {args.output}; {addresses.clean.count()} addresses are clean",
        (lines, addresses),
    )


def _cmd_status(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    store = _open_store(spark, args)
    summary = status.build_daily_summary(store)
    rows = sorted(summary.collect())
    lines = [_table("Days integrated", rows, summary.columns)]
    lines += [
        f"Unfinished, to be run again: {day}" for day in store.log.unfinished_days()
    ]
    if snapshot := store.snapshots.find():
        lines.append(
            f"The snapshot of {snapshot.version} is in {store.snapshots.path(snapshot)}"
        )
    return CommandResult("\n".join(lines), rows)


def _cmd_latest(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    store = _open_store(spark, args)
    days = store.log.days()
    snapshot = store.snapshots.find(days[-1].isoformat()) if days else None
    if snapshot is None:
        raise MissingDataError("the store has no whole snapshot of its last day")
    return CommandResult(store.snapshots.path(snapshot), snapshot)


def _cmd_restate(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    store = _open_store_with_output_check(spark, args)
    check_no_path_overlap(spark, args.dumps, store.log.folder, store.snapshots.folder)
    dumps = MonthEndDumps(spark, args.dumps, store.keys)
    changes = store.log.read()
    spread = measure_spread(changes, store.keys)
    dumps.publish(changes, until=max(store.log.days(), default=date.min), spread=spread)
    corrections = dumps.restate(changes, args.output, spread)
    return CommandResult(
        f"{corrections.count()} corrections issued so far in {args.output}", corrections
    )


def _cmd_verify(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    if mismatch_count := status.find_snapshot_mismatches(
        _open_store(spark, args)
    ).count():
        raise LedgerError(
            f"the log and the latest snapshot disagree on {mismatch_count} keys"
        )
    return CommandResult("Replaying the log gives the latest snapshot")


def _cmd_extract(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    log = _open_store_with_output_check(spark, args).log
    changes = maintenance.extract_range(log, args.day, args.last_day, args.output)
    return CommandResult(f"{changes.count()} changes written to {args.output}", changes)


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except InvalidDateError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_names(text: str) -> list[str]:
    return text.split(",")


def _parse_keys(text: str) -> tuple[str, ...]:
    return escape_keys(_parse_names(text))


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "day": {"type": _day, "help": "a date, as yyyy-MM-dd"},
    "last_day": {"type": _day, "help": "the last date included"},
    "file": {"help": "the day's full file, or a folder of its parts"},
    "output": {"help": "the folder to write"},
    "landing": {
        "help": "a folder in which whole days arrive, as Parquet with line_id and day"
    },
    "analysis": {"choices": list(LOG_ANALYSES)},
    "dataset": {
        "nargs": "?",
        "help": "any Parquet folder of addresses, in place of the store",
    },
    "dumps": {"help": "the folder of month-end dumps"},
    "old": {"help": "a Parquet folder"},
    "new": {"nargs": "+", "help": "a later one; with several, every pair is compared"},
    "--store": {
        "default": "ledger",
        "help": "the store's folder (default: %(default)s)",
    },
    "--log": {"help": "an existing log to use in place of the store's own"},
    "--latest": {
        "help": "a fixed folder that holds the latest snapshot, for outside readers"
    },
    "--strict": {"action": "store_true", "help": "compare fields, not fingerprints"},
    "--keys": {"default": KEY, "type": _parse_keys, "help": "comma-separated"},
    "--ignore": {
        "default": (),
        "type": _parse_names,
        "help": "comma-separated columns not to compare",
    },
    "--format": {"default": "csv", "choices": FORMATS},
    "--max-missing": {
        "type": float,
        "help": "refuse a file lacking this share of a department",
    },
    "--accept-loss": {
        "default": (),
        "type": _parse_names,
        "help": "departments that are really gone",
    },
    "--every": {
        "help": "keep running and look for new days this often, as in '5 minutes'"
    },
    "--top": {"default": 10, "type": int, "help": "departments to list"},
    "--prefix-length": {
        "default": 2,
        "type": int,
        "help": "characters of a department code",
    },
    "--checkpoints": {
        "help": "start from the last dump that 'checkpoint' stored in this folder"
    },
    "--from-dump": {
        "nargs": 2,
        "metavar": ("DAY", "FOLDER"),
        "help": "start from an earlier dump",
    },
    "--rows": {
        "help": "also write here the rows that differ from the first to the last dataset"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snapledger",
        description="Keep the history of a keyed table as daily changes.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        name: str, handler: Callable[..., CommandResult], arguments: str, help_text: str
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler, strict=False)
        for argument in [*arguments.split(), "--keys"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    store_args = "--store --log --latest"
    file_args = "day file --format --strict"
    guard_args = "--max-missing --accept-loss"
    start_args = "--checkpoints --from-dump"
    add(
        "integration",
        _cmd_integrate,
        f"{file_args} {guard_args} {store_args}",
        "log a day's changes",
    )
    add(
        "report",
        _cmd_report,
        f"dataset --top --prefix-length {store_args}",
        "report on a snapshot",
    )
    add(
        "recompute",
        _cmd_recompute,
        f"day output {start_args} {store_args}",
        "rebuild a past day",
    )
    add(
        "diff",
        _cmd_diff,
        "old new --rows --ignore",
        "count the changes between Parquet datasets",
    )
    add(
        "latest",
        _cmd_latest,
        store_args,
        "print the folder of the store's own latest snapshot",
    )
    add(
        "watch",
        _cmd_watch,
        f"landing --every --strict {store_args}",
        "integrate the days that have landed",
    )
    add(
        "status",
        _cmd_status,
        store_args,
        "list the days in the store, with their changes and sizes",
    )
    add(
        "verify",
        _cmd_verify,
        f"--strict {store_args}",
        "check the log against the latest snapshot",
    )
    add(
        "screen",
        _cmd_screen,
        "day file output",
        "sort a CSV file into clean and faulty rows",
    )
    add(
        "analyse",
        _cmd_analyse,
        f"analysis output {store_args}",
        "write an analysis of the log",
    )
    add(
        "backfill",
        _cmd_backfill,
        f"{file_args} {store_args}",
        "fit in a daily file that comes late",
    )
    add(
        "revert",
        _cmd_revert,
        f"day output {store_args}",
        "undo a faulty day and set conflicts aside",
    )
    add(
        "rebase",
        _cmd_rebase,
        f"day {store_args}",
        "fold the history up to a day into a first load",
    )
    add(
        "checkpoint",
        _checkpoint,
        f"day output {store_args}",
        "keep a dump that speeds up rebuilds",
    )
    add(
        "restate",
        _cmd_restate,
        f"dumps output {store_args}",
        "keep month-end dumps and issue corrections",
    )
    add(
        "repair",
        _cmd_repair,
        f"output {store_args}",
        "write a clean copy of a damaged log",
    )
    add(
        "compact",
        _cmd_compact,
        f"output {store_args}",
        "write one net change per key and month",
    )
    add(
        "export",
        _cmd_export,
        f"day output {store_args}",
        "write a past day as gzip CSV",
    )
    add(
        "extract",
        _cmd_extract,
        f"day last_day output {store_args}",
        "write the changes of some days",
    )
    return parser


def run(spark: SparkSession, *argv: object) -> CommandResult:
    """Run one command in an existing session. Raises ``SystemExit`` on a usage error."""
    args = _build_parser().parse_args([str(arg) for arg in argv])
    return args.handler(spark, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it is rejected or fails, and 2 on a usage error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = session_builder(f"snapledger {args.command}").getOrCreate()
    try:
        print(args.handler(spark, args).text)
    except (LedgerError, AnalysisException) as error:
        print(f"snapledger {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
