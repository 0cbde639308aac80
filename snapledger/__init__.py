"""Store the full history of a large keyed table as a daily change log."""

from snapledger.errors import LedgerError
from snapledger.jobs.compare import compare_folders, differing_rows
from snapledger.jobs.guard import CutFileGuard
from snapledger.jobs.integration import integrate_day, integrate_days
from snapledger.jobs.recompute import Checkpoints, recompute
from snapledger.jobs.report import report, report_folder
from snapledger.session import session_builder
from snapledger.sources.changelog import ChangeLog
from snapledger.sources.csv_files import read_csv
from snapledger.sources.store import Store

__all__ = [
    "ChangeLog",
    "Checkpoints",
    "CutFileGuard",
    "LedgerError",
    "Store",
    "compare_folders",
    "differing_rows",
    "integrate_day",
    "integrate_days",
    "read_csv",
    "recompute",
    "report",
    "report_folder",
    "session_builder",
]
