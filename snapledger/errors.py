"""Exceptions for failed job preconditions. The log is left unchanged when one is raised."""


class LedgerError(Exception):
    """Base class for snapledger errors."""


class InvalidDateError(LedgerError, ValueError):
    """A value is not a valid date in yyyy-MM-dd format."""


class OutOfOrderError(LedgerError):
    """A day is out of order relative to the days already in the log."""


class IncompleteWriteError(LedgerError):
    """An earlier run was interrupted while writing partitions that this job needs."""


class MissingDataError(LedgerError):
    """An input or a required column is missing."""


class TruncatedFileError(LedgerError):
    """A daily file is missing so many addresses that it was probably truncated."""

    def __init__(
        self, reason: str, departments: frozenset[str | None] = frozenset()
    ) -> None:
        super().__init__(reason)
        self.departments = departments


class UnsafeOutputError(LedgerError):
    """Writing to a directory would overwrite data other than a previous output."""
