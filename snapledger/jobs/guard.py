"""Reject truncated daily files before their missing rows are logged as deletions."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnull, lit

from snapledger.errors import TruncatedFileError
from snapledger.functions.address import departement
from snapledger.jobs.integration import integrate_day
from snapledger.operators.series import collect_distinct_days, filter_by_day
from snapledger.schema import KEY
from snapledger.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CutFileGuard:
    """A ``guard`` for ``integrate_day`` that rejects files missing over ``share`` of a department.

    At least ``least`` addresses must be missing, to avoid false positives in small departments.
    Departments in ``accepted`` are exempt because their deletions are known to be genuine.
    """

    share: float = 0.5
    least: int = 10
    accepted: frozenset[str | None] = frozenset()

    def suspects(self, previous: DataFrame, current: DataFrame) -> DataFrame:
        """Return ``addresses`` and ``missing`` counts for departments breaching both thresholds."""
        missing = col("missing")
        return (
            previous.filter(col(KEY).isNotNull())
            .join(current.select(KEY, lit(True).alias("_kept")), KEY, "left")
            .groupBy(departement())
            .agg(
                F.count("*").alias("addresses"),
                count_if(isnull("_kept")).alias("missing"),
            )
            .filter((missing >= self.least) & (missing > self.share * col("addresses")))
        )

    def __call__(self, previous: DataFrame, current: DataFrame) -> None:
        ranked = self.suspects(previous, current).orderBy(
            desc("missing"), "departement"
        )
        if violations := [
            row for row in ranked.collect() if row.departement not in self.accepted
        ]:
            raise TruncatedFileError(
                f"the file lacks {violations[0].missing} of the {violations[0].addresses} addresses "
                f"of department {violations[0].departement}",
                frozenset(row.departement for row in violations),
            )


def integrate_with_validation(
    store: Store,
    snapshots: DataFrame,
    guard: CutFileGuard = CutFileGuard(),
    max_rejections: int = 2,
) -> list[date]:
    """Integrate daily snapshots one by one and return the days that were rejected.

    Once a department has caused ``max_rejections`` consecutive rejections, its deletions are
    accepted as genuine so that it does not block every later day.
    """
    rejected_days, rejection_counts = [], Counter()
    for day in collect_distinct_days(snapshots):
        confirmed = {
            dept for dept, count in rejection_counts.items() if count >= max_rejections
        }
        effective_guard = replace(guard, accepted=guard.accepted | confirmed)
        try:
            integrate_day(store, day, filter_by_day(snapshots, day), effective_guard)
            rejection_counts.clear()
        except TruncatedFileError as error:
            logger.warning("Held back %s: %s", day, error)
            rejected_days.append(day)
            rejection_counts = Counter(
                {
                    dept: rejection_counts[dept] + 1
                    for dept in error.departments | confirmed
                }
            )
    return rejected_days
