"""Tests that truncated files are rejected and the next valid file is diffed against the last one."""

from collections import Counter
from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from snapledger import CutFileGuard, Store, integrate_day
from snapledger.errors import TruncatedFileError
from snapledger.jobs.guard import integrate_with_validation
from snapledger.jobs.integration import DayReport
from snapledger.jobs.status import find_snapshot_mismatches
from snapledger.plans.integration import integrate_with_guard
from snapledger.plans.shared_sql import DEPARTEMENT, SNAPSHOTS, fingerprint
from tests.support import row_multiset, read_files_recursively, make_df, jan, sql


def file(spark, **sizes):
    """Build a snapshot with the given address count per department, plus one null-key row."""
    rows = [
        (f"{code}_{n}", f"{code}001")
        for code, size in sizes.items()
        for n in range(size)
    ]
    return make_df(
        spark, [*rows, (None, None)], "cle_interop string, commune_insee string"
    )


def test_flags_department_exceeding_deletion_ratio_and_min_count(spark):
    previous_df = file(spark, aa=20, bb=20, cc=9)
    current_df = file(spark, aa=9, bb=10)
    assert row_multiset(
        CutFileGuard().suspects(previous_df, current_df)
    ) == row_multiset([("aa", 20, 11)])


def test_truncated_file_leaves_log_and_latest_snapshot_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    guard = CutFileGuard()
    integrate_day(store, jan(1), file(spark, aa=20, bb=20), guard)
    log_before = read_files_recursively(store.log.folder)
    with pytest.raises(
        TruncatedFileError, match="20 of the 20 addresses of department bb"
    ):
        integrate_day(store, jan(2), file(spark, aa=20), guard)
    assert (read_files_recursively(store.log.folder), store.latest().count()) == (
        log_before,
        41,
    )
    assert integrate_day(store, jan(3), file(spark, aa=21, bb=20), guard) == DayReport(
        jan(3), 1
    )


def test_rejected_redelivery_leaves_published_snapshot_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), latest_path=str(tmp_path / "public"))
    for day in (1, 2):
        integrate_day(store, jan(day), file(spark, aa=20 + day, bb=20))
    published = store.snapshots.find()
    folders = (store.snapshots.path(published), store.latest_path, store.log.folder)
    files_before = list(map(read_files_recursively, folders))
    with pytest.raises(TruncatedFileError):
        integrate_day(store, jan(2), file(spark, aa=22), CutFileGuard())
    assert (store.snapshots.find(), list(map(read_files_recursively, folders))) == (
        published,
        files_before,
    )
    assert find_snapshot_mismatches(store).isEmpty()


def test_accepts_mass_deletion_when_allowlisted_or_persistent(spark, tmp_path):
    sizes = [{"aa": 20, "bb": 20, "cc": 20}, {"aa": 20, "bb": 20}, *[{"aa": 20}] * 4]
    daily_dfs = (
        file(spark, **size).withColumn("day", lit(jan(n)))
        for n, size in enumerate(sizes, 1)
    )
    store = Store(spark, str(tmp_path))
    guard = CutFileGuard(accepted=frozenset({"cc"}))
    assert integrate_with_validation(
        store, reduce(DataFrame.union, daily_dfs), guard
    ) == [jan(3), jan(4)]
    assert store.log.days() == [jan(1), jan(2), jan(5), jan(6)]


def reference_deletion_guard(data_dir):
    query = (
        f"SELECT day, cle_interop, {DEPARTEMENT}, {fingerprint('s')} FROM {SNAPSHOTS} s"
    )
    snapshots, old, rejections = {}, {}, []
    for day, key, *content in sql(data_dir, query)[1]:
        snapshots.setdefault(day, {})[key] = content
    for day, new in sorted(snapshots.items()):
        sizes = Counter(old[key][0] for key in old.keys() - {None})
        missing = Counter(old[key][0] for key in old.keys() - new.keys() - {None})
        truncated = {
            code
            for code, deletions in missing.items()
            if deletions >= 10 and 2 * deletions > sizes[code]
        }
        if truncated.difference(
            *(first & second for first, second in pairwise(rejections))
        ):
            rejections.append(truncated)
        else:
            updates = sum(old[key][1] != new[key][1] for key in old.keys() & new.keys())
            yield day, len(new.keys() - old.keys()), len(
                old.keys() - new.keys()
            ), updates, len(new)
            old, rejections = new, []


def test_rejects_only_truncated_file_in_sample_data(spark, data_root):
    expected = list(reference_deletion_guard(data_root / "sf0.01"))
    assert len(expected) == 6
    assert row_multiset(
        integrate_with_guard(spark, str(data_root / "sf0.01"))
    ) == row_multiset(expected)


def test_guard_matches_reference_on_edge_cases(spark, awkward_dir):
    assert row_multiset(integrate_with_guard(spark, str(awkward_dir))) == row_multiset(
        reference_deletion_guard(awkward_dir)
    )
