"""Registry of analyses that only require a change log, keyed by the name ``analyse`` accepts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from snapledger.analytics import (
    audits,
    bursts,
    edits,
    estimates,
    history,
    identity,
    trends,
)
from snapledger.operators.replay import versions
from snapledger.operators.sequence import build_change_feed
from snapledger.schema import ADDRESS_FIELDS, KEYS

LOG_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "versions": partial(versions, keys=KEYS),
    "feed": partial(build_change_feed, keys=KEYS, fields=ADDRESS_FIELDS),
    "lifecycles": history.lifecycles,
    "absences": history.absences,
    "flapping": history.flapping,
    "field-edits": edits.count_monthly_field_edits,
    "silent-updates": edits.count_undated_edits,
    "street-renames": edits.find_street_renames,
    "long-moves": edits.long_moves,
    "rekeyings": identity.rekeyings,
    "identities": identity.identities,
    "bulk-edits": bursts.bulk_edits,
    "daily-counts": trends.daily_counts,
    "monthly-report": trends.monthly_report,
    "rollup": trends.monthly_rollup,
    "busiest-communes": trends.busiest_communes,
    "spikes": trends.spikes,
    "savings": trends.savings,
    "publication-lag": estimates.publication_lag,
    "sequence-audit": audits.find_sequence_violations,
    "hash-audit": partial(audits.find_hash_mismatches, id_column="change_id"),
    "audit-sample": audits.audit_sample,
}
