"""Tests that the models outperform simple baselines on holdout days without data leakage."""

from datetime import date, timedelta
from statistics import mean

import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from snapledger.models.churn import predict_change_probabilities
from snapledger.models.forecast import forecast_volumes
from snapledger.models.learning import fit_probability_model
from snapledger.models.matching import match_replacements
from snapledger.models.restoration import predict_restoration_probabilities
from snapledger.plans import estimates as plans
from snapledger.plans.shared_sql import CHANGES, IDENTIFIER, state_at
from snapledger.sources import tables
from snapledger.sources.workspace import Workspace
from tests.support import address, make_address_log, row_multiset, make_df, jan, sql

LIVE_KEYS = f"""
    SELECT cle_interop, bool_or(c.day BETWEEN '2024-10-01' AND '2024-12-31'),
        count(*) FILTER (c.day <= '2024-09-30')
    FROM {state_at("DATE '2024-09-30'")} JOIN {CHANGES} c USING (cle_interop) GROUP BY 1"""
DELETES = f"""
    SELECT change_id, day, cle_interop, EXISTS (
        SELECT 1 FROM address_changes i WHERE i.operation = 'INSERT'
            AND i.cle_interop = d.cle_interop AND i.day - d.day BETWEEN 1 AND 30)
    FROM {CHANGES} d WHERE operation = 'DELETE' AND cle_interop IS NOT NULL"""
REPLACEMENTS = f"""
    WITH c AS (
        SELECT *, CASE WHEN trim({IDENTIFIER}, '0-') <> '' THEN {IDENTIFIER} END AS identifier
        FROM address_changes WHERE cle_interop IS NOT NULL AND day >= '2024-07-01')
    SELECT d.day, d.cle_interop, count(d.identifier) > 0,
        coalesce(list(i.cle_interop) FILTER (i.cle_interop <> d.cle_interop), [])
    FROM c d LEFT JOIN c i
    ON i.operation = 'INSERT' AND i.day = d.day AND i.identifier = d.identifier
    WHERE d.operation = 'DELETE' GROUP BY ALL"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    """Return the dataset path. Edge-case data is too small and random to evaluate accuracy."""
    return str(data_root / "sf0.1" if request.param == "sample" else awkward_dir)


@pytest.fixture
def changes(spark, data_root):
    return tables.changes(spark, data_root / "sf0.01")


def area_under_curve(labels, scores):
    labels = pd.Series(labels)
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def test_change_model_auc_beats_change_count_baseline(spark, data_dir):
    predictions = plans.predict_address_change(spark, data_dir).collect()
    _, live_rows = sql(data_dir, LIVE_KEYS)
    assert row_multiset(row[:2] for row in predictions) == row_multiset(
        row[:2] for row in live_rows
    )
    _, labels, probabilities = zip(*predictions, strict=True)
    assert all(0 <= probability <= 1 for probability in probabilities)
    if len(predictions) >= 5_000:
        baseline_auc = area_under_curve(
            [row[1] for row in live_rows], [row[2] for row in live_rows]
        )
        assert area_under_curve(labels, probabilities) > max(0.55, baseline_auc + 0.03)
        assert mean(probabilities) == pytest.approx(mean(labels), abs=0.1)


def test_restoration_model_brier_score_beats_base_rate(spark, data_dir):
    predictions = plans.predict_temporary_delete(spark, data_dir).collect()
    _, deletes = sql(data_dir, DELETES)
    holdout_rows = [
        row for row in deletes if date(2024, 7, 1) <= row[1] <= date(2024, 11, 30)
    ]
    assert row_multiset(row[:4] for row in predictions) == row_multiset(holdout_rows)
    assert all(0 <= row.probability <= 1 for row in predictions)
    if len(predictions) >= 500:
        base_rate = mean(row[3] for row in deletes if row[1] <= date(2024, 5, 31))
        brier_score = mean((row.probability - row.restored) ** 2 for row in predictions)
        assert brier_score <= 0.6 * mean(
            (base_rate - row.restored) ** 2 for row in predictions
        )


def test_content_matching_meets_precision_and_recall_thresholds(spark, data_dir):
    predictions = plans.match_rekeyed_without_uid(spark, data_dir).collect()
    _, ground_truth = sql(data_dir, REPLACEMENTS)
    assert row_multiset(row[:2] for row in predictions) == row_multiset(
        row[:2] for row in ground_truth
    )
    predicted_keys = {(day, old_key): new_key for day, old_key, new_key in predictions}
    eval_rows = [
        (predicted_keys[day, key], true_keys)
        for day, key, labelled, true_keys in ground_truth
        if labelled
    ]
    if (positives := sum(bool(true_keys) for _, true_keys in eval_rows)) >= 30:
        true_positives = sum(new_key in true_keys for new_key, true_keys in eval_rows)
        assert true_positives / positives >= 0.95
        assert (
            true_positives / sum(new_key is not None for new_key, _ in eval_rows)
            >= 0.95
        )


@pytest.mark.parametrize("per_point", [2, 20])
def test_matches_renumbered_addresses_with_same_coordinates_by_suffix(
    spark, data_root, per_point
):
    def make_address(n, base_number):
        point = n // per_point
        suffix = ["bis", "ter", *"abcdefghijklmnopqr"][n % per_point]
        fields = {
            "x": f"{500 * point}.5",
            "y": "9.5",
            "cad_parcelles": f"P{point}",
            "suffixe": suffix,
        }
        fields |= {
            "numero": str(base_number + point),
            "commune_insee": "99001",
            "voie_nom": "Rue Neuve",
        }
        return address(f"99001_neuv_{base_number + point:05d}_{suffix}", **fields)

    day = date(2024, 8, 20)
    pairs = [(make_address(n, 1), make_address(n, 1_001)) for n in range(200)]
    events = [
        (day, *event) for pair in pairs for event in zip(("DELETE", "INSERT"), pair)
    ]
    synthetic_df = make_address_log(spark, *events).withColumn(
        "change_id", col("change_id") + 10**9
    )
    changes_df = tables.changes(spark, data_root / "sf0.1").unionByName(synthetic_df)
    matches_df = match_replacements(changes_df, date(2024, 7, 1)).where(
        "old_key LIKE '99001_neuv%'"
    )
    assert row_multiset(matches_df) == row_multiset(
        (day, old["cle_interop"], new["cle_interop"]) for old, new in pairs
    )


@pytest.mark.parametrize(
    "place", [{"x": "500.5", "y": "9.5"}, {}], ids=["one point", "nowhere"]
)
def test_matches_bulk_renumbered_addresses_by_locality(spark, data_root, place):
    # The street and its localities are synthetic test data.
    def make_address(n, base_number):
        fields = {
            "numero": str(base_number + n),
            "commune_insee": "99001",
            "voie_nom": "Rue Neuve",
        }
        fields |= place | {"lieudit_complement_nom": f"Hameau {n}"}
        return address(f"99001_neuv_{base_number + n:05d}", **fields)

    day = date(2024, 8, 20)
    pairs = [(make_address(n, 1), make_address(n, 1_001)) for n in range(200)]
    events = [
        (day, *event) for pair in pairs for event in zip(("DELETE", "INSERT"), pair)
    ]
    synthetic_df = make_address_log(spark, *events).withColumn(
        "change_id", col("change_id") + 10**9
    )
    changes_df = tables.changes(spark, data_root / "sf0.1").unionByName(synthetic_df)
    matches_df = match_replacements(changes_df, date(2024, 7, 1)).where(
        "old_key LIKE '99001_neuv%'"
    )
    assert row_multiset(matches_df) == row_multiset(
        (day, old["cle_interop"], new["cle_interop"]) for old, new in pairs
    )


def test_compares_all_addresses_without_parcels_but_does_not_materialize_pairs(
    spark, monkeypatch, low_hot_key_limit
):
    # The addresses are synthetic. A replacement preserves only the locality and identifier.
    def make_address(n, code):
        fields = {
            "numero": str(code),
            "commune_insee": f"9{code:04d}",
            "voie_nom": f"Rue {code}",
        }
        fields |= {
            "x": f"{1_000 * code}.5",
            "y": "9.5",
            "lieudit_complement_nom": f"Hameau {n}",
        }
        return address(
            f"9{code:04d}_r{code}_{code:05d}", uid_adresse=f"@a:id{n}", **fields
        )

    days = date(2024, 6, 20), date(2024, 8, 20)
    pairs = [(make_address(n, n), make_address(n, 1_000 + n)) for n in range(150)]
    events = [
        (day, *event)
        for day in days
        for pair in pairs
        for event in zip(("DELETE", "INSERT"), pair)
    ]
    materialized_dfs = []
    original_keep = Workspace.keep

    def spy_on_keep(workspace, df):
        materialized_dfs.append(original_keep(workspace, df))
        return materialized_dfs[-1]

    monkeypatch.setattr(Workspace, "keep", spy_on_keep)
    matches_df = match_replacements(make_address_log(spark, *events), days[1]).drop(
        "day"
    )
    assert row_multiset(matches_df) == row_multiset(
        (old["cle_interop"], new["cle_interop"]) for old, new in pairs
    )
    assert max(df.count() for df in materialized_dfs) <= len(events)
    (training_df,) = (df for df in materialized_dfs if "features" in df.columns)
    assert row_multiset(
        training_df.groupBy("same_address").sum("count")
    ) == row_multiset([(True, 150), (False, 150 * 149)])


def test_weighted_examples_fit_same_model_as_repeated_rows(spark):
    rows = [
        ([0.0], False, 300_000),
        ([0.0], True, 30),
        ([1.0], False, 200),
        ([1.0], True, 900),
    ]
    weighted_df = make_df(
        spark, rows, "features array<double>, outcome boolean, copies int"
    )
    exploded_df = weighted_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    probability_cols = fit_probability_model(
        weighted_df, "outcome", "copies"
    ), fit_probability_model(exploded_df, "outcome")
    for weighted_probability, exploded_probability in weighted_df.select(
        *probability_cols
    ).collect():
        assert weighted_probability == pytest.approx(exploded_probability, abs=1e-5)


def test_forecast_beats_yearly_mean_baseline(spark, data_dir):
    predictions = plans.forecast_daily_changes(spark, data_dir).collect()
    _, rows = sql(
        data_dir, f"SELECT day, operation, count(*) FROM {CHANGES} GROUP BY ALL"
    )
    counts = {(day, operation): count for day, operation, count in rows}
    assert len({row[:2] for row in predictions}) == len(predictions) == 93
    assert all(
        row.actual == counts.get(row[:2], 0) and row.forecast >= 0
        for row in predictions
    )
    if sum(row.actual for row in predictions) >= 500:
        baseline_days = [
            date(2024, 11, 30) - timedelta(days=offset) for offset in range(364)
        ]
        baseline_error = sum(
            abs(
                row.actual
                - mean(counts.get((day, row.operation), 0) for day in baseline_days)
            )
            for row in predictions
        )
        assert (
            sum(abs(row.actual - row.forecast) for row in predictions)
            < 0.8 * baseline_error
        )


def test_change_probabilities_ignore_rows_after_cutoff(changes):
    cutoff = date(2024, 9, 30)
    end_date = date(2024, 12, 31)
    full_result_df, cutoff_result_df = (
        predict_change_probabilities(df, cutoff, end_date).drop("changed")
        for df in (changes, changes.where(col("day") <= cutoff))
    )
    assert row_multiset(full_result_df) == row_multiset(cutoff_result_df)


def test_restoration_probabilities_ignore_rows_after_delete(changes):
    start_date = date(2024, 7, 1)
    end_date = date(2024, 7, 25)
    full_result_df, cutoff_result_df = (
        predict_restoration_probabilities(df, start_date, end_date).drop("restored")
        for df in (changes, changes.where(col("day") <= end_date))
    )
    assert (
        row_multiset(full_result_df)
        == row_multiset(cutoff_result_df)
        != row_multiset([])
    )


def test_forecast_ignores_rows_after_cutoff(changes):
    cutoff = date(2024, 11, 30)
    end_date = date(2024, 12, 31)
    full_result_df, cutoff_result_df = (
        forecast_volumes(df, cutoff, end_date).drop("actual")
        for df in (changes, changes.where(col("day") <= cutoff))
    )
    assert row_multiset(full_result_df) == row_multiset(cutoff_result_df)


def test_matching_ignores_identifiers_at_inference(changes):
    start_date = date(2024, 7, 1)
    training_only_uid = when(col("day") < start_date, col("uid_adresse"))
    masked_df = changes.withColumn("uid_adresse", training_only_uid)
    assert row_multiset(match_replacements(changes, start_date)) == row_multiset(
        match_replacements(masked_df, start_date)
    )


def test_forecast_captures_weekly_seasonality_despite_outlier(spark):
    days = [jan(1) - timedelta(days=offset) for offset in range(70)]
    regular_edit_days = [day for day in days for _ in range(day.isoweekday())]
    bulk_edit_days = [days[3]] * 500
    changes_df = make_address_log(
        spark,
        *((day, "UPDATE", address("a")) for day in regular_edit_days + bulk_edit_days),
    )
    forecast_df = (
        forecast_volumes(changes_df, jan(1), jan(8))
        .where("forecast > 0")
        .select("day", "forecast")
    )
    assert row_multiset(forecast_df) == row_multiset(
        (jan(day), jan(day).isoweekday()) for day in range(2, 9)
    )
