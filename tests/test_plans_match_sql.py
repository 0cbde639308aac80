"""Tests that every plan with an exact result matches its reference SQL query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from snapledger.operators.prefilter import MAX_BROADCAST_KEYS_CONF
from snapledger.plans.__main__ import all_plans, main
from snapledger.session import override_settings
from tests.support import assert_matches_sql, get_physical_plan

PLANS = all_plans()
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_reference_sql(name):
    """Return the plan's reference query from its sibling `_sql` module, or None if undefined."""
    module_name = f"{PLANS[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


parametrize_sql_plans = pytest.mark.parametrize(
    "name", [name for name in PLANS if get_reference_sql(name)]
)


@parametrize_sql_plans
def test_plan_matches_sql_on_sample_data(spark, data_root, name):
    result_df = PLANS[name](spark, str(data_root / "sf0.01"))
    assert not [
        operator
        for operator in UNSCALABLE_STEPS
        if operator in get_physical_plan(result_df)
    ]
    assert_matches_sql(result_df, data_root / "sf0.01", get_reference_sql(name))


@parametrize_sql_plans
@pytest.mark.usefixtures("low_hot_key_limit")
def test_plan_matches_sql_on_edge_cases_with_hot_key(spark, awkward_dir, name):
    assert_matches_sql(
        PLANS[name](spark, str(awkward_dir)), awkward_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", ["duplicate_key_profile", "false_updates_from_duplicates", "revert_bad_day"]
)
def test_plan_matches_sql_when_keys_exceed_broadcast_limit(spark, awkward_dir, name):
    with override_settings(spark, {MAX_BROADCAST_KEYS_CONF: "0"}):
        assert_matches_sql(
            PLANS[name](spark, str(awkward_dir)), awkward_dir, get_reference_sql(name)
        )


def test_cli_runs_plan_by_name(spark, awkward_dir, tmp_path):
    main(["department_stats", str(awkward_dir), str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)),
        awkward_dir,
        get_reference_sql("department_stats"),
    )
