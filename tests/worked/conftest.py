"""Fixture for checking a plan's output on inline test data. Unspecified tables are empty."""

import pytest

from snapledger.plans.__main__ import all_plans
from tests.awkward_tables import write_tables
from tests.support import row_multiset


@pytest.fixture
def expect(spark, tmp_path_factory):
    def assert_plan_output(plan, tables, columns, *expected, ordered=False):
        input_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        actual = (
            all_plans()[plan](spark, str(input_dir)).select(*columns.split()).collect()
        )
        assert (
            actual == list(expected)
            if ordered
            else row_multiset(actual) == row_multiset(expected)
        )

    return assert_plan_output
