"""Each query matches its SQL definition, if it has one, and its plan avoids operators that scale poorly."""

import re

import pytest

from tests.support import assert_same_rows, run_sql_definition
from tickloom.catalog import QUERIES
from tickloom.sql_definitions import sql_definition

QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(answer, data_dir, name):
    expected = run_sql_definition(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(answer(name), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_join_python_udf_or_global_window(all_runs, data_dir, name):
    plan = all_runs(data_dir)[name].result().plan
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )
