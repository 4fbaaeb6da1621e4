"""Tests that empty input yields empty or fixed-size query results and a descriptive training error."""

import pytest

from tests.support import run_all_queries, write_tables
from tickloom.catalog import QUERIES
from tickloom.plans.models.training import NotEnoughExamples
from tickloom.schemas import INPUT_SCHEMAS

QUERIES_REQUIRING_EXAMPLES = (
    "return_model_train",
    "cold_start_bootstrap",
    "tree_model_rollout",
    "model_challenge",
)
FIXED_ROW_COUNTS = {
    "feature_scaler_stats": 5,
    "history_inventory": 3,
    "news_filtered_views": 4,
    "run_status_report": 3,
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )
    return run_all_queries(spark, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_EXAMPLES]
)
def test_query_on_empty_tables(runs, name):
    rows, _ = runs[name].result()
    assert rows.num_rows == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_EXAMPLES)
def test_training_raises_on_empty_tables(runs, name):
    with pytest.raises(NotEnoughExamples, match="gives 0"):
        runs[name].result()
