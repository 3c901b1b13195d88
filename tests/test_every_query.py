"""Check invariants that apply to every query in the catalog."""

import pytest

from evenkeel.errors import NoUsableInputError
from evenkeel.plans.catalog import queries
from evenkeel.sources.tables import SCHEMAS
from tests.support import write_table

QUERIES_REQUIRING_INPUT = {
    "signal_study",
    "extra_input_study",
    "latest_export_scoring",
    "signal_trading_study",
    "capped_allocation_study",
    "lot_allocation_study",
    "saved_allocation_review",
}
FIXED_ROW_COUNTS = {"redundant_features": 36, "linear_cost_model": 5, "study_runner": 3}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.mark.parametrize("name", queries())
def test_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_INPUT:
        with pytest.raises(NoUsableInputError):
            queries()[name](spark, empty_dir)
    else:
        assert len(queries()[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )
