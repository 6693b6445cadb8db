"""Jobs that use salting, row numbering, iteration and write-time counts stay correct when stages are recomputed."""

import pytest

from musterroll.catalog import JOBS
from musterroll.definitions import load_sql
from tests.support import assert_matches_sql


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize(
    "name",
    ["address_assessment", "job_history_validation", "duplicate_person_clusters"],
)
def test_results_are_correct_after_shuffle_output_loss(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), load_sql(name), awkward_dir)
