"""Every job with a SQL definition returns exactly the same columns, types and rows as that definition.

Jobs are checked on the sample extract, on empty tables, and on edge-case rows forced through the large-table code
paths.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from datetime import date

import pytest

from musterroll.catalog import JOBS
from musterroll.definitions import load_sql, has_definition
from musterroll.sources.extract import EXTRACT_DATE
from tests.support import assert_matches_sql, large_table_paths


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons on one extract concurrently, since query planning dominates on small inputs."""
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, input_dir), load_sql(name), input_dir)

    with (
        large_table_paths(spark) if request.param == "awkward" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        yield {
            params["name"]: pool.submit(compare, params["name"])
            for params in cases
            if request.param in params.values()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_definition, JOBS)))
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "consolidated_issues",
        "kpi_department_quality",
        "contract_date_rules",
        "department_age_distribution",
        "contacts_as_of",
    ],
)
def test_job_supports_custom_as_of_date(spark, awkward_dir, name):
    as_of = date(2021, 6, 10)
    statement = load_sql(name).replace(str(EXTRACT_DATE), str(as_of))
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, as_of=as_of), statement, awkward_dir
    )
