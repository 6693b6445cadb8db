"""Test overlap detection, gap detection and headcounts against brute-force and hand-computed results."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from musterroll.operators import job_history, point_in_time
from musterroll.sources.schemas import JOB_HISTORY, PEOPLE
from tests.support import make_table_df, sort_rows, collect_sorted_rows

START = "effective_start_date"
END = "effective_end_date"


def assignment_period(assignment_id, start, end, person=1, primary="Y"):
    start, end = (
        None if offset is None else date(2020, 1, 1) + timedelta(offset)
        for offset in (start, end)
    )
    return {
        "assignment_id": assignment_id,
        "person_id": person,
        "primary_flag": primary,
        START: start,
        END: end,
    }


def generate_assignment_periods(days):
    """Generate short periods, a third for one person. With few assignment IDs, overlaps often stay within one ID."""
    rng = random.Random(days)
    periods = []
    for _ in range(900):
        start = rng.randrange(days)
        end = rng.choice([None, start - 2, start, start + 1, start + 3, start + 9])
        person_id = 0 if rng.random() < 1 / 3 else rng.choice([None, *range(60)])
        periods.append(
            assignment_period(
                rng.choice([1, 1, 1, 2, 3]),
                start,
                end,
                person_id,
                rng.choice(["Y", "Y", "Y", "N", None]),
            )
        )
    return periods


def test_one_shared_day_is_an_overlap(spark):
    periods = [
        *(assignment_period(1, 0, 30), assignment_period(2, 30, 58)),
        *(
            assignment_period(3, 0, 30, person=2),
            assignment_period(4, 31, 58, person=2),
        ),
        *(
            assignment_period(5, 0, 30, person=3),
            assignment_period(6, 30, 58, person=3, primary="N"),
        ),
        *(
            assignment_period(7, 0, 30, person=4),
            assignment_period(7, 30, 58, person=4),
        ),
        *(
            assignment_period(8, 0, 30, person=None),
            assignment_period(9, 0, 30, person=None),
        ),
    ]
    flagged_df = job_history.flag_overlaps(make_table_df(spark, JOB_HISTORY, periods))
    assert collect_sorted_rows(
        flagged_df.filter("has_overlap = 'Y'"), "assignment_id"
    ) == [(1,), (2,)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("days", [25, 400])
def test_overlaps_match_brute_force(spark, days):
    periods = generate_assignment_periods(days)
    primary_periods = [
        row
        for row in periods
        if row["primary_flag"] == "Y" and None not in row.values()
    ]

    def has_overlap(row):
        return row in primary_periods and any(
            other["person_id"] == row["person_id"]
            and other["assignment_id"] != row["assignment_id"]
            and other[START] <= row[END]
            and row[START] <= other[END]
            for other in primary_periods
        )

    flagged_df = job_history.flag_overlaps(make_table_df(spark, JOB_HISTORY, periods))
    expected = [(*row.values(), "Y" if has_overlap(row) else "N") for row in periods]
    assert collect_sorted_rows(flagged_df, *periods[0], "has_overlap") == sort_rows(
        expected
    )


def test_finds_gaps_between_primary_assignments(spark):
    periods = [
        assignment_period(1, 0, 20),
        assignment_period(2, 5, 6),
        assignment_period(3, 21, 25),
        assignment_period(4, 27, 29),
        assignment_period(5, 40, 30),
        assignment_period(6, 50, 50),
    ]
    gaps_df = job_history.find_gaps(
        make_table_df(
            spark,
            JOB_HISTORY,
            [*periods, *periods, assignment_period(7, 0, 99, primary="N")],
        )
    )
    assert collect_sorted_rows(gaps_df) == [
        (1, date(2020, 1, 27), date(2020, 1, 27), 1),
        (1, date(2020, 1, 31), date(2020, 2, 19), 20),
    ]


def test_headcount_matches_brute_force_across_month_blocks(spark):
    rng = random.Random(5)

    def make_period():
        start = date(2009, 1, 1) + timedelta(rng.randrange(5000))
        return {
            "person_id": rng.randrange(20),
            START: start,
            END: start + timedelta(rng.randrange(-30, 3000)),
        }

    people = [{**make_period(), "current_employee_flag": "Y"} for _ in range(40)]
    active = {"assignment_status_type_id": 1}
    jobs = [
        {
            **make_period(),
            **active,
            "assignment_id": n % 50,
            "organization_id": n % 3 or None,
        }
        for n in range(80)
    ]
    month_ends = [
        date(2010 + month // 12, month % 12 + 1, 1) - timedelta(1)
        for month in range(3, 133)
    ]
    ids_by_group = defaultdict(list)
    for month_end in month_ends:
        employed_ids = {
            row["person_id"] for row in people if row[START] <= month_end <= row[END]
        }
        for job in jobs:
            if job["person_id"] in employed_ids and job[START] <= month_end <= job[END]:
                ids_by_group[month_end, job["organization_id"]].append(
                    (job["person_id"], job["assignment_id"])
                )

    tables = make_table_df(spark, PEOPLE, people), make_table_df(
        spark, JOB_HISTORY, jobs
    )
    result_df = point_in_time.compute_month_end_headcount(
        *tables, date(2010, 3, 20), months=130
    )
    expected = [
        (*key, *(len(set(ids)) for ids in zip(*pairs, strict=True)))
        for key, pairs in ids_by_group.items()
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)
