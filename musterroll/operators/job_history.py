"""Validation of job assignments: dates, completeness, titles, overlaps and gaps."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    least,
    lit,
    max_by,
    row_number,
    when,
)

from musterroll.functions.columns import all_of, case_when, flag, flag_unless, is_set
from musterroll.operators.audit import add_step_flag
from musterroll.scale.skew import HotKeys, lookup

# Maps standard job titles to the phrases that identify them. The first matching title is used.
TITLE_PHRASES = {
    "Sales Representative": ("Sales Rep", "Account Executive"),
    "Software Engineer": ("Software Eng", "SW Eng", "Programmer Analyst"),
}

_START = "effective_start_date"
_END = "effective_end_date"
REQUIRED_COLUMNS = (
    "job_id",
    "organization_id",
    "assignment_status_type_id",
    _START,
    _END,
)
# A long history has thousands of overlap candidates, so replicating them to a smaller partition is not worthwhile.
MIN_SWEEP_ROWS = 10_000


def flag_reversed_dates(assignments: DataFrame) -> DataFrame:
    """Add ``has_valid_dates``, which is N only if the start is after the end."""
    flagged = assignments.withColumn(
        "has_valid_dates", flag_unless(col(_START) > col(_END))
    )
    return add_step_flag(
        flagged, "Validate dates", "EFFECTIVE_DATES", ~is_set("has_valid_dates")
    )


def flag_incomplete_assignments(assignments: DataFrame) -> DataFrame:
    """Add ``is_complete``, which is Y if job, department, status and both dates are non-null."""
    flagged = assignments.withColumn(
        "is_complete", flag(all_of(col(name).isNotNull() for name in REQUIRED_COLUMNS))
    )
    return add_step_flag(
        flagged, "Flag incomplete", "ASSIGNMENTS", ~is_set("is_complete")
    )


def standardize_titles(
    jobs: DataFrame, phrases: Mapping[str, Sequence[str]] = TITLE_PHRASES
) -> DataFrame:
    """Return each job's ``original_title`` and ``standard_title``. Phrases match as substrings, ignoring ASCII case."""
    title = col("job_title")
    standard_title = case_when(
        (title.rlike("(?i)" + "|".join(map(re.escape, title_phrases))), name)
        for name, title_phrases in phrases.items()
    ).otherwise(title)
    titles = jobs.select(
        "job_id", title.alias("original_title"), standard_title.alias("standard_title")
    )
    return add_step_flag(titles, "Standardize titles", "JOB_TITLE", _title_changed())


def _title_changed() -> Column:
    return col("original_title") != col("standard_title")


def count_title_changes(assignments: DataFrame, titles: DataFrame) -> DataFrame:
    """Count assignment rows for each title changed by standardisation."""
    return (
        assignments.groupBy("job_id")
        .count()
        .join(titles.filter(_title_changed()), "job_id")
        .groupBy(
            col("original_title").alias("original_job_title"),
            col("standard_title").alias("job_title"),
        )
        .agg(F.sum("count").alias("occurrence_count"))
    )


def _is_primary_spell() -> Column:
    """Return whether a row is primary and has a person ID and both dates. The result is never null."""
    has_required_fields = all_of(
        col(name).isNotNull() for name in ("person_id", _START, _END)
    )
    return has_required_fields & col("primary_flag").eqNullSafe("Y")


def flag_overlaps(assignments: DataFrame) -> DataFrame:
    """Add ``has_overlap``: a primary row shares a day with a primary row of another assignment of the same person.

    Uses a sweep line over each person's date intervals to avoid a self-join. Skewed person IDs are salted, and
    each salted partition is checked against the overlap candidates from that person's full history.
    """
    spells = assignments.filter(_is_primary_spell())
    hot_keys = HotKeys.find(spells, ["person_id"], MIN_SWEEP_ROWS)
    originals = spells.withColumn("_own", lit(True))
    if hot_keys:
        candidates = hot_keys.copy(
            _reduce_overlap_candidates(spells.filter(hot_keys.is_hot())), "_part"
        )
        checked = _sweep_overlaps(
            hot_keys.split(originals, "_part").unionByName(
                candidates, allowMissingColumns=True
            ),
            ["person_id", "_part"],
        )
    else:
        checked = _sweep_overlaps(originals, ["person_id"])

    exempt = assignments.filter(~_is_primary_spell()).withColumn(
        "has_overlap", lit("N")
    )
    flagged = checked.filter("_own").select(*exempt.columns).unionByName(exempt)
    return add_step_flag(
        flagged, "Identify overlaps", "ASSIGNMENTS", is_set("has_overlap")
    )


def _reduce_overlap_candidates(spells: DataFrame) -> DataFrame:
    """Keep the two latest-ending assignments for each person and start date.

    Any interval that overlaps a dropped one also overlaps both of these, and shares an assignment with at most one.
    """
    longest = spells.groupBy("person_id", _START, "assignment_id").agg(
        F.max(_END).alias(_END)
    )
    rank = row_number().over(
        Window.partitionBy("person_id", _START).orderBy(desc(_END), "assignment_id")
    )
    return longest.withColumn("_place", rank).filter(col("_place") <= 2).drop("_place")


def _sweep_overlaps(spells: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Flag overlaps with a sweep line: register each interval at its start event and check it at its end event.

    The sweep tracks the running maximum end date, its assignment, and the maximum end date of any other assignment.
    """
    is_end_event = col("_closing")
    assignment_id = col("assignment_id")
    end = col(_END)
    events = (
        spells.repartition(*partition_keys)
        .withColumn("_closing", explode(lit([False, True])))
        .withColumn("_day", when(is_end_event, end).otherwise(col(_START)))
    )
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_day", "_closing")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    registered_end = when(~is_end_event, end)
    with_running_max = events.withColumns(
        {
            "_leading_end": F.max(registered_end).over(preceding_window),
            "_leader": max_by(assignment_id, registered_end).over(preceding_window),
        }
    )
    other_has_max_end = col("_leader") != assignment_id
    # If another assignment holds the maximum at a start event, the earlier of the two ends may be the second-latest.
    second_latest_end = F.max(
        when(~is_end_event & other_has_max_end, least(end, "_leading_end"))
    ).over(preceding_window)
    max_other_end = when(other_has_max_end, col("_leading_end")).otherwise(
        second_latest_end
    )
    return with_running_max.withColumn(
        "has_overlap", flag(max_other_end >= col(_START))
    ).filter(is_end_event)


def validate_assignments(assignments: DataFrame) -> DataFrame:
    """Add the overlap, date and completeness flags."""
    return (
        assignments.transform(flag_incomplete_assignments)
        .transform(flag_overlaps)
        .transform(flag_reversed_dates)
    )


def with_titles(assignments: DataFrame, titles: DataFrame) -> DataFrame:
    """Add the original and standard title of each row's job."""
    return lookup(
        assignments,
        titles.select("job_id", "original_title", "standard_title"),
        "job_id",
        costly=True,
    )


def find_gaps(assignments: DataFrame) -> DataFrame:
    """Return the date ranges within each person's history that no primary assignment covers.

    Intervals are first aggregated to one per start date, which limits skew to one row per person per calendar day.
    """
    spells = assignments.filter(_is_primary_spell() & (col(_START) <= col(_END)))
    longest = spells.groupBy("person_id", _START).agg(F.max(_END).alias(_END))
    preceding_window = (
        Window.partitionBy("person_id")
        .orderBy(_START)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest.withColumn("covered_to", F.max(_END).over(preceding_window))
        .select(
            "person_id",
            date_add("covered_to", 1).alias("gap_start"),
            date_sub(_START, 1).alias("gap_end"),
            (datediff(_START, "covered_to") - 1).alias("gap_days"),
        )
        .filter(col("gap_days") > 0)
    )
