"""The master pipeline: one resumable job that runs all validations, then builds the review, summary and issue list."""

import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from musterroll.operators import impact, issues
from musterroll.operators.review import summarize_review
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.plans import publishing
from musterroll.plans.findings import DOMAIN_ALIASES, ExtractFindings
from musterroll.plans.run import CELL_LOG, CREATION_LOG, STEP_LOG, Run
from musterroll.scale.together import run_concurrently, union_all
from musterroll.sources import files
from musterroll.sources.extract import EXTRACT_DATE
from musterroll.sources.schemas import (
    JOB_HISTORY,
    JOBS,
    PEOPLE,
    PERSON_ADDRESSES,
    PERSON_TABLES,
)
from musterroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# This table is written last, so it serves as the run's completion marker.
RUN_REPORT = "run_report"
# Maps each finding type to its published table.
FINDING_TABLES = {
    "names": "name_validation",
    "emails": "email_validation",
    "births": "dob_validation",
    "ninos": "nino_validation",
    "uk_addresses": "uk_address_cleanse",
    "live_addresses": "address_assessment",
}
# Example of an organisation's custom rules, with every setting specified.
EXAMPLE_SETTINGS = RuleSettings(
    check_known_as=False,
    plain_surnames=("Mackford", "Macknova"),
    working_age=18,
    retirement_age=66,
    plausible_age=100,
    early_leap_birthdays=True,
    report_missing_births=True,
    name_old_nino_prefixes=True,
    more_county_spellings={"West Yorkshire": ("W Yorks",)},
    more_title_phrases={"Data Analyst": ("Data Analyst",)},
)


@dataclass(frozen=True)
class Step:
    """A pipeline step that publishes one table. Its entry in ``log`` is written last and marks it as complete."""

    table: str
    publish: Callable[[Run], DataFrame]
    log: str

    def is_done(self, run: Run) -> bool:
        return run.label(self.table) in run.warehouse.parts(self.log)


def _load_findings(run: Run) -> ExtractFindings:
    """Load the run's published findings. The review validates people itself, in the scan that reads their names."""
    published = {
        name: run.warehouse.read(table) for name, table in FINDING_TABLES.items()
    }
    return ExtractFindings(run.extract, run.as_of, settings=run.settings, **published)


def _publish_review(run: Run) -> DataFrame:
    return publishing.publish_review(run, _load_findings(run).review)


def _publish_summary(run: Run) -> DataFrame:
    return run.publish_logged(
        "dq_summary", summarize_review(run.warehouse.read("dq_review"))
    )


def _publish_issues(run: Run) -> DataFrame:
    issues_df = issues.consolidate_issues(
        issues.describe_issues(_load_findings(run)), run.warehouse.read("dq_review")
    )
    return run.publish_logged("consolidated_issues", issues_df)


def _build_stages(domain_aliases: Mapping[str, str]) -> list[list[Step]]:
    """Return the pipeline stages in execution order. Steps within a stage run concurrently."""
    return [
        [
            Step("job_history_validation", publishing.publish_job_history, STEP_LOG),
            Step("address_assessment", publishing.publish_assessment, CELL_LOG),
            Step(
                "email_validation",
                partial(publishing.publish_emails, domain_aliases=domain_aliases),
                STEP_LOG,
            ),
            Step("name_validation", publishing.publish_names, STEP_LOG),
            Step("nino_validation", publishing.publish_ninos, STEP_LOG),
            Step("dob_validation", publishing.publish_births, STEP_LOG),
            Step("uk_address_cleanse", publishing.publish_uk_addresses, STEP_LOG),
            Step("work_address_build", publishing.publish_work_addresses, CELL_LOG),
            Step("people_cleanse", publishing.publish_people, STEP_LOG),
        ],
        [Step("dq_review", _publish_review, CREATION_LOG)],
        [
            Step("dq_summary", _publish_summary, CREATION_LOG),
            Step("consolidated_issues", _publish_issues, CREATION_LOG),
        ],
    ]


def dq_master_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    domain_aliases: Mapping[str, str] = DOMAIN_ALIASES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish all fourteen data quality tables and return the row count read back from each.

    Each run writes to its own directory under ``output_dir``. If the last run with the same input files and arguments
    did not finish, it is resumed and its completed steps are skipped. The run stops at the first failing step.
    """
    base_run = Run.start(
        spark, input_dir, output_dir, PERSON_TABLES, as_of, settings=settings
    )
    return _run_pipeline(base_run, domain_aliases).warehouse.read(RUN_REPORT)


def rule_settings_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    settings: RuleSettings = EXAMPLE_SETTINGS,
) -> DataFrame:
    """Run the master pipeline with custom rule settings and count the results that differ from the defaults."""
    run = _run_pipeline(
        Run.start(
            spark, input_dir, output_dir, PERSON_TABLES, as_of, settings=settings
        ),
        DOMAIN_ALIASES,
    )
    extract = run.extract
    baseline_findings = _load_findings(replace(run, settings=DEFAULT_SETTINGS))
    impact_dfs = [
        impact.measure_people_impact(extract[PEOPLE], as_of, settings),
        impact.measure_county_impact(extract[PERSON_ADDRESSES], settings),
        impact.measure_title_impact(extract[JOB_HISTORY], extract[JOBS], settings),
        impact.measure_review_impact(
            baseline_findings.review, run.warehouse.read("dq_review")
        ),
    ]
    return run.warehouse.replace("rule_settings_impact", union_all(impact_dfs))


def _run_pipeline(start: Run, domain_aliases: Mapping[str, str]) -> Run:
    run = _resume_or_start_run(start, domain_aliases)
    logger.info("Publishing to %s", run.warehouse.folder)
    stages = _build_stages(domain_aliases)
    for stage in stages:
        run_concurrently(
            run.spark,
            {
                step.table: partial(step.publish, run)
                for step in stage
                if not step.is_done(run)
            },
        )
    tables = [*(step.table for stage in stages for step in stage), STEP_LOG, CELL_LOG]
    run.warehouse.replace(RUN_REPORT, run.row_counts(tables))
    return run


def get_latest_run(spark: SparkSession, output_dir: str) -> Warehouse:
    """Return the warehouse of the most recently completed master run."""
    report_paths = files.matching(spark, f"{output_dir}/*/{RUN_REPORT}/*.parquet")
    if not report_paths:
        raise FileNotFoundError(f"No finished run in {output_dir}")
    latest_path = max(
        report_paths, key=lambda path: files.get_file_state(spark, path).changed
    )
    return Warehouse(spark, latest_path.rsplit("/", 2)[0])


def _resume_or_start_run(start: Run, domain_aliases: Mapping[str, str]) -> Run:
    fingerprint_inputs = (
        start.extract.state(PERSON_TABLES),
        sorted(domain_aliases.items()),
        start.settings,
    )
    run_id_prefix = f"{start.as_of}_{hashlib.sha256(repr(fingerprint_inputs).encode()).hexdigest()[:10]}"

    def build_run(run_number: int) -> Run:
        run_id = f"{run_id_prefix}_{run_number}"
        return replace(
            start,
            run_id=run_id,
            warehouse=Warehouse(start.spark, f"{start.warehouse.folder}/{run_id}"),
        )

    return next(
        run for run in map(build_run, count(1)) if RUN_REPORT not in run.warehouse
    )
