"""Registry of all jobs and reports, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from musterroll.plans import (
    audit,
    checks,
    discovery,
    explore,
    kpis,
    master,
    payroll,
    profiling,
    review,
    transfer,
    validation,
    validation_reports,
    workforce,
)
from musterroll.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the module whose first parameters are ``spark`` and ``input_dir``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }


JOB_GROUPS: dict[str, dict[str, Job]] = {
    "Master run": discover_jobs(master),
    "Cleansing and validation": discover_jobs(validation),
    "Validation reports": discover_jobs(validation_reports),
    "Review and issues": discover_jobs(review),
    "Audit logs": discover_jobs(audit),
    "Quality indicators": discover_jobs(kpis),
    "Integrity checks and table contracts": discover_jobs(checks),
    "Discovery": discover_jobs(discovery),
    "Workforce": discover_jobs(workforce),
    "Payroll": discover_jobs(payroll),
    "Profiling": discover_jobs(profiling),
    "Exploration": discover_jobs(explore),
    "Loading and export": discover_jobs(transfer),
    "Streaming": discover_jobs(streaming),
}
JOBS: dict[str, Job] = {
    name: job for group in JOB_GROUPS.values() for name, job in group.items()
}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
