"""Integrity checks for the worker tables, and table contract validation for both source systems."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    inline,
    lit,
    split,
    when,
)

from musterroll.functions.columns import column, make_unique_name, make_struct
from musterroll.operators import gate, integrity, rules, table_contracts
from musterroll.operators.rule_packs import PERSON_CONTRACTS, build_worker_contracts
from musterroll.plans.run import Run
from musterroll.scale.staging import staged, staged_and_measured
from musterroll.scale.together import create_single_row_df
from musterroll.sources.extract import EXTRACT_DATE, Extract, require_columns
from musterroll.sources.schemas import COMMUNICATIONS, WORKER_TABLES, WORKERS

logger = logging.getLogger(__name__)


def worker_integrity_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Run all seven integrity checks on the worker tables and report every count in one table.

    Detail tables are also published for three of the checks.
    """
    run = Run.start(spark, input_dir, output_dir, WORKER_TABLES, as_of)
    return publish_integrity_audit(run, run.extract.tables(WORKER_TABLES))


def publish_integrity_audit(run: Run, tables: Mapping[str, DataFrame]) -> DataFrame:
    unmatched_df = staged(integrity.find_unmatched_workers(tables), "unmatched")
    checks = {
        "check_duplicate_keys": partial(integrity.duplicate_keys, tables),
        "check_missing_children": partial(
            integrity.missing_children, tables, unmatched_df
        ),
        "check_primary_contacts": partial(
            integrity.multiple_primaries, tables[COMMUNICATIONS]
        ),
    }
    summary_df = integrity.summarize_integrity_checks(
        tables, run.as_of, *run.publish_together(checks).values(), unmatched_df
    )
    return run.warehouse.replace("worker_integrity_audit", summary_df)


def check_missing_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the nulls in required worker and address columns."""
    return integrity.count_missing_fields(
        Extract(spark, input_dir).tables(integrity.REQUIRED_FIELDS)
    )


def check_date_ranges(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count the rows in each worker table whose date range is reversed, future-dated or expired."""
    return integrity.date_ranges(Extract(spark, input_dir).tables(WORKER_TABLES), as_of)


def check_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate employee numbers and assignment numbers."""
    return integrity.duplicate_keys(
        Extract(spark, input_dir).tables(integrity.BUSINESS_KEYS)
    )


def check_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the addresses, assignments and contacts with no matching worker."""
    return integrity.count_orphans(Extract(spark, input_dir).tables(WORKER_TABLES))


def check_missing_children(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the workers who lack an address, a contact or an assignment."""
    return integrity.missing_children(Extract(spark, input_dir).tables(WORKER_TABLES))


def check_nationality_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the nationality codes outside the allowed values, with their worker counts."""
    return integrity.count_disallowed_values(
        Extract(spark, input_dir)[WORKERS], "nationality", integrity.NATIONALITIES
    )


def check_primary_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the workers with more than one primary contact of the same type."""
    return integrity.multiple_primaries(Extract(spark, input_dir)[COMMUNICATIONS])


def _find_worker_violations(
    spark: SparkSession, input_dir: str, as_of: date, *kinds: type[rules.Rule]
) -> DataFrame:
    contracts = [contract.only(*kinds) for contract in build_worker_contracts(as_of)]
    return table_contracts.find_row_violations(Extract(spark, input_dir), contracts)


def contract_column_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every value in the worker files that violates a not-null, pattern, allowed-value or length rule."""
    rule_types = (rules.NotNull, rules.Pattern, rules.AllowedValues, rules.Length)
    return _find_worker_violations(spark, input_dir, EXTRACT_DATE, *rule_types)


def contract_date_rules(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List every date in the worker files that is malformed, out of range or out of order."""
    return _find_worker_violations(
        spark, input_dir, as_of, rules.DateFormat, rules.DateRange, rules.DateOrder
    )


def contract_contact_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the workers' contact values that do not match the format of their contact type."""
    return _find_worker_violations(spark, input_dir, EXTRACT_DATE, rules.ContactFormat)


def contract_person_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """List not-null, range, length, pattern and allowed-value violations in the person tables."""
    return table_contracts.find_row_violations(
        Extract(spark, input_dir), PERSON_CONTRACTS
    )


def contract_key_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate versions, shared employee numbers and references to unknown persons in the person tables."""
    return table_contracts.find_key_violations(
        Extract(spark, input_dir), PERSON_CONTRACTS
    )


def contract_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Validate eight tables against their contracts, and report which pass, which fail and why.

    Per-rule failure counts are published to a table whose name includes the run timestamp.
    """
    run = Run.start(spark, input_dir, output_dir, as_of=as_of)
    contracts = [*build_worker_contracts(as_of), *PERSON_CONTRACTS]
    results_df = table_contracts.evaluate_rules(
        run.extract.as_found(contract.table for contract in contracts), contracts
    )
    summary_df = table_contracts.summarize_by_table(
        run.warehouse.replace(f"contract_report_{run.run_id}", results_df)
    )
    passed_count = summary_df.filter("success").count()
    logger.info(
        "%d tables checked: %d passed, %d failed",
        len(contracts),
        passed_count,
        len(contracts) - passed_count,
    )
    return summary_df


def rule_pack_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = COMMUNICATIONS,
    rules_file: str | None = None,
    shown: Sequence[str] | None = None,
) -> DataFrame:
    """Validate any table against a JSON rules file; publish the rows that pass and quarantine the rest.

    Writes ``<table>_passed`` and ``<table>_quarantine``, and appends per-rule failure counts to ``rule_log``.
    Without ``rules_file``, uses the email address and phone number rules in ``rule_packs/contacts.json``.
    Returns the ``shown`` columns of every row, with its ``route`` and ``broken_rules``.
    """
    if rules_file:
        rule_pack = gate.rules_from_json(
            spark.read.text(rules_file, wholetext=True).first().value
        )
    else:
        rule_pack = gate.rules_from_json(
            (resources.files(__package__) / "rule_packs/contacts.json").read_text()
        )
        shown = shown or ("unique_id", "contact_type", "contact_value")
    run = Run.start(spark, input_dir, output_dir)
    required_cols = gate.get_required_columns(table, rule_pack)
    tables = run.extract.as_found(required_cols)
    require_columns(input_dir, tables, required_cols)

    labels = gate.get_rule_labels(rule_pack)
    violations = col(make_unique_name(gate.BROKEN_RULES, tables[table].columns))
    count_exprs = array(
        *(count_if(array_contains(split(violations, ","), label)) for label in labels)
    )
    checked_df, failures = staged_and_measured(
        gate.with_broken_rules(tables[table], rule_pack, tables), "gate", count_exprs
    )
    outputs = {
        f"{table}_passed": lambda: checked_df.filter(violations.isNull()).drop(
            violations
        ),
        f"{table}_quarantine": lambda: checked_df.filter(violations.isNotNull()),
    }
    passed_df, quarantined_df = run.publish_together(outputs).values()

    counts = array(
        *(
            make_struct(rule=label, failures=count)
            for label, count in zip(labels, failures, strict=True)
        )
    )
    counts = inline(counts.cast("array<struct<rule string, failure_count bigint>>"))
    log_df = create_single_row_df(
        spark, lit(table).alias("table_name"), counts, run.time.alias("created_date")
    )
    run.warehouse.append("rule_log", log_df, run.run_id)

    shown = shown or passed_df.columns
    route = (
        when(violations.isNull(), "PASS")
        .otherwise("QUARANTINE")
        .alias(make_unique_name("route", shown))
    )
    combined_df = passed_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select(*map(column, shown), route, violations)
