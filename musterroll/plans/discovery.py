"""Discovery jobs that go beyond the declared rules: duplicate detection, risk scoring, and key and rule inference."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterroll.operators import (
    foreign_keys,
    majority_repair,
    matching,
    risk,
    table_contracts,
    unique_keys,
)
from musterroll.operators.rule_discovery import MIN_SHARE, TOLERANCE, learn_contracts
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.plans.findings import ExtractFindings
from musterroll.plans.run import Run
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import (
    ADDRESSES,
    ASSIGNMENTS,
    COLUMNS,
    EMAILS,
    JOB_HISTORY,
    PEOPLE,
    PERSON_ADDRESSES,
    PERSON_TYPES,
    WORKER_TABLES,
    WORKERS,
)

logger = logging.getLogger(__name__)

DISCOVERY_TABLES = (PEOPLE, PERSON_ADDRESSES, EMAILS, *WORKER_TABLES)


def similar_person_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find possible duplicate people: pairs with the same birth date and names within an edit distance of two."""
    return matching.find_similar_people(Extract(spark, input_dir)[PEOPLE])


def duplicate_person_clusters(
    spark: SparkSession, input_dir: str, max_holders: int = matching.MAX_HOLDERS
) -> DataFrame:
    """Cluster people who are linked, directly or transitively, by a shared NINO or email address."""
    extract = Extract(spark, input_dir)
    return matching.cluster_people(extract[PEOPLE], extract[EMAILS], max_holders)


def issue_risk_model(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Train a model to predict which employee records have issues, and give every reviewed person a risk score."""
    extract = Extract(spark, input_dir)
    review_df = ExtractFindings(extract, as_of).review
    return risk.score_risk(
        risk.build_features(review_df, extract[PEOPLE], extract[JOB_HISTORY])
    )


def validation_rule_discovery(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = DISCOVERY_TABLES,
    tolerance: float = TOLERANCE,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Infer patterns, ranges and allowed values from each table, and list the rows that violate them."""
    source_dfs = Extract(spark, input_dir).as_found(tables)
    contracts = learn_contracts(source_dfs, tolerance, min_share)
    return table_contracts.with_descriptions(
        table_contracts.find_row_violations(source_dfs, contracts), contracts
    )


def discovered_rules(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = DISCOVERY_TABLES,
    tolerance: float = TOLERANCE,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """List the inferred rules with their failure counts, for a data steward to accept or reject."""
    source_dfs = Extract(spark, input_dir).as_found(tables)
    contracts = learn_contracts(source_dfs, tolerance, min_share)
    results_df = table_contracts.with_descriptions(
        table_contracts.evaluate_rules(source_dfs, contracts), contracts
    )
    return results_df.dropna(subset="expectation").select(
        "table_name",
        "column_name",
        "rule_name",
        "expectation",
        "failure_count",
        "total_records",
    )


def foreign_key_discovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(COLUMNS),
    joined: Sequence[str] | None = None,
    min_percent: float = foreign_keys.MIN_MATCH_PERCENT,
) -> DataFrame:
    """Infer foreign keys from column values alone, and join the selected tables on those keys.

    The foreign keys and their orphan rates are returned and published as ``foreign_keys``. The tables named in
    ``joined`` are joined and published as ``joined_tables``. By default these are whichever of workers, addresses and
    assignments appear in ``tables``.
    """
    if joined is None:
        joined = [
            table for table in (WORKERS, ADDRESSES, ASSIGNMENTS) if table in tables
        ]
    run = Run.start(spark, input_dir, output_dir)
    source_dfs = run.extract.as_found([*tables, *joined])
    foreign_keys_df = run.warehouse.replace(
        "foreign_keys", foreign_keys.discover_foreign_keys(source_dfs, min_percent)
    )
    if joined:
        relations = foreign_keys.build_spanning_relations(foreign_keys_df, joined)
        for table in foreign_keys.find_unreachable_tables(joined, relations):
            logger.warning(
                "No link leads from %s to %s, so its columns stay null",
                joined[0],
                table,
            )
        dfs_to_join = {table: source_dfs[table] for table in joined}
        run.warehouse.replace(
            "joined_tables", foreign_keys.left_join_tables(dfs_to_join, relations)
        )
    return foreign_keys_df


def unique_key_discovery(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = (
        PEOPLE,
        JOB_HISTORY,
        PERSON_ADDRESSES,
        EMAILS,
        PERSON_TYPES,
    ),
) -> DataFrame:
    """Find all minimal unique keys of each table, so that key rules can be declared."""
    return unique_keys.build_key_report(Extract(spark, input_dir).as_found(tables))


def address_county_suggestions(
    spark: SparkSession,
    input_dir: str,
    min_confidence: float = majority_repair.MIN_CONFIDENCE,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Suggest a county, with a confidence score, where a UK address has none or differs from its town's majority."""
    cleansed_df = ExtractFindings(
        Extract(spark, input_dir), EXTRACT_DATE, settings=settings
    ).uk_addresses
    return majority_repair.suggest_counties(cleansed_df, min_confidence)
