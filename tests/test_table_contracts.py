"""Tests for declared and learned table contracts. All rows are synthetic, and some are intentionally invalid."""

import json
import logging
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    substring,
    upper,
    when,
)

from musterroll.operators import rules
from musterroll.operators.rule_discovery import TOLERANCE, learn_contracts
from musterroll.operators.rule_packs import (
    PERSON_CONTACTS_CONTRACT,
    build_worker_contracts,
)
from musterroll.operators.table_contracts import (
    TableContract,
    find_row_violations,
    evaluate_rules,
    summarize_by_table,
)
from musterroll.plans import checks, discovery
from musterroll.sources.extract import EXTRACT_DATE, Extract, MissingInputError
from musterroll.sources.schemas import EMPLOYEES, JOBS, PEOPLE, WORKERS
from musterroll.sources.synthetic import generate_worker_tables
from musterroll.sources.warehouse import Warehouse
from tests.support import make_table_df, collect_sorted_rows, write_extract


def test_missing_column_fails_table_without_skipping_other_rules(spark):
    contract = TableContract(
        JOBS, "job_id", [rules.NotNull("job_title"), rules.NotNull("grade")], ["family"]
    )
    results_df = evaluate_rules(
        {JOBS: make_table_df(spark, JOBS, [{"job_id": 1}, {"job_id": 2}])}, [contract]
    )
    assert collect_sorted_rows(
        results_df, "column_name", "rule_name", "failure_count", "success"
    ) == [
        ("family", "required_column", 1, False),
        ("grade", "required_column", 1, False),
        ("job_title", "not_null", 2, False),
        ("job_title", "required_column", 0, True),
    ]
    assert collect_sorted_rows(summarize_by_table(results_df)) == [
        (JOBS, 2, 4, 3, "job_title:not_null", False)
    ]


def test_custom_check_reports_violations(spark):
    rows = [
        {"employee_id": 1, "manager_id": 1},
        {"employee_id": 2, "manager_id": 1},
        {"employee_id": 3},
    ]
    rule = rules.Check(
        "manager_id", "manager_id <> employee_id", label="not_own_manager"
    )
    contract = TableContract(EMPLOYEES, "employee_id", [rule])
    violations_df = find_row_violations(
        {EMPLOYEES: make_table_df(spark, EMPLOYEES, rows)}, [contract]
    )
    assert collect_sorted_rows(violations_df) == [
        (EMPLOYEES, 1, "manager_id", "not_own_manager", "1")
    ]


def test_person_contacts_contract_allows_spaces_in_phone_numbers(spark):
    contacts_df = spark.sql(
        """VALUES (1, 'MOBILE', '+999 (0) 12-34'), (2, 'PHONE', 'ask reception'), (3, 'FAX', '123')
           AS contacts (contact_id, contact_type, contact_value)"""
    )
    contract = PERSON_CONTACTS_CONTRACT.only(rules.ContactFormat)
    assert collect_sorted_rows(
        find_row_violations({contract.table: contacts_df}, [contract]), "row_key"
    ) == [(2,), (3,)]


def test_contract_report_lists_all_rules_and_logs_table_counts(
    spark, tmp_path, output_dir, caplog
):
    input_dir = write_extract(
        tmp_path / "input", {WORKERS: [{"unique_id": "not a uuid"}]}
    )
    with caplog.at_level(logging.INFO, "musterroll"):
        checks.contract_report(spark, input_dir, output_dir)
    assert "8 tables checked: 7 passed, 1 failed" in caplog.messages
    (report_path,) = Path(output_dir).glob("contract_report_20*")
    results = collect_sorted_rows(
        Warehouse(spark, output_dir).read(report_path.name).drop("total_records")
    )
    assert {
        (WORKERS, "unique_id", "pattern", 1, False),
        (PEOPLE, "employee_number", "unique", 0, True),
    } < set(results)


def test_generated_tables_satisfy_all_declared_rules(spark):
    tables = generate_worker_tables(spark, 500, EXTRACT_DATE)
    summary_df = summarize_by_table(
        evaluate_rules(tables, build_worker_contracts(EXTRACT_DATE))
    )
    assert collect_sorted_rows(summary_df, "violation_count") == [(0,)] * 4


def test_learned_rules_detect_injected_errors_without_false_positives(spark):
    injected_errors = {
        ("P000001", "sex", "allowed_values"): "Q",
        ("P000002", "nationality", "not_null"): None,
        ("P000003", "employee_number", "pattern"): "PENDING",
        ("P000004", "birth_date", "date_format"): "1985-25-03",
        ("P000005", "birth_date", "date_range"): "1885-03-25",
        ("P000006", "effective_to", "date_order"): "2024-06-01",
        ("P000007", "last_name", "pattern"): "  sMITH",
    }
    workers_df = generate_worker_tables(spark, 2000, EXTRACT_DATE)[WORKERS].drop(
        "unique_id"
    )
    for (person_id, column, _), value in [
        *injected_errors.items(),
        (("P000006", "effective_from", None), "2025-01-01"),
    ]:
        workers_df = workers_df.withColumn(
            column, when(col("person_id") == person_id, value).otherwise(col(column))
        )
    violations_df = find_row_violations(
        {WORKERS: workers_df}, learn_contracts({WORKERS: workers_df})
    )
    assert {
        (key, column, rule): value
        for _, key, column, rule, value in collect_sorted_rows(violations_df)
    } == injected_errors


def test_frequent_case_and_whitespace_errors_are_not_learned_as_valid(spark):
    last_name = col("last_name")
    id_suffix = substring("person_id", -2, 2)
    dirty_name = (
        when(id_suffix == "00", upper(last_name))
        .when(id_suffix == "01", concat(last_name, lit(" ")))
        .otherwise(last_name)
    )
    workers_df = generate_worker_tables(spark, 2000, EXTRACT_DATE)[WORKERS].select(
        "person_id", dirty_name.alias("last_name")
    )
    violations_df = find_row_violations(
        {WORKERS: workers_df}, learn_contracts({WORKERS: workers_df})
    )
    assert collect_sorted_rows(violations_df, "row_key") == collect_sorted_rows(
        workers_df.filter(id_suffix < "02"), "person_id"
    )


def test_ranges_are_learned_for_amounts_but_not_for_ids(spark):
    rows = [
        {"employee_id": i**3, "salary": Decimal(30_000 + 50 * i)} for i in range(400)
    ]
    tables = {
        EMPLOYEES: make_table_df(
            spark,
            EMPLOYEES,
            [*rows, {"employee_id": -(10**12), "salary": Decimal(400_000)}],
        )
    }
    violations_df = find_row_violations(tables, learn_contracts(tables))
    assert collect_sorted_rows(
        violations_df, "column_name", "rule_name", "failing_value"
    ) == [("salary", "number_range", "400000.00")]


def test_rules_are_learned_for_many_codes_many_patterns_and_large_numbers(spark):
    def build_code_column(count):
        return when(col("id") == count, "C999").otherwise(
            format_string("C%03d", col("id") % count)
        )

    df = spark.range(5000).select(
        col("id").alias("row_id"),
        *(build_code_column(count).alias(f"of_{count}") for count in (31, 50, 250)),
        expr("concat(repeat('a-', int(id % 12)), id)").alias("of_12_shapes"),
        (100_001 + col("id") % 400).alias("amount"),
    )
    (contract,) = learn_contracts({"codes": df})
    assert {("of_12_shapes", "pattern"), ("amount", "number_range")} < {
        (r.column, r.name) for r in contract.rules
    }
    violations = collect_sorted_rows(
        find_row_violations({"codes": df}, [contract]),
        "row_key",
        "column_name",
        "rule_name",
    )
    assert violations == [
        (count, f"of_{count}", "allowed_values") for count in (31, 50, 250)
    ]


def test_date_order_is_learned_regardless_of_column_position(spark):
    offsets = {
        "ended": "if(id = 7, -5, 100)",
        "seen": "id * 7 % 200 - 50",
        "begun": "0",
        "signed": "id % 9 - 4",
    }
    date_exprs = [
        f"date_add(DATE '2020-01-01', int(id + {offset})) AS {name}"
        for name, offset in offsets.items()
    ]
    (contract,) = learn_contracts(
        {"spells": spark.range(400).selectExpr("id AS row_id", *date_exprs)}
    )
    date_order_rules = [
        (rule.column, rule.description) for rule in contract.rules_of(rules.DateOrder)
    ]
    assert date_order_rules == [("ended", "is not before begun or signed")]


def test_rule_pack_gate_loads_rules_from_file(spark, company_dir, tmp_path, output_dir):
    rule_pack = [
        {"rule": "number_range", "column": "salary", "least": 1, "greatest": 100_000},
        {
            "rule": "date_range",
            "column": "hire_date",
            "earliest": "1990-01-01",
            "latest": "2025-01-15",
        },
        {"rule": "foreign_key", "column": "job_id", "parent": JOBS},
    ]
    (tmp_path / "pay.json").write_text(json.dumps(rule_pack))
    checks.rule_pack_gate(
        spark, company_dir, output_dir, EMPLOYEES, str(tmp_path / "pay.json")
    )
    warehouse = Warehouse(spark, output_dir)
    employees_df = Extract(spark, company_dir)[EMPLOYEES]
    assert collect_sorted_rows(
        warehouse.read("employees_passed")
    ) == collect_sorted_rows(employees_df.filter("employee_id <> 8"))
    quarantined_df = warehouse.read("employees_quarantine")
    assert collect_sorted_rows(quarantined_df, "employee_id", "broken_rules") == [
        (8, "salary:number_range")
    ]
    failure_counts = dict(
        collect_sorted_rows(warehouse.read("rule_log"), "rule", "failure_count")
    )
    assert failure_counts == {
        "hire_date:date_range": 0,
        "job_id:foreign_key": 0,
        "salary:number_range": 1,
    }
    with pytest.raises(MissingInputError, match="workers.salary, workers.hire_date"):
        checks.rule_pack_gate(
            spark, company_dir, output_dir, WORKERS, str(tmp_path / "pay.json")
        )


def test_learned_rule_violations_are_within_tolerance_and_reported(spark, sample_dir):
    learned_rules = discovery.discovered_rules(spark, sample_dir).collect()
    expectations = {
        (rule.table_name, rule.column_name, rule.rule_name): rule.expectation
        for rule in learned_rules
    }
    assert (
        expectations[WORKERS, "marital_status", "allowed_values"]
        == "is one of ['D', 'M', 'S', 'W']"
    )
    assert (
        expectations[WORKERS, "effective_to", "date_order"]
        == "is not before effective_from"
    )
    assert all(
        rule.failure_count <= TOLERANCE * rule.total_records for rule in learned_rules
    )

    violations_df = discovery.validation_rule_discovery(spark, sample_dir)
    counts_df = violations_df.groupBy(
        "table_name", "column_name", "rule_name", "expectation"
    ).count()
    assert collect_sorted_rows(counts_df) == sorted(
        rule[:5] for rule in learned_rules if rule.failure_count
    )


def test_rule_discovery_returns_no_rows_for_empty_tables(spark, empty_dir):
    assert discovery.validation_rule_discovery(spark, empty_dir).isEmpty()


def test_rule_pack_gate_revalidates_quarantine_without_column_collisions(
    spark, tmp_path, output_dir
):
    df = spark.range(2).selectExpr(
        "id", "'id:check' AS broken_rules", "'own' AS route", "id + 1 AS _key"
    )
    df.write.parquet(str(tmp_path / "held.parquet"))
    rule_pack = [
        {
            "rule": "foreign_key",
            "column": "id",
            "parent": "held",
            "parent_column": "_key",
        }
    ]
    (tmp_path / "pack.json").write_text(json.dumps(rule_pack))
    routed_df = checks.rule_pack_gate(
        spark, str(tmp_path), output_dir, "held", str(tmp_path / "pack.json")
    )
    assert routed_df.columns == [*df.columns, "route_", "broken_rules_"]
    assert collect_sorted_rows(routed_df) == [
        (0, "id:check", "own", 1, "QUARANTINE", "id:foreign_key"),
        (1, "id:check", "own", 2, "PASS", None),
    ]
