"""Validate tables against declared contracts. All row rules for a table are evaluated in a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from musterroll.functions.columns import column, item_at, map_values
from musterroll.operators.rules import ForeignKey, KeyRule, RowRule, Rule
from musterroll.scale.together import union_all

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableContract:
    """The required columns and validation rules for a table. Columns that a rule reads are implicitly required.

    ``row_key`` is the column that identifies a row in violation reports.
    """

    table: str
    row_key: str
    rules: Sequence[Rule]
    required_columns: Sequence[str] = ()

    def rules_of(self, *rule_types: type[Rule]) -> list[Rule]:
        return [rule for rule in self.rules if isinstance(rule, rule_types)]

    def only(self, *rule_types: type[Rule]) -> "TableContract":
        """Return a copy of the contract containing only rules of the given types."""
        return replace(self, rules=self.rules_of(*rule_types))


def find_row_violations(
    tables: Tables, contracts: Sequence[TableContract]
) -> DataFrame:
    """Return one row per source row and violated row rule, including the raw failing value.

    ``row_key`` keeps its data type if it is the same across tables, and is cast to string otherwise.
    """
    # Skip tables without row rules. If none has any, use the first to provide the schema for the empty result.
    contracts_to_check = [
        contract for contract in contracts if contract.rules_of(RowRule)
    ] or contracts[:1]
    violation_dfs = [
        _find_table_row_violations(tables[contract.table], contract)
        for contract in contracts_to_check
    ]
    if len({df.schema["row_key"].dataType for df in violation_dfs}) > 1:
        violation_dfs = [
            df.withColumn("row_key", col("row_key").cast("string"))
            for df in violation_dfs
        ]
    return union_all(violation_dfs)


def _find_table_row_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    rules = contract.rules_of(RowRule)
    violation_flags = array(*(rule.broken(df) for rule in rules)).cast("array<boolean>")
    values = array(*(rule.value.cast("string") for rule in rules)).cast("array<string>")
    rule_index = col("_rule")
    return (
        df.select("*", posexplode(violation_flags).alias("_rule", "_broken"))
        .filter("_broken")
        .select(
            lit(contract.table).alias("table_name"),
            column(contract.row_key).alias("row_key"),
            item_at([rule.column for rule in rules], rule_index).alias("column_name"),
            item_at([rule.name for rule in rules], rule_index).alias("rule_name"),
            values[rule_index].alias("failing_value"),
        )
    )


def find_key_violations(
    tables: Tables, contracts: Iterable[TableContract]
) -> DataFrame:
    """Return one row per key value and violated key rule, with the number of affected rows or owners."""
    return union_all(
        rule.offenders(tables[contract.table], tables).select(
            *_rule_label_columns(contract, rule), "key_value", "record_count"
        )
        for contract in contracts
        for rule in contract.rules_of(KeyRule)
    )


def _rule_label_columns(contract: TableContract, rule: Rule) -> list[Column]:
    labels = {
        "table_name": contract.table,
        "column_name": rule.column,
        "rule_name": rule.name,
    }
    return [lit(value).alias(name) for name, value in labels.items()]


def evaluate_rules(tables: Tables, contracts: Iterable[TableContract]) -> DataFrame:
    """Return one row per rule and per required column, with its ``failure_count`` and ``success`` flag.

    A missing column counts as one failure, and rules that depend on it are skipped. ``total_records`` is the number
    of rows evaluated; it is null for key rules, which count keys.
    """
    counts_df = union_all(
        df for contract in contracts for df in _count_failures(tables, contract)
    )
    return counts_df.withColumn("success", col("failure_count") == 0)


def _count_failures(tables: Tables, contract: TableContract) -> Iterable[DataFrame]:
    df = tables[contract.table]

    def can_run(rule: Rule) -> bool:
        has_parent_key = (
            not isinstance(rule, ForeignKey)
            or rule.parent_key in tables[rule.parent].columns
        )
        return has_parent_key and set(rule.needs) <= set(df.columns)

    required_cols = dict.fromkeys(
        [
            *contract.required_columns,
            *(name for rule in contract.rules for name in rule.needs),
        ]
    )
    row_rules = list(filter(can_run, contract.rules_of(RowRule)))
    checks = [(name, "required_column") for name in required_cols] + [
        (rule.column, rule.name) for rule in row_rules
    ]
    failure_counts = [lit(int(name not in df.columns)) for name in required_cols]
    failure_counts += [count_if(rule.broken(df)) for rule in row_rules]
    yield (
        df.agg(
            count("*").alias("total_records"),
            array(*failure_counts).cast("array<bigint>").alias("failures"),
        )
        .select("total_records", posexplode("failures").alias("check", "failure_count"))
        .select(
            lit(contract.table).alias("table_name"),
            item_at([column_name for column_name, _ in checks], col("check")).alias(
                "column_name"
            ),
            item_at([rule_name for _, rule_name in checks], col("check")).alias(
                "rule_name"
            ),
            "failure_count",
            "total_records",
        )
    )
    for rule in filter(can_run, contract.rules_of(KeyRule)):
        count_exprs = [
            count("*").alias("failure_count"),
            lit(None).cast("bigint").alias("total_records"),
        ]
        yield rule.offenders(df, tables).agg(
            *_rule_label_columns(contract, rule), *count_exprs
        )


def with_descriptions(df: DataFrame, contracts: Iterable[TableContract]) -> DataFrame:
    """Add an ``expectation`` column containing the rule description to violations or rule results."""
    descriptions = {
        f"{contract.table}|{rule.column}|{rule.name}": rule.description
        for contract in contracts
        for rule in contract.rules
    }
    rule_key = concat_ws("|", "table_name", "column_name", "rule_name")
    return df.withColumn("expectation", map_values(rule_key, descriptions))


def summarize_by_table(results_df: DataFrame) -> DataFrame:
    """Aggregate ``evaluate_rules`` output by table: violation counts, most violated rule and overall success."""
    failure_count = col("failure_count")
    rule_sort_key = struct(
        -failure_count, concat_ws(":", "column_name", "rule_name").alias("name")
    )
    return results_df.groupBy("table_name").agg(
        F.max("total_records").alias("total_records"),
        F.sum(failure_count).alias("violation_count"),
        count_if(failure_count > 0).alias("failed_rules"),
        F.min(when(failure_count > 0, rule_sort_key))["name"].alias("worst_rule"),
        bool_and("success").alias("success"),
    )
