"""Generate synthetic worker tables of any size for demos and load tests. The data passes every declared rule.

Each value is derived from a hash of the seed and the row key, so the output is deterministic under any partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    format_string,
    initcap,
    lit,
    md5,
    pmod,
    regexp_replace,
    sequence,
    when,
    xxhash64,
)

from musterroll.functions.columns import item_at
from musterroll.sources.schemas import (
    ADDRESSES,
    ASSIGNMENTS,
    COLUMNS,
    COMMUNICATIONS,
    WORKERS,
)

SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
)
COUNTRIES = ("UK", "IE", "US", "CA", "AU", "FR", "DE", "NL")
YOUNGEST, OLDEST = 18, 65
# Maximum rows per worker in each child table; every worker has at least one.
MAX_ROWS_PER_WORKER = {ADDRESSES: 2, ASSIGNMENTS: 3, COMMUNICATIONS: 3}


@dataclass(frozen=True)
class _RandomColumnGenerator:
    """Generate deterministic pseudorandom columns for a table whose rows are keyed by ``worker`` and ``place``."""

    seed: int
    table: str

    def number(self, salt: str, min_value: int, max_value: int) -> Column:
        row_hash = xxhash64(lit(f"{self.seed}/{self.table}/{salt}"), "worker", "place")
        return (pmod(row_hash, lit(max_value - min_value + 1)) + min_value).cast("int")

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return item_at(options, self.number(salt, 0, len(options) - 1))

    def code(self, prefix: str, num_digits: int) -> Column:
        return concat(
            lit(prefix), self.number(prefix, 10 ** (num_digits - 1), 10**num_digits - 1)
        )

    def word(self, salt: str) -> Column:
        return initcap(
            concat(*(self.choice(f"{salt}{i}", SYLLABLES) for i in range(3)))
        )

    def day(self, salt: str, base_date: date, min_years: int, max_years: int) -> Column:
        """Return a date string offset from ``base_date`` by between ``min_years`` and ``max_years`` years."""
        offset_days = self.number(
            salt, int(365.25 * min_years) + 1, int(365.25 * max_years) - 1
        )
        return date_add(lit(base_date), offset_days).cast("string")

    def uuid(self, *key_columns: str) -> Column:
        digest = md5(concat_ws("/", lit(f"{self.seed}/{self.table}"), *key_columns))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )


def generate_worker_tables(
    spark: SparkSession, num_workers: int, as_of: date, seed: int = 0
) -> dict[str, DataFrame]:
    """Generate the four worker tables. On ``as_of``, every worker is of working age and every row is effective."""
    base_df = spark.range(num_workers).select(
        col("id").alias("worker"), lit(0).alias("place")
    )
    column_builders = {
        WORKERS: _generate_person_columns,
        ADDRESSES: _generate_address_columns,
        ASSIGNMENTS: _generate_assignment_columns,
        COMMUNICATIONS: _generate_contact_columns,
    }
    worker_key = _RandomColumnGenerator(seed, WORKERS).uuid("worker")

    def generate_table(table: str) -> DataFrame:
        rng = _RandomColumnGenerator(seed, table)
        row_number = explode(
            sequence(lit(1), rng.number("rows", 1, MAX_ROWS_PER_WORKER.get(table, 1)))
        )
        common_columns = {
            "unique_id": (
                worker_key if table == WORKERS else rng.uuid("worker", "place")
            ),
            "worker_unique_id": worker_key,
            "birth_date": rng.day("born", as_of, -OLDEST, -YOUNGEST),
            "effective_from": rng.day("from", as_of, -5, 0),
            "effective_to": rng.day("to", as_of, 1, 5),
        }
        columns = common_columns | column_builders[table](rng)
        return base_df.withColumn("place", row_number).select(
            *(columns[name].alias(name) for name in COLUMNS[table])
        )

    return {table: generate_table(table) for table in column_builders}


def _generate_person_columns(dice: _RandomColumnGenerator) -> dict[str, Column]:
    return {
        "person_id": format_string("P%06d", "worker"),
        "employee_number": format_string("EMP%06d", "worker"),
        "first_name": dice.word("first"),
        "last_name": dice.word("last"),
        "sex": dice.choice("sex", "MFO"),
        "marital_status": dice.choice("status", "SMDW"),
        "nationality": dice.choice("nationality", COUNTRIES),
    }


def _generate_address_columns(dice: _RandomColumnGenerator) -> dict[str, Column]:
    return {
        "address_type": dice.choice("type", ("HOME", "WORK", "OTHER")),
        "address_line1": format_string(
            "%d %s Road", dice.number("house", 1, 300), dice.word("street")
        ),
        "address_line2": when(
            dice.number("has flat", 0, 1) == 1, dice.code("Flat ", 2)
        ),
        "city": dice.word("city"),
        "state": initcap(concat(dice.choice("state", SYLLABLES), lit("shire"))),
        "postal_code": format_string("%05d", dice.number("postcode", 0, 99_999)),
        "country": dice.choice("country", COUNTRIES),
    }


def _generate_assignment_columns(dice: _RandomColumnGenerator) -> dict[str, Column]:
    return {
        "assignment_number": format_string("ASG%06d-%d", "worker", "place"),
        "position_id": dice.code("POS", 4),
        "department_id": dice.code("DEP", 3),
        "location_id": dice.code("LOC", 3),
    }


def _generate_contact_columns(dice: _RandomColumnGenerator) -> dict[str, Column]:
    """Generate a worker's contacts: the first is the primary email, the second a phone number, the third either."""
    row_number = col("place")
    is_email = (row_number == 1) | ((row_number > 2) & (dice.number("kind", 0, 1) == 1))
    email_address = format_string("worker%d.%d@staff.example", "worker", "place")
    return {
        "contact_type": when(is_email, "EMAIL").otherwise("PHONE"),
        "contact_value": when(is_email, email_address).otherwise(dice.code("+999", 9)),
        "primary_flag": when(row_number == 1, "Y").otherwise("N"),
    }
