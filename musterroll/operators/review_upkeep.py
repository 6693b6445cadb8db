"""Incrementally update a stored review by revalidating only the persons whose result may have changed.

A state table, the basis, is stored alongside the review with one row per person: a checksum of their validation inputs,
the date they were validated, and the next date their result can change without new data. A person is revalidated if

- one of their rows was inserted, updated or deleted, whether or not it has an update timestamp;
- one of their email addresses became shared or stopped being shared because someone else added or removed it;
- their next change date is reached: a version or person type starts or ends, an address ends, or an age limit is crossed;
- the rule settings changed, or their stored review row does not match the one the basis was built from.

A missing or stale basis therefore causes extra work but never an incorrect review.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    date_add,
    lit,
    when,
    xxhash64,
)

from musterroll.functions.births import accepted_date_range
from musterroll.functions.columns import all_of
from musterroll.operators.names import MASKED_NAMES
from musterroll.operators.settings import RuleSettings
from musterroll.scale.sieve import BloomFilter
from musterroll.scale.together import union_all
from musterroll.sources.schemas import EMAILS, PEOPLE, PERSON_ADDRESSES, PERSON_TYPES

_EFFECTIVE_DATE_COLUMNS = ("effective_start_date", "effective_end_date")
# Columns read by the review. Changes to other columns do not trigger revalidation.
VALIDATED_COLUMNS = {
    PEOPLE: (
        *_EFFECTIVE_DATE_COLUMNS,
        *MASKED_NAMES,
        "employee_number",
        "date_of_birth",
        "national_identifier",
        "current_employee_flag",
        "last_update_date",
    ),
    PERSON_TYPES: (*_EFFECTIVE_DATE_COLUMNS, "user_person_type"),
    EMAILS: ("email_address",),
    PERSON_ADDRESSES: ("address_line1", "postal_code", "date_to"),
}
_CHECKSUM_TYPE = "decimal(38,0)"

Tables = Mapping[str, DataFrame]


def find_persons_to_revalidate(
    tables: Tables,
    email_holders: DataFrame,
    review: DataFrame | None,
    basis: DataFrame | None,
    as_of: date,
    settings: RuleSettings,
) -> DataFrame:
    """Return the ``person_id`` and ``sources`` checksum of each person who needs revalidation on ``as_of``.

    ``email_holders`` is the output of ``emails.build_email_holder_index``. No validation or joins are needed: row hashes
    are summed into a checksum per person, with partial aggregation before a single shuffle of a few columns.
    """
    unshared_emails = email_holders.filter(
        col("first_holder") == col("last_holder")
    ).withColumnRenamed("first_holder", "person_id")
    checksum_inputs = [
        *(
            _hash_rows(tables[table], columns, "sources", f"{table} {settings}")
            for table, columns in VALIDATED_COLUMNS.items()
        ),
        _hash_rows(unshared_emails, ["email_address"], "sources"),
    ]
    if review is not None:
        checksum_inputs.append(_hash_review(review))
    is_up_to_date = lit(False)
    if review is not None and basis is not None:
        checksum_inputs.append(
            basis.withColumnsRenamed(
                {"sources": "sources_then", "verdict": "verdict_then"}
            )
        )
        in_validity_period = (col("judged_on") <= as_of) & (
            col("next_change").isNull() | (col("next_change") > as_of)
        )
        checksums_match = all_of(
            F.sum(name).eqNullSafe(F.max(f"{name}_then"))
            for name in ("sources", "verdict")
        )
        is_up_to_date = checksums_match & (count_if(in_validity_period) > 0)
    by_person = union_all(checksum_inputs, fill_missing=True).groupBy("person_id")
    return (
        by_person.agg(F.sum("sources").alias("sources"), (~is_up_to_date).alias("due"))
        .filter("due")
        .drop("due")
    )


def filter_tables_by_persons(
    tables: Tables, person_filter: BloomFilter
) -> dict[str, DataFrame]:
    """Filter each table to the given persons. The Bloom filter drops nearly all other rows before any shuffle."""
    return {table: person_filter.matching(df) for table, df in tables.items()}


def replace_person_rows(
    existing: DataFrame | None, person_filter: BloomFilter, updates: DataFrame
) -> DataFrame:
    """Replace the given persons' rows with ``updates`` in a one-row-per-person table, deleting those with no update."""
    return (
        updates
        if existing is None
        else updates.unionByName(person_filter.without(existing))
    )


def build_review_basis(
    revalidated_persons: DataFrame,
    tables: Tables,
    review: DataFrame,
    as_of: date,
    settings: RuleSettings,
) -> DataFrame:
    """Build basis rows for the revalidated persons from their source rows and new review rows."""
    return (
        revalidated_persons.filter(col("sources").isNotNull())
        .join(_hash_review(review), "person_id", "left")
        .withColumn("judged_on", lit(as_of))
        .join(compute_next_change_dates(tables, as_of, settings), "person_id", "left")
    )


def compute_next_change_dates(
    tables: Tables, as_of: date, settings: RuleSettings
) -> DataFrame:
    """Return each person's first date after ``as_of`` on which unchanged rows may give a different result, or null."""
    effective_bounds = [col("effective_start_date"), date_add("effective_end_date", 1)]
    valid_dob_bounds = accepted_date_range(
        col("date_of_birth"), col("effective_start_date"), settings.age_limits
    )
    change_dates_by_table = {
        PEOPLE: [*effective_bounds, *valid_dob_bounds],
        PERSON_TYPES: effective_bounds,
        PERSON_ADDRESSES: [col("date_to")],
    }

    def get_next_date(dates: list[Column]) -> Column:
        return array_min(array(*(when(day > as_of, day) for day in dates))).alias("day")

    next_dates = union_all(
        tables[table].select("person_id", get_next_date(dates))
        for table, dates in change_dates_by_table.items()
    )
    return next_dates.groupBy("person_id").agg(F.min("day").alias("next_change"))


def _hash_review(review: DataFrame) -> DataFrame:
    return _hash_rows(
        review, [name for name in review.columns if name != "creation_date"], "verdict"
    )


def _hash_rows(
    df: DataFrame, columns: Iterable[str], output_col: str, seed: str = ""
) -> DataFrame:
    """Hash each row that has a ``person_id``. Columns are hashed individually first because Spark's hash skips nulls."""
    row_hash = xxhash64(xxhash64(lit(seed)), *map(xxhash64, columns)).cast(
        _CHECKSUM_TYPE
    )
    return df.filter(col("person_id").isNotNull()).select(
        "person_id", row_hash.alias(output_col)
    )
