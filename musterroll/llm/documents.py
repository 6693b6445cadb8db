"""Document and word definitions shared by all corpus operators, and helpers for applying keep/drop decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from musterroll.scale.sieve import BloomFilter
from musterroll.scale.staging import staged_and_measured

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows even when an id is null or duplicated. Neither column is ever null.
ROW_KEY = ["id_hash", "text_hash"]


def text_or_empty(column_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def row_key() -> list[Column]:
    return [
        xxhash64(col("doc_id").cast("bigint")).alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def pack_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so that ``extra_columns`` cannot collide with the caller's columns."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated by id and text.

    ``decisions`` holds the row key and ``kept`` for each row of ``docs``. Documents are checked against a Bloom filter
    of the dropped or duplicated keys, so only possible matches are shuffled for the join. These keys grow with the
    corpus, so a shuffle hash join is used regardless of their size, which also avoids sorting the texts.
    """
    by_key = decisions.groupBy(*ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_keys, num_duplicate_keys = staged_and_measured(
        by_key.filter(~col("kept") | (col("rows") > 1)), "exceptions", count_if("kept")
    )
    rows = pack_rows(docs, *row_key())
    bloom_filter = BloomFilter(flagged_keys.select(*ROW_KEY))
    candidates = bloom_filter.hits(rows)
    retained = candidates.join(
        flagged_keys.hint("shuffle_hash"), ROW_KEY, "left_anti"
    ).unionByName(bloom_filter.misses(rows))
    if num_duplicate_keys:
        duplicates = candidates.join(flagged_keys.filter("kept"), ROW_KEY, "left_semi")
        retained = retained.unionByName(
            duplicates.groupBy(*ROW_KEY).agg(min_by("row", to_json("row")).alias("row"))
        )
    return retained.select("row.*")
