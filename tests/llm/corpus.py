"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ka lo mi ren sa tu vel dor ni pa qua ster gen bo ri an el ot um ix fa che".split()
)
_VOCABULARY = [
    "".join(random.Random(seed).choices(SYLLABLES, k=1 + seed % 4))
    for seed in range(5000)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)

# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = """
    row key kind size count score kept digest measures draw hub tokens label rule verdict host path n_tokens target
    id_hash text_hash _part _token spans component_id token_ids language a.b `c`
""".split()


def generate_prose(seed: int, num_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# (doc_id, text) rows covering nulls, blanks, unusual characters, very long texts, ties, duplicate rows and a reused ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (
        5,
        "naïve Ünï 日本語のテキスト 🙂🙂 İzmir ΟΔΟΣ e\u0301 a\xa0b c\x1fd\x85e\u2028f \x00 <|endoftext|> <s>",
    ),
    (6, generate_prose(6, 60)),
    (7, generate_prose(6, 60)),
    (8, generate_prose(8, 40)),
    (8, generate_prose(8, 40)),
    (None, generate_prose(9, 30)),
    (None, None),
    (10, generate_prose(10, 60_000)),
    (11, "x" * 30_000),
    (12, generate_prose(12, 25)),
    (12, generate_prose(13, 25)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame from rows of doc_id, text and any extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    return table(spark, rows, schema)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
