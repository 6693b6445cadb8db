"""Read and write UTF-8 CSV with headers (RFC 4180), preserving spaces, commas, quotes, backslashes and line breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline
from pyspark.sql.types import StructType

from musterroll.functions.columns import column
from musterroll.sources.csv_records import parse_header, read_records

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, *, upper_case_header: bool = False) -> None:
    """Write CSV files to a new folder. Nulls are written as empty fields, and empty strings as a pair of quotes."""
    if upper_case_header:
        df = df.toDF(*(name.upper() for name in df.columns))
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same layout, using an explicit schema instead of inferring one.

    The header must name the schema's columns, in any order and any case. Lines end in LF or CRLF, quoted fields may
    span lines, and a quote within an unquoted field is a literal character. A malformed record or an unclosed quote
    fails the read. Large files are read in parallel, and the result never depends on the split boundaries.
    """
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = {field.name.lower(): field for field in declared_schema.toNullable()}
    (first_line,) = spark.read.text(path, lineSep="\n").first() or [
        ",".join(declared_schema.names)
    ]
    header = parse_header(first_line)
    if sorted(header) != sorted(fields):
        raise ValueError(
            f"The header of {path} does not name the columns {', '.join(declared_schema.names)}"
        )

    # Spark's default nullValue is the empty string, which would also turn quoted empty strings into nulls.
    strict_options = {"multiLine": True, "mode": "FAILFAST", "nullValue": "\0null\0"}
    options = {
        name: str(value) for name, value in (_CSV_OPTIONS | strict_options).items()
    }
    parsed = from_csv(
        "record", StructType([fields[name] for name in header]).toDDL(), options
    )
    return (
        read_records(spark, path, header)
        .select(inline(array(parsed)))
        .select(*map(column, declared_schema.names))
    )
