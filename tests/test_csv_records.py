"""Reading a CSV file yields the same rows or error regardless of its byte-range splits. All files are synthetic."""

import csv
import io
import random

import pytest

from musterroll.sources import csv_records
from musterroll.sources.csv_files import read_csv
from tests.support import configured, sort_rows, collect_sorted_rows

SCHEMA = "a string, b string"
FIELDS = [
    "x",
    'Unit 5" Wharf',
    'a""b"',
    '"q"',
    '"\n"',
    '",\n"""',
    '"""\r\n\n,"',
    '"\nx,x\nx,x\n"',
    '"é\r"',
    ' "y',
]


@pytest.fixture(params=[23, 200, 1 << 20], ids="ranges of {} bytes".format)
def read(request, spark, tmp_path):
    def write_and_read(*contents: str) -> list[tuple]:
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.csv").write_bytes(content.encode())
        conf = {
            "spark.sql.files.maxPartitionBytes": request.param,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
        with configured(spark, conf):
            return collect_sorted_rows(read_csv(spark, str(tmp_path), SCHEMA))

    return write_and_read


def test_unpaired_quotes_and_quoted_newlines_match_sequential_reader(read):
    rng = random.Random(3)
    lines = [
        ",".join(rng.choices(FIELDS, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(50)
    ]
    files = [
        "A,B\r\n" + "".join(lines[:40]),
        '"a",b\n' + "".join(lines[40:]) + 'x,"' + "long\n" * 20 + '"',
        "a,b",
    ]
    expected = [
        tuple(row)
        for text in files
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
        if row
    ]
    assert read(*files) == sort_rows(expected)


@pytest.mark.parametrize(
    ("files", "error"),
    [
        (["a,b\n" + "1,2\n" * 9 + '3,"open\n' + "1,2\n" * 9], "never closed"),
        (["a,b\n" + "1,2\n" * 9 + '3,"4\n5",6\n'], "MALFORMED"),
        (["a,b\n1,2\n", "b,a\n1,2\n"], "different headers"),
        (['a,b\n1,"stray\n' + "1,2\n" * 30 + '3,4"\n'], "longer than 100 bytes"),
    ],
)
def test_malformed_input_raises_same_error_for_any_split_size(
    read, monkeypatch, files, error
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    with pytest.raises(Exception, match=error):
        read(*files)


def test_single_line_records_avoid_shuffle_and_keep_initial_partitioning(
    spark, tmp_path, capsys
):
    (tmp_path / "one.csv").write_text("a,b\n" + 'Unit 5" Wharf,"x,y"\n' * 300)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(spark, str(tmp_path / "one.csv"), SCHEMA)
    df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert df.sparkSession is spark and df.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(df) == [('Unit 5" Wharf', "x,y")] * 300
