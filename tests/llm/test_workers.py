import pyarrow as pa
import pyarrow.compute as pc
import pytest

from musterroll.llm.workers import SLICE_BYTES, prepare_workers, slice_by_bytes

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([], [[]]),
        ([0, 0], [[0, 0]]),
        ([4, 4, 4], [[4, 4, 4]]),
        ([5, 5, 0, 35, 1], [[5, 5], [0, 35], [1]]),
    ],
)
def test_slice_by_bytes_assigns_whole_texts_by_start_offset(lengths, expected):
    texts = pa.array(["x" * length for length in lengths], pa.string())
    assert [lengths[row_slice] for row_slice in slice_by_bytes(texts, 10)] == expected


def test_prepare_workers_limits_arrow_batch_bytes(spark):
    def measure_batch_bytes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    session = spark.newSession()
    prepare_workers(session)
    texts_df = session.range(100, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batch_sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_bytes, "size bigint").collect()
    ]
    assert sum(batch_sizes) == 100 * 100_000
    assert max(batch_sizes) <= SLICE_BYTES + 100_000


def test_prepare_workers_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_CONF, "32m")
    prepare_workers(session)
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "32m"
