"""Tests for the helpers that limit Python worker memory usage."""

import pyarrow as pa
import pytest

from chargegrid.llm.frames import in_small_batches

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@in_small_batches
def largest_batch(rows):
    sizes = rows.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    return sizes.groupBy().max().first()[0]


@pytest.fixture
def unlimited(spark):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_CONF)
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    yield spark
    spark.conf.set(MAX_BATCH_BYTES_CONF, original_limit)


@pytest.mark.parametrize(
    "own_limit, expected", [(None, 4_000_000), ("9000000", 9_000_000)]
)
def test_limits_batch_size_and_restores_session_config(unlimited, own_limit, expected):
    if own_limit:
        unlimited.conf.set(MAX_BATCH_BYTES_CONF, own_limit)
    texts = unlimited.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    assert largest_batch(rows=texts) == pytest.approx(expected, rel=0.01)
    assert unlimited.conf.get(MAX_BATCH_BYTES_CONF, None) == own_limit


def test_restores_session_config_on_failure(unlimited):
    with pytest.raises(ZeroDivisionError):
        in_small_batches(lambda rows: 1 / 0)(unlimited.range(1))
    assert unlimited.conf.get(MAX_BATCH_BYTES_CONF, None) is None
