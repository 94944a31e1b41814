"""Steps that bring every row to one partition: what travels, and that rows arrive unchanged."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from support import assert_same_bag

from tideline.operators import distribution

ROWS = [(1, "a", dt.datetime(2026, 3, 2, 1), b"\x00", [1, None]), (None, None, None, None, None), (1, "", None, b"", [])]
TEXT = {0: "[]", 2: "[1, null]"}


@pytest.mark.parametrize("copies", [1, 3])
def test_rows_arrive_unchanged(spark, copies):
    df = spark.createDataFrame(ROWS, "n LONG, s STRING, t TIMESTAMP, b BINARY, l ARRAY<INT>").repartition(2)
    got = distribution.global_(df) if copies == 1 else distribution.broadcast_copies(df, copies)
    assert got.schema.names == [*df.schema.names, "part"]
    want = [(*row, part) for row in ROWS for part in range(copies)]
    assert_same_bag(got.withColumn("l", F.col("l").cast("string")), [(*r[:4], None if r[4] is None else TEXT[len(r[4])], r[5]) for r in want])


def test_rows_travel_compressed():
    batch = pa.RecordBatch.from_pydict({"seq": range(10_000), "id": [f"s{i % 500}" for i in range(10_000)]})
    (packed,) = distribution._pack(iter([batch]))
    assert packed.column(0)[0].as_buffer().size < batch.nbytes / 2
    assert list(distribution._unpack(iter([packed]))) == [batch]
