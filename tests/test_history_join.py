"""The stream join with a given list of hot keys: the list never changes the result, also when it changes between starts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_bag, duckdb_rows
from tideline.operators.combine import BROADCAST_ROWS, sent_to_all
from tideline.plans import feed_jobs, stream_jobs
from tideline.session import new_run_dir

PAIRS = "seq BIGINT, k BIGINT, a STRING, arrived_at TIMESTAMP"
TRIPLES = "seq BIGINT, k BIGINT, b STRING, n INT, arrived_at TIMESTAMP"


def test_listed_keys_on_the_tables(spark, odd_dir):
    got = stream_jobs.keyed_inner_join_stream_hot_keys(spark, odd_dir, splits=3)
    assert_same_bag(got, duckdb_rows(odd_dir, feed_jobs.KEYED_INNER_JOIN_SQL))


@pytest.mark.parametrize(
    "lists", [[[5], [6, 7], []], [[], [5, 5, None, 99], [5, 6]], [[5, 6, 7], [7], [5]]], ids=["moving", "growing", "shrinking"]
)
def test_another_list_at_each_restart(spark, lists):
    """Three starts with new rows each; rows of every start must meet those of every other once."""
    run = new_run_dir(spark, "hot-list-test")
    expected = set()
    keys, left, right = (5, 6, 7, None), [], []
    for start, listed in enumerate(lists):
        seqs = range(start * 12, start * 12 + 12)
        left += [(i, keys[i % 4]) for i in seqs]
        right += [(i, keys[i // 2 % 4]) for i in seqs]
        new = [(i, keys[i % 4], f"a{i}", None) for i in seqs], [(i, keys[i // 2 % 4], f"b{i}", i, None) for i in seqs]
        for name, ddl, rows in (("pair_feed", PAIRS, new[0]), ("triple_feed", TRIPLES, new[1])):
            spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{run}/{start}/{name}.parquet")
            # The job reads one folder, to which each start adds its rows.
            spark.read.parquet(f"{run}/{start}/{name}.parquet").coalesce(1).write.mode("append").parquet(f"{run}/feeds/{name}.parquet")
        hot = spark.createDataFrame(list(enumerate(listed)), "seq BIGINT, k BIGINT")
        hot.write.mode("overwrite").parquet(f"{run}/feeds/hot_keys.parquet")
        got = stream_jobs.keyed_inner_join_stream_hot_keys(spark, f"{run}/feeds", f"{run}/job", splits=2)
        expected = {(i, j) for i, k in left for j, m in right if k is not None and k == m}
        pairs = [(r.left_seq, r.right_seq) for r in got.collect()]
        assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_long_lists_of_hot_keys_are_not_broadcast(spark):
    short, long = spark.range(10), spark.range(BROADCAST_ROWS + 1)
    rows = spark.range(5)
    assert "ResolvedHint (strategy=broadcast)" in rows.join(sent_to_all(short), "id")._jdf.queryExecution().analyzed().toString()
    assert sent_to_all(long) is long
    assert rows.join(sent_to_all(long), "id").agg(F.count("id")).first()[0] == 5
