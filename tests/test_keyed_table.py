"""The table that a stream keeps up to date: versions, replays, compaction and lookups."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tideline.session import new_run_dir, path_exists
from tideline.streaming.keyed_table import KeyedTable


def counts(spark, folder, **kw):
    return KeyedTable(spark, folder, "word STRING, cnt BIGINT", ["word"], {"cnt": F.sum}, **kw)


def rows(spark, values):
    return spark.createDataFrame(values, "word STRING, cnt BIGINT")


def as_dict(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len({k for k, _ in got})
    return dict(got)


def test_batches_add_up_over_compactions_and_restarts(spark):
    folder = f"{new_run_dir(spark, 'keyed-table-test')}/counts"
    table, want = counts(spark, folder, compact_every=3, buckets=4), Counter()
    assert as_dict(table.read()) == {}
    for n in range(12):
        if n == 5:
            table = counts(spark, folder, compact_every=3, buckets=4)
        new = {"tide": 1, f"w{n % 4}": n, None: 2}
        before = as_dict(table.lookup(rows(spark, [("w1", 0), (None, 0), ("never", 0)]), before=n))
        assert before == {k: want[k] for k in ("w1", None) if k in want}
        table.add(rows(spark, list(new.items())), n)
        want.update(new)
        assert as_dict(table.read()) == dict(want)
    # Nothing is left of what was replaced long ago, by this writer.
    assert not path_exists(spark, f"{folder}/batches/5") and path_exists(spark, f"{folder}/batches/11")


def test_a_replayed_batch_counts_once(spark):
    table = counts(spark, f"{new_run_dir(spark, 'keyed-table-test')}/counts")
    for n in (0, 1, 1):
        assert as_dict(table.lookup(rows(spark, [("tide", 0)]), before=n)) == ({"tide": 5} if n else {})
        table.add(rows(spark, [("tide", 5)]), n)
    assert as_dict(table.read()) == {"tide": 10}


def test_a_reader_keeps_its_version_and_half_written_batches_do_not_show(spark):
    folder = f"{new_run_dir(spark, 'keyed-table-test')}/counts"
    table = counts(spark, folder)
    table.add(rows(spark, [("tide", 1)]), 0)
    opened = table.read()
    # A batch whose files are there, but that was not completed.
    rows(spark, [("tide", 100)]).write.parquet(f"{folder}/batches/1")
    assert as_dict(counts(spark, folder).read()) == {"tide": 1}
    table.add(rows(spark, [("tide", 2)]), 1)
    assert as_dict(opened) == {"tide": 1} and as_dict(table.read()) == {"tide": 3}
