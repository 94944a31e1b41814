"""Final (batch) aggregates and word counts.

Grouped sums run as partial aggregation before the shuffle, so a hot key
costs one partial row per input partition rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import split_on_spaces


def group_sum(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per distinct key (nulls together): the sum of the non-null values, as BIGINT."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(value))


def tokenize(lines: DataFrame, line: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_on_spaces(F.col(line))).alias("pos", "word"))


def word_count(lines: DataFrame, line: str = "value") -> DataFrame:
    """Final count per distinct token: ``word``, ``cnt``."""
    words = lines.select(F.explode(split_on_spaces(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def occurrence_numbers(counts: DataFrame, chunk: int = 1 << 16, start: str | None = None) -> DataFrame:
    """Expand ``(word, cnt)`` into the rows ``(word, 1) .. (word, cnt)``.

    This is the bag of a running count: the n-th occurrence of a word carries
    n. With ``start``, a column of occurrences already counted, the numbers
    continue from there: ``start + 1 .. start + cnt``. Large counts are cut
    into chunks first and the chunks are spread by (word, chunk), so a hot
    word is expanded by many tasks. Their number is given, since Spark would
    join them by the size of the chunks before they are expanded.
    """
    tasks = counts.sparkSession.sparkContext.defaultParallelism
    base = F.col(start) if start else F.lit(0).cast("long")
    chunks = counts.select(
        "word",
        "cnt",
        base.alias("__start"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("cnt") - 1) / chunk).cast("long"))).alias(
            "chunk"
        ),
    ).repartition(tasks, "word", "chunk")
    lo = F.col("__start") + F.col("chunk") * chunk + 1
    hi = F.col("__start") + F.least(F.col("cnt"), (F.col("chunk") + 1) * chunk)
    return chunks.select("word", F.explode(F.sequence(lo, hi)).alias("cnt"))
