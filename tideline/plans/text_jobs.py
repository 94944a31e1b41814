"""Jobs over lines of text: tokens, final and running word counts.

Tokens follow the single-space split rule of :mod:`tideline.functions.text`.
A line read from a file has one trailing carriage return removed; rows of the
``text_lines`` table are cut the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import strip_one_cr
from tideline.operators import aggregate
from tideline.sources.files import read_text
from tideline.sources.tables import read_table


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token: file_name, line_no, pos and word."""
    lines = text_lines(spark, base_dir).withColumn("value", strip_one_cr(F.col("value")))
    return aggregate.tokenize(lines, "value", keep=("file_name", "line_no"))


def word_count_files(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """Count words of all text files under ``text_dir``, write the counts, read them back.

    Counts are written as Parquet to ``out_dir``; the returned DataFrame reads
    that output, so it shows exactly what was written.
    """
    counts = aggregate.word_count(read_text(spark, text_dir))
    counts.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def running_word_count_of(lines: DataFrame) -> DataFrame:
    """Table form of the running count: the bag ``(word, 1) .. (word, n)`` per word."""
    return aggregate.occurrence_numbers(aggregate.word_count(lines))


TOKENS_SQL = """
WITH lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM text_lines),
arrays AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''::VARCHAR]
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM lines)
"""

TOKENIZE_SQL = TOKENS_SQL + """
SELECT file_name, line_no, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos, unnest(words) AS word
FROM arrays
"""

WORD_COUNT_SQL = TOKENS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM (SELECT unnest(words) AS word FROM arrays) GROUP BY word
"""

WORD_COUNT_RUNNING_SQL = TOKENS_SQL + """
SELECT word, CAST(row_number() OVER (PARTITION BY word) AS BIGINT) AS cnt
FROM (SELECT unnest(words) AS word FROM arrays)
"""

SOURCE_TEXT_STREAM_SQL = """
SELECT CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value
FROM text_lines
"""


def word_count_running_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word count over the ``text_lines`` table as a batch: ``(word, 1..n)`` per word."""
    lines = text_lines(spark, base_dir).select(strip_one_cr(F.col("value")).alias("value"))
    return running_word_count_of(lines)
