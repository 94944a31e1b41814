"""Jobs over landed lines of text: a live table of top words, merged files, and user functions on lines."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.text import strip_one_cr
from tideline.operators.aggregate import tokenize
from tideline.operators.flat_map import flat_map
from tideline.plans.text_jobs import TOKENS_SQL, text_lines
from tideline.session import new_run_dir
from tideline.sources.tables import stream_table
from tideline.streaming.batch_scan import by_batch
from tideline.streaming.keyed_table import KeyedTable

TOP = 10
FILE_BYTES = 1 << 20


def words_by_day(spark: SparkSession, run: str) -> KeyedTable:
    """How often each word stood in the lines of each day, as the job with this ``run`` folder has it now."""
    return KeyedTable(spark, f"{run}/words", "day DATE, word STRING, cnt BIGINT", ["day", "word"], {"cnt": F.sum})


def top_words(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The words of each day that fewer than ``top`` others exceed in number, so ties may give more.

    Spark cuts each task's words down by rank before they meet in one place.
    """
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.desc("cnt")))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("day", "word", "cnt", F.col("rank").cast("bigint").alias("rank"))


def daily_top_words(
    spark: SparkSession, base_dir: str, top: int = TOP, run: str | None = None, keep_running: bool = False
) -> DataFrame:
    """The most frequent words of each UTC day of landing; all words are counted, so a late line may change any rank."""
    run = run or new_run_dir(spark, "daily_top_words")
    table = words_by_day(spark, run)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))

    def step(batch: DataFrame, number: int) -> None:
        words = tokenize(batch.select(strip_one_cr(F.col("value")).alias("value"), day.alias("day")), keep=("day",))
        table.add(words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")), number)

    by_batch(stream_table(spark, base_dir, "text_lines").select("value", "landed_at"), run, step, keep_running)
    return top_words(table.read(), top)


def numbered_by_size(spark: SparkSession, lines: DataFrame, order: list[str], scratch: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """``value`` with the number of its file, if all lines in ``order`` are cut into files of ``file_bytes``.

    A line goes whole to the file in which it starts; ``start`` is the total size of
    all lines before it, in UTF-8 with a line feed each. Lines are sorted into
    ranges once, kept under ``scratch``; where a range starts follows from the
    sizes of those before it, and there are no more of them than shuffle partitions.
    """
    size = (F.octet_length("value") + 1).cast("bigint").alias("size")
    sorted_lines = lines.select(*order, "value", size).repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    sorted_lines.write.parquet(scratch)
    kept = spark.read.schema(sorted_lines.schema).parquet(scratch)
    totals = kept.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").collect()
    starts, total = [], 0
    for r in totals:
        starts.append((r["range"], total))
        total += r["size"]
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    begun = F.coalesce(F.sum("size").over(within), F.lit(0))
    offsets = F.broadcast(spark.createDataFrame(starts, "range INT, offset BIGINT"))
    start = (F.col("offset") + F.col("begun")).alias("start")
    placed = kept.withColumn("begun", begun).join(offsets, "range").select("value", start)
    return placed.withColumn("file_no", F.floor(F.col("start") / file_bytes))


def write_numbered_files(numbered: DataFrame, out: str) -> None:
    """One text file for each ``file_no``, in a folder of that name, its lines by ``start``. Files appear when all are complete."""
    ordered = numbered.repartition("file_no").sortWithinPartitions("file_no", "start")
    ordered.select("value", "file_no").write.option("lineSep", "\n").partitionBy("file_no").text(out)


def read_numbered_files(spark: SparkSession, out: str) -> DataFrame:
    """Every line with its file's number and its place in the file, from 1."""
    lines = spark.read.schema("value STRING, file_no BIGINT").option("lineSep", "\n").text(out)
    read = lines.select("file_no", "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    pos = F.row_number().over(Window.partitionBy("file_no").orderBy("block", "at")).cast("bigint")
    return read.select("file_no", pos.alias("pos"), "value")


def landed_files_compact(spark: SparkSession, base_dir: str, file_bytes: int = FILE_BYTES, run: str | None = None) -> DataFrame:
    """Merge landed text files, in the order of their names, into few of about ``file_bytes`` under ``run``; read back."""
    run = run or new_run_dir(spark, "landed_files_compact")
    lines = text_lines(spark, base_dir).withColumn("value", strip_one_cr(F.col("value")))
    write_numbered_files(numbered_by_size(spark, lines, ["file_name", "line_no"], f"{run}/sorted", file_bytes), f"{run}/files")
    return read_numbered_files(spark, f"{run}/files")


def neighbouring_words(line: str | None) -> Iterator[tuple[int, str, str]]:
    """Each word of a line with the next; words are what stands between spaces."""
    words = [w for w in (line or "").split(" ") if w]
    for pos, pair in enumerate(zip(words, words[1:])):
        yield pos, *pair


def flat_map_lines(lines: DataFrame, fn: Callable[[str | None], Iterable[tuple]], columns: str) -> DataFrame:
    """What a user function gives for each line, with the line's ``file_name`` and ``line_no``; for tables and streams."""
    whole = lines.withColumn("value", strip_one_cr(F.col("value")))
    return flat_map(whole, fn, columns, "value", keep=("file_name", "line_no"))


def flat_map_custom(
    spark: SparkSession,
    base_dir: str,
    fn: Callable[[str | None], Iterable[tuple]] = neighbouring_words,
    columns: str = "pos INT, first STRING, second STRING",
) -> DataFrame:
    return flat_map_lines(text_lines(spark, base_dir), fn, columns)


DAILY_TOP_WORDS_SQL = TOKENS_SQL + """
, days AS (SELECT DISTINCT file_name, line_no, CAST(landed_at AS DATE) AS day FROM text_lines)
, words AS (SELECT day, unnest(words) AS word FROM arrays JOIN days USING (file_name, line_no))
SELECT day, word, count(*) AS cnt, rank() OVER (PARTITION BY day ORDER BY count(*) DESC) AS rank
FROM words GROUP BY day, word QUALIFY rank <= 10
"""

LANDED_FILES_COMPACT_SQL = """
WITH lines AS (
  SELECT file_name, line_no, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value FROM text_lines
), placed AS (
  SELECT *, coalesce(sum(strlen(value) + 1) OVER (ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM lines
)
SELECT CAST(start // 1048576 AS BIGINT) AS file_no,
       row_number() OVER (PARTITION BY start // 1048576 ORDER BY file_name, line_no) AS pos, value
FROM placed
"""

NEIGHBOURING_WORDS_SQL = """
WITH words AS (
  SELECT file_name, line_no, list_filter(string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ' '), lambda x: x <> '') AS w
  FROM text_lines
)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER), w[i], w[i + 1] FROM (SELECT *, unnest(range(1, len(w))) AS i FROM words)
"""
