"""Jobs over a feed of integer text lines ``(seq, value, arrived_at)``.

A valid line is an optional sign and decimal digits (any script, by digit
value) and nothing else, within the 32-bit range. Invalid lines are not an
error: they go to a ``reject`` output with their seq and text. Jobs that parse
the feed write both outputs in one pass, under ``run`` (by default a new folder
below the shared checkpoint folder), and go on with the valid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.numbers import OTHER_SCRIPT_DIGITS, OTHER_SCRIPT_DIGIT_VALUES, parse_any_script_int
from tideline.functions.text import split_on_spaces, strip_one_cr
from tideline.operators import combine, distribution, routing
from tideline.operators.rich import AddOne, TaskFunction, rich_map
from tideline.plans.text_jobs import TOKENS_SQL
from tideline.session import new_run_dir
from tideline.sources.tables import read_table

FROM_NUMBERS = "来源于数字流:"  # label of the number side: "from the number stream"
FROM_LETTERS = "来源于字母流:"  # label of the text side: "from the letter stream"


def number_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "number_lines")


def parse_routes(df: DataFrame) -> dict[str, DataFrame]:
    """``valid`` rows (seq, value INT, text) and ``reject`` rows (seq, value text), from one parse."""
    parsed = df.select("seq", F.col("value").alias("text"), parse_any_script_int(F.col("value")).alias("num"))
    return {
        "valid": parsed.where(F.col("num").isNotNull()).select("seq", F.col("num").alias("value"), "text"),
        "reject": parsed.where(F.col("num").isNull()).select("seq", F.col("text").alias("value")),
    }


def valid_lines(spark: SparkSession, base_dir: str, job: str, run: str | None) -> DataFrame:
    """Parse the feed once into ``<run>/lines``, one folder for each output; the valid rows are returned."""
    parsed = number_lines(spark, base_dir).select(
        "seq", F.col("value").alias("text"), parse_any_script_int(F.col("value")).alias("value")
    )
    routed = parsed.withColumn("route", F.when(F.col("value").isNull(), "reject").otherwise("valid"))
    written = routing.write_routes(routed, f"{run or new_run_dir(spark, job)}/lines")
    return written.where("route = 'valid'").select("seq", "value", "text")


def rejected_lines(spark: SparkSession, run: str) -> DataFrame:
    """``seq`` and text of the lines that a job's ``run`` rejected."""
    written = spark.read.schema("seq BIGINT, text STRING, value INT, route STRING").parquet(f"{run}/lines")
    return written.where("route = 'reject'").select("seq", F.col("text").alias("value"))


def parse_int_lines(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return valid_lines(spark, base_dir, "parse_int_lines", run).select("seq", "value")


def rich_map_of(valid: DataFrame, fn: TaskFunction | None = None) -> DataFrame:
    """Add one to each parsed line in a per-task function with setup and teardown."""
    return rich_map(valid.select("seq", "value"), fn or AddOne(), "seq BIGINT, value BIGINT")


def rich_map_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return rich_map_of(valid_lines(spark, base_dir, "rich_map", run))


def split_by_filter_of(valid: DataFrame) -> DataFrame:
    """Even and odd branches by two independent predicates; the sign of ``%`` follows the dividend."""
    branched = routing.independent_branches(
        valid, [("even", F.col("value") % 2 == 0), ("odd", F.col("value") % 2 == 1)]
    )
    return branched.select("seq", "branch", F.col("text").alias("value"))


def split_by_filter(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return split_by_filter_of(valid_lines(spark, base_dir, "split_by_filter", run))


def partition_custom_of(valid: DataFrame, n: int = 2) -> DataFrame:
    """Each valid line in partition ``v mod n`` (taken into 0..n-1); text kept as it came."""
    placed = distribution.custom(valid, n, F.col("value"))
    return placed.select("seq", F.col("text").alias("value"), "part")


def partition_custom(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return partition_custom_of(valid_lines(spark, base_dir, "partition_custom", run))


def connect_co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and text lines merged into one text feed, each labelled by its origin."""
    numbers = number_lines(spark, base_dir)
    texts = read_table(spark, base_dir, "text_lines")
    return combine.connect_map(
        numbers,
        texts,
        lambda d: parse_routes(d)["valid"].select(
            F.concat(F.lit(FROM_NUMBERS), F.col("value").cast("string")).alias("value")
        ),
        lambda d: d.select(F.concat(F.lit(FROM_LETTERS), F.col("value")).alias("value")),
    )


def connect_co_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and text lines merged, each side flat-mapped by its own function.

    The number side gives one row per valid integer (its plain decimal form)
    and none for an invalid line; the text side gives one row per token of the
    line (one trailing carriage return removed, as for every text line).
    """
    numbers = number_lines(spark, base_dir)
    texts = read_table(spark, base_dir, "text_lines")
    num = parse_any_script_int(F.col("value"))
    return combine.connect_flat_map(
        numbers,
        texts,
        lambda d: F.when(num.isNotNull(), F.array(num.cast("string"))).otherwise(F.array().cast("array<string>")),
        lambda d: split_on_spaces(strip_one_cr(F.col("value"))),
    )


# The same results in SQL (DuckDB). Non-ASCII digits are folded to ASCII by a
# translate whose table comes from the same Unicode rule as the jobs.
_NORM = f"translate(value, '{OTHER_SCRIPT_DIGITS}', '{OTHER_SCRIPT_DIGIT_VALUES}')"
_VALID_INT = f"CASE WHEN regexp_full_match({_NORM}, '[+-]?[0-9]+') THEN TRY_CAST({_NORM} AS INTEGER) END"
_PARSED = f"SELECT seq, value, {_VALID_INT} AS v FROM number_lines"

PARSE_INT_LINES_SQL = f"SELECT seq, v AS value FROM ({_PARSED}) WHERE v IS NOT NULL"

RICH_MAP_SQL = f"SELECT seq, CAST(v AS BIGINT) + 1 AS value FROM ({_PARSED}) WHERE v IS NOT NULL"

SPLIT_BY_FILTER_SQL = (
    f"SELECT seq, 'even' AS branch, value FROM ({_PARSED}) WHERE v % 2 = 0 "
    f"UNION ALL SELECT seq, 'odd' AS branch, value FROM ({_PARSED}) WHERE v % 2 = 1"
)

PARTITION_CUSTOM_SQL = f"SELECT seq, value, CAST(((v % 2) + 2) % 2 AS INTEGER) AS part FROM ({_PARSED}) WHERE v IS NOT NULL"

CONNECT_CO_MAP_SQL = (
    f"SELECT '{FROM_NUMBERS}' || CAST(v AS VARCHAR) AS value FROM ({_PARSED}) WHERE v IS NOT NULL "
    f"UNION ALL SELECT '{FROM_LETTERS}' || value FROM text_lines"
)

CONNECT_CO_FLAT_MAP_SQL = (
    TOKENS_SQL
    + f"SELECT CAST(v AS VARCHAR) AS value FROM ({_PARSED}) WHERE v IS NOT NULL "
    "UNION ALL SELECT unnest(words) AS value FROM arrays"
)
