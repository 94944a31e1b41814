"""Jobs over typed sensor readings ``(seq, id, ts, vc)``.

``seq`` is the arrival position and defines the order of a sensor's readings.
Groups compare ids exactly (case, spaces and Unicode as stored); all null ids
form one group. Each job takes ``(spark, base_dir)`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over a table named
``sensor_readings``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.render import render_reading, with_label
from tideline.operators import aggregate, scan
from tideline.sources.tables import read_table


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


# --- running aggregates -----------------------------------------------------


def running_sum_of(df: DataFrame) -> DataFrame:
    """Running sum of vc per sensor; ts stays that of the sensor's first reading."""
    r = scan.running_stats(df, stats=("sum", "first"))
    return r.select("seq", "id", F.col("first_time").alias("ts"), F.col("run_sum").alias("vc"))


def running_max_of(df: DataFrame) -> DataFrame:
    """Running maximum of vc per sensor; ts stays that of the sensor's first reading."""
    r = scan.running_stats(df, stats=("max", "first"))
    return r.select("seq", "id", F.col("first_time").alias("ts"), F.col("run_max").alias("vc"))


def running_min_of(df: DataFrame) -> DataFrame:
    """Running minimum of vc per sensor; ts stays that of the sensor's first reading."""
    r = scan.running_stats(df, stats=("min", "first"))
    return r.select("seq", "id", F.col("first_time").alias("ts"), F.col("run_min").alias("vc"))


def running_max_by_of(df: DataFrame) -> DataFrame:
    """The reading so far with the highest vc (earliest on ties), per reading."""
    r = scan.running_stats(df, stats=("max_by",))
    return r.select("seq", "id", F.col("max_by_time").alias("ts"), F.col("max_by_value").alias("vc"))


def running_min_by_of(df: DataFrame) -> DataFrame:
    """The reading so far with the lowest vc (earliest on ties), per reading."""
    r = scan.running_stats(df, stats=("min_by",))
    return r.select("seq", "id", F.col("min_by_time").alias("ts"), F.col("min_by_value").alias("vc"))


def running_reduce_of(df: DataFrame) -> DataFrame:
    """Fold: keep the id, take the newest reading's ts, add the levels."""
    r = scan.running_stats(df, stats=("sum",))
    return r.select("seq", "id", "ts", F.col("run_sum").alias("vc"))


def running_stats_of(df: DataFrame) -> DataFrame:
    """Running sum, max and min of vc with the times of the extremes, in one pass."""
    r = scan.running_stats(df, stats=("sum", "max_by", "min_by"))
    return r.select(
        "seq",
        "id",
        F.col("run_sum").alias("vc_sum"),
        F.col("max_by_value").alias("vc_max"),
        F.col("min_by_value").alias("vc_min"),
        F.col("max_by_time").alias("ts_at_max"),
        F.col("min_by_time").alias("ts_at_min"),
    )


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_sum_of(readings(spark, base_dir))


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_max_of(readings(spark, base_dir))


def running_min(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_min_of(readings(spark, base_dir))


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_max_by_of(readings(spark, base_dir))


def running_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_min_by_of(readings(spark, base_dir))


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_reduce_of(readings(spark, base_dir))


def running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_stats_of(readings(spark, base_dir))


# --- grouped and stateless jobs ---------------------------------------------


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """One final sum of vc per sensor id."""
    return aggregate.group_sum(readings(spark, base_dir), "id", "vc")


def map_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading mapped to its id."""
    return readings(spark, base_dir).select("seq", "id")


def filter_equals_of(df: DataFrame, sensor_id: str = "s1") -> DataFrame:
    """Readings whose id equals ``sensor_id`` exactly; null ids are dropped."""
    return df.where(F.col("id") == F.lit(sensor_id))


def filter_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_equals_of(readings(spark, base_dir))


def flat_map_conditional_of(df: DataFrame) -> DataFrame:
    """s1 gives its vc; s2 gives its ts then its vc; other readings give nothing."""
    values = (
        F.when(F.col("id") == "s1", F.array(F.col("vc").cast("string")))
        .when(F.col("id") == "s2", F.array(F.col("ts").cast("string"), F.col("vc").cast("string")))
    )
    return df.select("seq", F.posexplode(values).alias("pos", "value"))


def flat_map_conditional(spark: SparkSession, base_dir: str) -> DataFrame:
    return flat_map_conditional_of(readings(spark, base_dir))


def sink_render_of(df: DataFrame, label: str | None = None) -> DataFrame:
    """Each reading in its display form, optionally labelled."""
    return df.select("seq", with_label(render_reading(F.col("id"), F.col("ts"), F.col("vc")), label).alias("value"))


def sink_render(spark: SparkSession, base_dir: str) -> DataFrame:
    return sink_render_of(readings(spark, base_dir))


# --- the same results in SQL ------------------------------------------------

_W = "(PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

RUNNING_SUM_SQL = f"""
SELECT seq, id, first_value(ts) OVER {_W} AS ts, CAST(sum(vc) OVER {_W} AS BIGINT) AS vc
FROM sensor_readings
"""

RUNNING_MAX_SQL = f"""
SELECT seq, id, first_value(ts) OVER {_W} AS ts, max(vc) OVER {_W} AS vc
FROM sensor_readings
"""

RUNNING_MIN_SQL = f"""
SELECT seq, id, first_value(ts) OVER {_W} AS ts, min(vc) OVER {_W} AS vc
FROM sensor_readings
"""

RUNNING_MAX_BY_SQL = f"""
SELECT seq, id, w.ts AS ts, w.vc AS vc FROM (
  SELECT seq, id,
         max(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': -seq, 'ts': ts}} END) OVER {_W} AS w
  FROM sensor_readings)
"""

RUNNING_MIN_BY_SQL = f"""
SELECT seq, id, w.ts AS ts, w.vc AS vc FROM (
  SELECT seq, id,
         min(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': seq, 'ts': ts}} END) OVER {_W} AS w
  FROM sensor_readings)
"""

RUNNING_REDUCE_SQL = f"""
SELECT seq, id, ts, CAST(sum(vc) OVER {_W} AS BIGINT) AS vc
FROM sensor_readings
"""

RUNNING_STATS_SQL = f"""
SELECT seq, id, vc_sum, mx.vc AS vc_max, mn.vc AS vc_min, mx.ts AS ts_at_max, mn.ts AS ts_at_min FROM (
  SELECT seq, id, CAST(sum(vc) OVER {_W} AS BIGINT) AS vc_sum,
         max(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': -seq, 'ts': ts}} END) OVER {_W} AS mx,
         min(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': seq, 'ts': ts}} END) OVER {_W} AS mn
  FROM sensor_readings)
"""

GROUP_SUM_SQL = """
SELECT id, CAST(sum(vc) AS BIGINT) AS vc FROM sensor_readings GROUP BY id
"""

MAP_PROJECT_SQL = "SELECT seq, id FROM sensor_readings"

FILTER_EQUALS_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 's1'"

FLAT_MAP_CONDITIONAL_SQL = """
SELECT seq, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM sensor_readings WHERE id = 's1'
UNION ALL
SELECT seq, 0 AS pos, CAST(ts AS VARCHAR) AS value FROM sensor_readings WHERE id = 's2'
UNION ALL
SELECT seq, 1 AS pos, CAST(vc AS VARCHAR) AS value FROM sensor_readings WHERE id = 's2'
"""

SINK_RENDER_SQL = """
SELECT seq, 'WaterSensor{id=''' || coalesce(id, 'null') || ''', ts=' || coalesce(CAST(ts AS VARCHAR), 'null')
       || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || '}' AS value
FROM sensor_readings
"""


# --- fold with a user function ------------------------------------------------


def running_fold_custom_of(df: DataFrame, fn=None, associative: bool = True, **kw) -> DataFrame:
    """Fold each sensor's readings in seq order with ``fn`` (default: newest ts, total level)."""
    from tideline.operators.fold import newest_time_total_level, running_fold

    src = df.select("seq", "id", "ts", F.col("vc").cast("bigint").alias("vc"))
    return running_fold(
        src, fn or newest_time_total_level, "id STRING, ts BIGINT, vc BIGINT", associative=associative, **kw
    )


def running_fold_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_fold_custom_of(readings(spark, base_dir))
