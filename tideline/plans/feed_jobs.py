"""Jobs over the two tuple feeds ``pair_feed (k, a)`` and ``triple_feed (k, b, n)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.render import render_join_pair
from tideline.operators.combine import keyed_inner_join
from tideline.sources.tables import read_table

JOIN_COLUMNS = ["k", "left_seq", "a", "right_seq", "b", "n"]


def join_of(pairs: DataFrame, triples: DataFrame, **kw) -> DataFrame:
    """Every matching pair of left and right rows on equal, non-null ``k``."""
    left = pairs.select("k", F.col("seq").alias("left_seq"), "a")
    right = triples.select("k", F.col("seq").alias("right_seq"), "b", "n")
    return keyed_inner_join(left, right, "k", left_salt="left_seq", right_salt="right_seq", **kw).select(*JOIN_COLUMNS)


def keyed_inner_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_of(read_table(spark, base_dir, "pair_feed"), read_table(spark, base_dir, "triple_feed"))


def keyed_join_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each matching pair in the tuple display form ``s1:(k,a)<========>s2:(k,b,n)``."""
    joined = keyed_inner_join_job(spark, base_dir)
    return joined.select(render_join_pair(F.col("k"), F.col("a"), F.col("b"), F.col("n")).alias("value"))


KEYED_INNER_JOIN_SQL = """
SELECT p.k, p.seq AS left_seq, p.a, t.seq AS right_seq, t.b, t.n
FROM pair_feed p JOIN triple_feed t ON p.k = t.k
"""

KEYED_JOIN_RENDER_SQL = """
SELECT 's1:(' || p.k || ',' || coalesce(p.a, 'null') || ')<========>s2:(' || t.k || ','
       || coalesce(t.b, 'null') || ',' || coalesce(CAST(t.n AS VARCHAR), 'null') || ')' AS value
FROM pair_feed p JOIN triple_feed t ON p.k = t.k
"""
