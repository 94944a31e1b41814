"""Fixed blocks of an order column, so that no key's rows need one task.

A few keys can hold a large share of all rows (one sensor may send a third of the
readings). Order values are whole and unique, so a block of consecutive values
bounds the rows of every key in it, without counting any key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order values in a block: the most rows of one key that a task handles.
ROWS_PER_BLOCK = 1 << 18


def group_key(df: DataFrame, key: str) -> Column:
    """A never-null grouping value in which all null keys form one group.

    Joins and partitioning on it use plain equality, so they keep the hash
    partitioning of earlier steps; a null key and an empty key stay distinct.
    """
    dtype = df.schema[key].dataType
    default = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
    return F.struct(
        F.col(key).isNull().alias("is_null"), F.coalesce(F.col(key), default).alias("value")
    )
