"""Display forms of records, for printing or any text sink.

``format_string`` with ``%s`` prints a null argument as ``null``, which is the
display rule for records with missing fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_reading(id_: Column, ts: Column, vc: Column) -> Column:
    """``WaterSensor{id='s1', ts=1, vc=1}`` for one reading."""
    return F.format_string("WaterSensor{id='%s', ts=%s, vc=%s}", id_, ts, vc)


def render_join_pair(k: Column, a: Column, b: Column, n: Column) -> Column:
    """``s1:(1,a1)<========>s2:(1,aa1,1)`` for one matched pair of tuples."""
    return F.format_string("s1:(%s,%s)<========>s2:(%s,%s,%s)", k, a, k, b, n)


def with_label(text: Column, label: str | None) -> Column:
    """Prefix ``LABEL> `` when a label is given, as a labelled print does."""
    if not label:
        return text
    return F.concat(F.lit(f"{label}> "), text)
