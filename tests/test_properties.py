"""Property tests: Spark results against plain-Python statements of the same rules."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tideline.functions.text import split_on_spaces
from tideline.operators import scan
from tideline.sources.generators import from_elements

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

readings = st.lists(
    st.tuples(
        st.sampled_from(["s1", "s2", "S1", None]),
        st.one_of(st.none(), st.integers(-5, 60)),
        st.one_of(st.none(), st.integers(-3, 9)),
    ),
    min_size=1,
    max_size=40,
)


def python_running(rows):
    """Per row, in list order: sum, max, min, first ts, and max-by / min-by (earliest wins ties)."""
    out, state = [], {}
    for seq, (sid, ts, vc) in enumerate(rows):
        s = state.setdefault(sid, {"first": ts, "sum": None, "hi": None, "lo": None})
        if vc is not None:
            s["sum"] = vc if s["sum"] is None else s["sum"] + vc
            if s["hi"] is None or vc > s["hi"][0]:
                s["hi"] = (vc, ts)
            if s["lo"] is None or vc < s["lo"][0]:
                s["lo"] = (vc, ts)
        hi, lo = s["hi"] or (None, None), s["lo"] or (None, None)
        out.append((seq, sid, s["sum"], hi[0], lo[0], s["first"], hi[1], lo[1]))
    return sorted(out, key=lambda r: r[0])


@SETTINGS
@given(rows=readings, split=st.integers(1, 6))
def test_running_stats_equal_a_python_fold(spark, rows, split):
    df = from_elements(spark, rows, "id STRING, ts BIGINT, vc INT")
    got = scan.running_stats(df, rows_per_block=split).select(
        "seq", "id", "run_sum", "run_max", "run_min", "first_time", "max_by_time", "min_by_time"
    )
    assert sorted(tuple(r) for r in got.collect()) == python_running(rows)


def java_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strict_int(text):
    digits = "".join(str(unicodedata.decimal(c)) if unicodedata.category(c) == "Nd" else c for c in text)
    if not re.fullmatch(r"[+-]?[0-9]+", digits):
        return None
    v = int(digits)
    return v if -(2**31) <= v < 2**31 else None


@SETTINGS
@given(lines=st.lists(st.text(alphabet=st.sampled_from(list("ab \t　.Z\r")), max_size=12), min_size=1, max_size=30))
def test_split_rule_matches_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i INT, value STRING")
    got = {r.i: r.t for r in df.select("i", split_on_spaces(F.col("value")).alias("t")).collect()}
    assert got == {i: java_split(x) for i, x in enumerate(lines)}
