"""Running fold with a user function: one output row per input row.

``fn(acc, cur) -> acc`` takes the result so far and the row that just arrived,
both dicts of the same fields, and returns the new result of the same shape.
A key's first row is emitted unchanged, without calling ``fn``.

Rows are hash-partitioned by key and sorted by ``(key, order)`` inside each
partition, then one pass over the sorted partition carries the accumulator
from row to row, across Arrow batches, so memory stays bounded whatever the
size of a key. A key's rows are folded by one task, in order.

When ``fn`` is associative (``fn(fn(a, b), c) == fn(a, fn(b, c))``), keys are cut
into fixed blocks of ``order`` that are folded in parallel, each starting from the
folded result of the key's earlier blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.blocks import ROWS_PER_BLOCK, group_key

Fold = Callable[[dict, dict], dict]

_GK = "__group"
_BLK = "__block"


def _records(pdf: pd.DataFrame, columns: Sequence[str], integral: set[str]) -> list[dict]:
    """Rows as dicts with Python values. Integers come as text, since pandas holds nullable ones as floats."""
    cols = {}
    for c in columns:
        if c in integral:
            cols[c] = [None if v is None else int(v) for v in pdf[c]]
        else:
            cols[c] = [None if (isinstance(v, float) and v != v) else v for v in pdf[c].tolist()]
    return [dict(zip(columns, vals)) for vals in zip(*(cols[c] for c in columns))] if columns else []


def _fold_sorted(
    fn: Fold, fields: Sequence[str], integral: set[str], order: str, segment: Sequence[str], last_only: bool = False
):
    """mapInPandas body: fold consecutive rows of equal ``segment`` columns.

    A segment starts from the fields of its first row, or from the
    ``__pre_<field>`` columns when ``__has_pre`` is true (the result of all
    earlier blocks of the key). With ``last_only`` only each segment's final
    result is emitted.
    """
    pre_cols = [f"__pre_{f}" for f in fields]
    out_cols = [order, *fields, *segment]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, pending = None, None, None
        for pdf in batches:
            has_pre = "__has_pre" in pdf.columns
            rows = _records(pdf, fields, integral)
            pres = _records(pdf, pre_cols, {f"__pre_{f}" for f in integral}) if has_pre else None
            flags = pdf["__has_pre"].tolist() if has_pre else None
            segs = list(zip(*(pdf[c].tolist() for c in segment)))
            orders = pdf[order].tolist()
            out = []
            for i, cur in enumerate(rows):
                seg = segs[i]
                if seg != current:
                    if last_only and pending is not None:
                        out.append(pending)
                    current = seg
                    if has_pre and flags[i] is True:
                        acc = fn({f: pres[i][p] for f, p in zip(fields, pre_cols)}, cur)
                    else:
                        acc = cur
                else:
                    acc = fn(acc, cur)
                result = (orders[i], *(acc.get(f) for f in fields), *seg)
                if last_only:
                    pending = result
                else:
                    out.append(result)
            if out:
                yield pd.DataFrame(out, columns=out_cols, dtype=object)
        if last_only and pending is not None:
            yield pd.DataFrame([pending], columns=out_cols, dtype=object)

    return run


def running_fold(
    df: DataFrame,
    fn: Fold,
    fields_ddl: str,
    key: str = "id",
    order: str = "seq",
    associative: bool = False,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """``order`` plus the folded fields (``fields_ddl``, e.g. ``"id STRING, ts BIGINT, vc BIGINT"``).

    ``fn`` sees Python values: integers as ``int``, nulls as ``None``. With
    ``associative``, ``order`` must hold unique whole numbers: pass 1 folds each
    block but the last of all, keeping its final result; these are folded per
    key into the result of all earlier blocks; pass 2 folds every row, each
    block starting from that result.
    """
    fields = [f.strip().split(" ")[0] for f in fields_ddl.split(",")]
    integral = {
        f.name for f in df.schema.fields if f.name in fields and f.dataType.typeName() in ("long", "integer", "short", "byte")
    }
    order_type = df.schema[order].dataType.simpleString()
    key_type = df.schema[key].dataType.simpleString()
    rows = df.select(order, *fields).withColumn(_GK, group_key(df, key))
    segment = ["__key_null", "__key", _BLK]
    schema = f"{order} {order_type}, {fields_ddl}, __key_null BOOLEAN, __key {key_type}, {_BLK} BIGINT"

    def exact(frame: DataFrame) -> DataFrame:
        whole = [c for c in frame.columns if c.removeprefix("__pre_") in integral]
        return frame.withColumns({c: F.col(c).cast("string") for c in whole if c != order})

    def fold(frame: DataFrame, last_only: bool = False) -> DataFrame:
        # The group key goes to Python as plain columns, cheap to compare per row.
        flat = frame.withColumn("__key_null", F.col(f"{_GK}.is_null")).withColumn("__key", F.col(f"{_GK}.value"))
        folded = (
            flat.drop(_GK)
            .repartition(*segment)
            .sortWithinPartitions(*segment, order)
            .transform(exact)
            .mapInPandas(_fold_sorted(fn, fields, integral, order, segment, last_only), schema)
        )
        return folded.withColumn(
            _GK, F.struct(F.col("__key_null").alias("is_null"), F.col("__key").alias("value"))
        ).drop("__key_null", "__key")

    if not associative:
        return fold(rows.withColumn(_BLK, F.lit(0).cast("long"))).select(order, *fields)

    rows = rows.withColumn(_BLK, F.floor(F.col(order) / F.lit(rows_per_block)))
    newest = rows.agg(F.max(_BLK)).first()[0]

    # Pass 1: final result of every block that others follow. Of the last one only the keys matter.
    last = fold(rows.where(F.col(_BLK) < F.lit(newest)), last_only=True).select(_GK, _BLK, *fields)
    waiting = rows.where(F.col(_BLK) == F.lit(newest)).select(_GK, _BLK).distinct()
    last = last.unionByName(waiting, allowMissingColumns=True)

    def earlier_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The result of all earlier blocks, for each block of a key that has some."""
        current, acc = None, None
        for pdf in batches:
            out = []
            for i, cur in enumerate(_records(pdf, fields, integral)):
                key, block = (pdf["__key_null"].iat[i], pdf["__key"].iat[i]), pdf[_BLK].iat[i]
                if key != current:
                    current, acc = key, None
                if acc is not None:
                    out.append((*key, block, *(acc.get(f) for f in fields), True))
                if block < newest:
                    acc = cur if acc is None else fn(acc, cur)
            yield pd.DataFrame(out, columns=[*segment, *(f"__pre_{f}" for f in fields), "__has_pre"], dtype=object)

    pre_ddl = ", ".join(f"__pre_{d.strip()}" for d in fields_ddl.split(","))
    flat = exact(last).select(F.col(f"{_GK}.is_null").alias("__key_null"), F.col(f"{_GK}.value").alias("__key"), _BLK, *fields)
    prefix = (
        flat.repartition("__key_null", "__key")
        .sortWithinPartitions(*segment)
        .mapInPandas(earlier_blocks, f"__key_null BOOLEAN, __key {key_type}, {_BLK} BIGINT, {pre_ddl}, __has_pre BOOLEAN")
        .withColumn(_GK, F.struct(F.col("__key_null").alias("is_null"), F.col("__key").alias("value")))
        .drop("__key_null", "__key")
    )

    # Pass 2: every row, each block starting from its prefix.
    seeded = rows.join(prefix, [_GK, _BLK], "left")
    return fold(seeded).select(order, *fields)


def newest_time_total_level(acc: dict, cur: dict) -> dict:
    """Keep the id, take the newest reading's ts, add the levels (nulls skipped).

    Associative, so a sensor's blocks can be folded in parallel.
    """
    a, b = acc.get("vc"), cur.get("vc")
    total = b if a is None else a if b is None else a + b
    return {"id": acc.get("id"), "ts": cur.get("ts"), "vc": total}
