"""Document fingerprints from chains of content words that follow common words.

Common words (the most frequent ones of all texts) are spread evenly over prose
and rare in menus and lists. Each one anchors a signature: itself and the next
content words after it. The start of a text is an anchor as well, so a text
without common words still has a signature. A document's fingerprint is its set
of signatures; two are compared by their Jaccard similarity. Sets are classed by
their length: those too different in length to reach a wanted similarity are
told apart without a look at their members.

Null and empty texts have an empty fingerprint, alike only to another empty one.
Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import read_table

from . import tokens

ANCHORS = 100
"""How many of the most frequent words are anchors."""
CHAIN = 2
"""Content words in a signature."""
BUCKET_BYTES = 16_000_000
COUNTED_BYTES = 4_000_000
"""Text whose words are counted at once."""


def anchors(docs: DataFrame, text: str = "text", count: int = ANCHORS) -> np.ndarray:
    """Hashes of the most frequent words over all rows; every occurrence counts, however the rows are stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in tokens.chunks(batch, text, COUNTED_BYTES):
                word, n = np.unique(tokens.words(data, offsets, tokens.LETTERS).hash, return_counts=True)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(count).collect()
    return np.sort(np.array([r.word for r in top], dtype=np.int64).view(np.uint64))


def signatures(data: np.ndarray, offsets: np.ndarray, common: np.ndarray, chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct 32-bit signatures, ascending, and the bounds of each text's own."""
    word = tokens.words(data, offsets, tokens.LETTERS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(word.bounds))
    at = np.minimum(np.searchsorted(common, word.hash), max(len(common) - 1, 0))
    anchor = common[at] == word.hash if len(common) else np.zeros(len(word.hash), bool)
    content = np.flatnonzero(~anchor)
    # Anchors, and the start of every text, with the content word that comes first after each.
    begin = np.arange(len(offsets) - 1)
    kind = np.concatenate([word.hash[anchor], np.zeros(len(begin), np.uint64)])
    owner = np.concatenate([row[anchor], begin])
    follow = np.searchsorted(content, np.concatenate([np.flatnonzero(anchor), word.bounds[:-1]]))
    total = kind
    for step in range(chain):
        place = follow + step
        inside = place < len(content)
        place = content[np.minimum(place, max(len(content) - 1, 0))] if len(content) else np.zeros(len(place), np.int64)
        inside &= row[place] == owner if len(row) else False
        total = tokens.mix(total ^ np.where(inside, word.hash[place] if len(row) else np.uint64(0), np.uint64(step + 1)))
        if not step:
            found = inside
    # A text with nothing but common words, or no word at all, is told by its bytes.
    bare = np.flatnonzero((np.bincount(owner[found], minlength=len(begin)) == 0) & (np.diff(offsets) > 0))
    whole = tokens.spans(data, offsets[:-1][bare], offsets[1:][bare])
    value = np.concatenate([total[found], whole]) >> np.uint64(32)
    value, owner = tokens.distinct(value, np.concatenate([owner[found], bare]))
    return value.astype(np.uint32), np.searchsorted(owner, np.arange(len(offsets)))


def length_class(n: np.ndarray, least: float) -> np.ndarray:
    """Sets two or more classes apart cannot reach the similarity ``least``."""
    return np.floor(np.log(np.maximum(n, 1)) / -np.log(least)).astype(np.int64)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least: float = 0.0) -> np.ndarray:
    """Jaccard similarity of each pair of sets; pairs whose lengths rule out ``least`` get 0 unseen."""
    n, m = np.diff(a[1]), np.diff(b[1])
    may = np.abs(length_class(n, least) - length_class(m, least)) < 2 if 0 < least < 1 else np.ones(len(n), bool)
    key = [np.repeat(np.arange(len(n)) << 32, size)[np.repeat(may, size)] | value[np.repeat(may, size)].astype(np.int64) for value, size in ((a[0], n), (b[0], m))]
    common = np.bincount(np.intersect1d(*key, assume_unique=True) >> 32, minlength=len(n))
    return np.where(n + m == 0, 1.0, common / np.maximum(n + m - common, 1))


def _buffer(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)


def _spliced(text: str, other: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _neighbours(docs: DataFrame) -> DataFrame:
    """Documents by falling id in buckets; each bucket ends with a copy of the document that follows its last."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // BUCKET_BYTES + 1
    cuts = np.unique(docs.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)) if parts > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def bucket(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(), side="right").astype(np.int32))

    heads = docs.select("place").groupBy(bucket("place").alias("bucket")).agg(F.max("place").alias("head")).orderBy("bucket").collect()
    lends = {r.head: heads[(i + 1) % len(heads)].bucket for i, r in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def buckets(place: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, place.to_numpy(), side="right").tolist()
        return pd.Series([[b, lends[p]] if p in lends else [b] for b, p in zip(own, place.tolist())])

    dealt = docs.select("doc_id", "text", "place", F.posexplode(buckets("place")).alias("lent", "bucket"))
    order = ["bucket", "lent", F.desc("place"), F.xxhash64("text")]
    return dealt.repartition(parts, "bucket").sortWithinPartitions(*order).select("doc_id", "text", "lent", "bucket")


def _compared(common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: tuple[list, ...] = ([], [], [], [])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = [c.to_pylist() for c in batch.slice(at, 1000).columns]
                rest = tuple(a + b for a, b in zip(rest, rows))
                yield from compared(*rest)
                rest = tuple(c[-1:] for c in rest)

    def compared(ids, texts, lent, bucket):
        texts = [t or "" for t in texts]
        pairs = [i for i in range(len(ids) - 1) if not lent[i] and bucket[i] == bucket[i + 1]]
        if not pairs:
            return
        edited = [_spliced(texts[i], texts[i + 1]) for i in pairs]
        all_, new = signatures(*_buffer(texts), common), signatures(*_buffer(edited), common)
        own, follow = _take(all_, np.array(pairs)), _take(all_, np.array(pairs) + 1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids[i] for i in pairs], pa.int64()),
                pa.array([len(texts[i]) for i in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(_hex(own)),
                pa.array(_hex(new)),
                pa.array(likeness(own, new)),
                pa.array(likeness(own, follow)),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    return run


def _take(sets: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    value, bounds = sets
    size = np.diff(bounds)[at]
    ends = np.cumsum(size)
    return value[np.arange(ends[-1]) + np.repeat(bounds[at] - (ends - size), size)], np.concatenate([[0], ends])


def _hex(sets: tuple[np.ndarray, np.ndarray]) -> list[str]:
    text = sets[0].astype(">u4").tobytes().hex()
    return [text[8 * a : 8 * b] for a, b in zip(sets[1][:-1].tolist(), sets[1][1:].tolist())]


def fingerprints(docs: DataFrame, common: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_signatures`` and ``fingerprint`` (eight hex digits for each signature) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tokens.chunks(batch, "text"):
                sets = signatures(data, offsets, common)
                yield pa.record_batch([rows.column(0), pa.array(np.diff(sets[1])), pa.array(_hex(sets))], ["doc_id", "n_signatures", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_signatures long, fingerprint string")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How far each fingerprint follows an edit of its text, against an unrelated text.

    The edit replaces the last half of a text by the start of the next document
    in falling order of ids; after the last comes the first. Rows without an id
    come last.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    common = anchors(docs)
    placed = _neighbours(docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63)))))
    return placed.mapInArrow(
        _compared(common),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def documents_compared_with_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and of its edited texts."""
    return compare_with_edits(read_table(spark, base_dir, "documents"))
