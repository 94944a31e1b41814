"""Removal of passages that repeat across documents, by enhanced suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Every such string is told by the least hash among
its 12-byte pieces, so equal strings meet in one bucket wherever they stand.
Neighbouring strings with the same least hash travel as one fragment. A bucket
first merges equal fragments, then builds a suffix array with common-prefix
lengths over those left whose hash occurs in several documents. One scan with a
stack walks the tree of common-prefix intervals; an interval whose suffixes are
preceded by different bytes is a maximal repeat, and all its occurrences are
known at once.

A passage that a large part of all documents share is merged within each chunk
of input before it is shuffled, so a bucket gets it once a chunk, not once a
document.

Texts are UTF-8 bytes; a null text is empty and matches never cross documents.
A row without an id stays whole and removes nothing. Rows that share an id are
documents of equal rank: neither removes from the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.sources.tables import read_table

from . import tokens
from .storage import stored

LENGTH = 50
PIECE = 12
CHUNK_BYTES = 2_000_000
STRETCH = 1 << 17
"""Positions hashed at once, so that what is held beside the result stays small."""
RANGES = 1 << 11
"""Ranges copied at once, for the same reason."""
BUCKET_BYTES = 1_000_000
"""Input text for each bucket, on average; its fragments are about three times as long."""
HELD_BYTES = 16_000_000
"""Input text whose fragments are packed together, so that packets stay large when there are many buckets."""
GROUPS, MOST_TOGETHER = 512, 8
"""From so many buckets on, up to ``MOST_TOGETHER`` neighbouring ones travel as one group and are searched in turn."""

_SPAN = "doc_id long, start long, end long, mark int"


def _loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position, big-endian, with zeros past the end."""
    out = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out[:-step] = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out[: len(data)]


def _least(data: np.ndarray, length: int) -> np.ndarray:
    """For every position, the least hash of the pieces within the next ``length`` bytes."""
    out = np.empty(len(data) - length + 1, dtype=np.uint64)
    for start in range(0, len(out), STRETCH):
        own = data[start : start + STRETCH + length - 1]
        out[start : start + STRETCH] = _least_of_stretch(own, length)
    return out


def _least_of_stretch(data: np.ndarray, length: int) -> np.ndarray:
    word = _loads(data)
    ahead = PIECE - 8
    least = tokens.mix(word[:-ahead] * np.uint64(0x9E3779B97F4A7C15) ^ word[ahead:] * np.uint64(0xD6E8FEB86659FD93))[: len(data) - PIECE + 1]
    width, window = 1, length - PIECE + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (window - width)], least[window - width :])


def _merged(mark: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over equal fragments: those of the smallest document, and those of all others."""
    order = np.lexsort((doc, mark))
    head = np.ones(len(order), dtype=bool)
    head[1:] = mark[order][1:] != mark[order][:-1]
    least = doc[order][head][np.cumsum(head) - 1]
    later = np.zeros(len(order), dtype=bool)
    later[order] = doc[order] > least
    return ~later, later


def _spans(doc, start, end, mark) -> pa.Table:
    return pa.table({"doc_id": doc, "start": start, "end": end, "mark": mark.astype(np.uint32).view(np.int32)})


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ranges of ``data`` one after the other."""
    bounds = np.concatenate([[0], np.cumsum(size)])
    out = np.empty(bounds[-1], data.dtype)
    for i in range(0, len(size), RANGES):
        first, own = bounds[i : i + RANGES + 1], size[i : i + RANGES]
        out[first[0] : first[-1]] = data[np.arange(first[0], first[-1]) + np.repeat(start[i : i + RANGES] - first[:-1], own)]
    return out


def _pack(values: np.ndarray) -> bytes:
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)


def _unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    blobs = [b for b in column.to_pylist() if b is not None]
    parts = [np.frombuffer(pa.decompress(b[8:], int.from_bytes(b[:8], "little"), codec="zstd"), dtype) for b in blobs]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _together(buckets: int) -> int:
    """How many neighbouring buckets form a group."""
    return min(max(buckets // GROUPS, 1), MOST_TOGETHER)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 6)], _PACKED)


def _packets(held: list[tuple[np.ndarray, ...]], together: int) -> Iterator[pa.RecordBatch]:
    """One row for each group of buckets, with all its fragments of the ``held`` chunks, which are let go."""
    if not held:
        return
    base = np.cumsum([0] + [len(chunk[0]) for chunk in held])
    data = np.concatenate([chunk[0] for chunk in held])
    start = np.concatenate([chunk[1] + shift for chunk, shift in zip(held, base)])
    size, doc, at, bucket = (np.concatenate([chunk[i] for chunk in held]) for i in range(2, 6))
    held.clear()
    order = np.argsort(bucket, kind="stable")
    group = bucket[order] // together
    rows, packed = [], 0
    for part in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        text = _pack(_gather(data, start[part], size[part]))
        place = (bucket[part] % together).astype(np.uint8)
        rows.append((int(bucket[part[0]] // together), text, _pack(size[part]), _pack(doc[part]), _pack(at[part].astype(np.int64)), _pack(place), None))
        packed += len(text)
        if packed > CHUNK_BYTES:
            yield _batch(rows)
            rows, packed = [], 0
    if rows:
        yield _batch(rows)


def _fragments(buckets: int, length: int):
    """Fragments of the documents by group of buckets; what a chunk itself shows to repeat is passed on as spans."""
    together = _together(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for rows, data, offsets in tokens.chunks(batch, "text", CHUNK_BYTES):
                if len(data) < length:
                    continue
                least = _least(data, length)
                edge = np.ones(len(least), dtype=bool)
                edge[1:] = least[1:] != least[:-1]
                # A fragment also ends where its document, or the last whole string in it, does.
                for limit in (offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])):
                    edge[limit[limit < len(least)]] = True
                start = np.flatnonzero(edge)
                end = np.append(start[1:], len(least)) - 1 + length
                row = np.searchsorted(offsets, start, side="right") - 1
                own = start + length <= offsets[row + 1]
                start, end, row = start[own], end[own], row[own]
                if not len(start):
                    continue
                doc = rows.column(0).to_numpy()[row]
                bucket = (least[start] % np.uint64(buckets)).astype(np.int64)
                del least, edge
                mark = tokens.spans(data, start, end)
                keep, later = _merged(mark, doc)
                at = start - offsets[row]
                # A column of texts is below 2 GB, so all but the ids fit 32 bits.
                held.append((data, *(x[keep].astype(np.int32) for x in (start, end - start)), doc[keep], *(x[keep].astype(np.int32) for x in (at, bucket))))
                size += len(data)
                # Neighbouring fragments of a copy overlap, and are passed on as one span.
                gone = np.flatnonzero(later)
                fresh = np.concatenate([[True], (row[gone][1:] != row[gone][:-1]) | (start[gone][1:] > end[gone][:-1])])[: len(gone)]
                first, last = gone[fresh], gone[np.append(fresh[1:], True)] if len(gone) else gone
                mark = tokens.spans(data, start[first], end[last])
                out = []
                for i in range(0, len(first), 20_000):
                    part = first[i : i + 20_000]
                    until = at[part] + end[last[i : i + 20_000]] - start[part]
                    spans = np.stack([doc[part], at[part], until, mark[i : i + 20_000].astype(np.uint32).astype(np.int64)])
                    out.append((int(bucket[part[0]] // together), None, None, None, None, None, _pack(spans.T)))
                if out:
                    yield _batch(out)
                if size >= HELD_BYTES:
                    yield from _packets(held, together)
                    held, size = [], 0
        yield from _packets(held, together)

    return run


_PACKED = ["bucket", "text", "size", "doc", "at", "place", "spans"]


def _ranked(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of values of up to ``bits`` bits, and each one's rank among the distinct ones, from 1."""
    places = len(values).bit_length()
    if bits + places <= 64:
        # Sorting values that hold their own places is several times as fast as sorting places.
        own = np.sort(values << np.uint64(places) | np.arange(len(values), dtype=np.uint64))
        order = (own & np.uint64((1 << places) - 1)).astype(np.int64)
        own >>= np.uint64(places)
    else:
        order = np.argsort(values, kind="stable")
        own = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = own[1:] != own[:-1]
    rank = np.empty(len(values), dtype=np.uint32)
    rank[order] = np.cumsum(new)
    return order, rank


def _suffixes(data: np.ndarray, end: np.ndarray, length: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the fragments and its common-prefix lengths.

    ``end[i]`` is the end of the fragment of byte ``i``. Only suffixes of at
    least ``length`` bytes are listed. ``most`` is the longest fragment.
    """
    n = len(data)
    left = end - np.arange(n)
    # Bytes past the fragment's end count as nothing, and a shorter suffix comes first.
    cut = np.minimum(left, 4).astype(np.uint64)
    word = _loads(data) >> np.uint64(32)
    word &= ~np.uint64(0) << (np.uint64(8) * (np.uint64(4) - cut))
    order, rank = _ranked(word << np.uint64(3) | cut, 35)
    width = 4
    ranks = [(width, rank)]
    bits = n.bit_length()
    while width < most and rank.max(initial=0) < n:
        follow = np.zeros(n, dtype=np.uint64)
        more = np.flatnonzero(left > width)
        follow[more] = rank[more + width]
        order, rank = _ranked(rank.astype(np.uint64) << np.uint64(bits) | follow, 2 * bits)
        width *= 2
        ranks.append((width, rank))
    order = order[left[order] >= length]
    a, b = order[:-1], order[1:]
    most_common = np.minimum(left[a], left[b])
    common = np.zeros(len(a), dtype=np.int64)
    for width, rank in reversed(ranks):
        at = np.flatnonzero(common + width <= most_common)
        same = rank[a[at] + common[at]] == rank[b[at] + common[at]]
        common[at[same]] += width
    at = np.arange(len(a))
    for _ in range(3):
        at = at[common[at] < most_common[at]]
        at = at[data[a[at] + common[at]] == data[b[at] + common[at]]]
        common[at] += 1
    return order, common


def _shared(data: np.ndarray, at: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Of the suffixes at ``at``, in ascending order, those whose first ``length`` bytes also start a suffix of another document.

    They are told by the upper bits of a hash, so a few others may be among them.
    """
    if not len(at):
        return at
    own = np.empty(len(at), dtype=np.uint64)
    for i in range(0, len(at), STRETCH):
        part = at[i : i + STRETCH] - at[i]
        own[i : i + STRETCH] = tokens.spans(data[at[i] : at[i] + part[-1] + length], part, part + length)
    low = np.uint64((1 << len(at).bit_length()) - 1)
    own &= ~low
    own |= np.arange(len(at), dtype=np.uint64)
    own.sort()
    # Most hashes occur once.
    again = np.concatenate([[False], own[1:] ^ own[:-1] <= low, [False]])
    own = own[again[1:] | again[:-1]]
    if not len(own):
        return at[:0]
    order = (own & low).view(np.int64)
    own &= ~low
    doc = doc[order]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
    return at[order[np.repeat(several, np.diff(np.append(first, len(order))))]]


class _Interval:
    """Suffixes with a common prefix of ``size`` bytes.

    ``open`` are those for which no smaller document was found yet; they all
    belong to ``least``. ``found`` are those for which this interval has one.
    """

    __slots__ = ("first", "size", "least", "open", "found")

    def __init__(self, first: int, size: int, least: int, waiting: list[int]):
        self.first, self.size, self.least, self.open, self.found = first, size, least, waiting, []

    def take(self, least: int, waiting: list[int]) -> None:
        if least == self.least:
            if len(waiting) > len(self.open):
                self.open, waiting = waiting, self.open
            self.open.extend(waiting)
        elif least > self.least:
            self.found.extend(waiting)
        else:
            self.found.extend(self.open)
            self.least, self.open = least, waiting


def maximal_repeats(common: np.ndarray, before: np.ndarray, owner: np.ndarray, length: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """Maximal repeats of at least ``length`` bytes: ``(first, last, size)`` in the suffix array, and what they remove.

    A scan of the common-prefix lengths with a stack closes each interval when a
    shorter prefix follows. Intervals close from the longest prefix to the
    shortest, so the first one in which a suffix meets a smaller document
    (``owner``) tells how far it repeats; it is listed there and not looked at
    again. ``before`` is the byte before each suffix, or a number of its own where
    there is none; an interval with one and the same byte before all its suffixes
    is part of a longer repeat and left out.
    """
    change = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    edge = np.flatnonzero(np.diff(np.concatenate([[False], common >= length, [False]]).astype(np.int8)))
    runs = edge.reshape(-1, 2)
    # Within most runs, all suffixes have the same byte before them: they lie inside longer repeats.
    for start, end in runs[change[runs[:, 0]] != change[runs[:, 1]]].tolist():
        stack: list[_Interval] = []
        sizes, owners = [*common[start:end].tolist(), 0], owner[start : end + 1].tolist()
        for at, (size, least) in enumerate(zip(sizes, owners), start):
            first, waiting = at, [at]
            while stack and stack[-1].size > size:
                top = stack.pop()
                top.take(least, waiting)
                if change[at] != change[top.first]:
                    yield top.first, at, top.size, top.found
                first, least, waiting = top.first, top.least, top.open
            if stack and stack[-1].size == size:
                stack[-1].take(least, waiting)
            elif size:
                stack.append(_Interval(first, size, least, waiting))


def _repeats(length: int):
    """Spans that repeat from a smaller document, for one group of buckets."""

    def run(table: pa.Table) -> pa.Table:
        out = []
        known = _unpack(table.column("spans"), np.int64).reshape(-1, 4)
        out.append(_spans(known[:, 0], known[:, 1], known[:, 2], known[:, 3]))
        data, size = _unpack(table.column("text"), np.uint8), _unpack(table.column("size"), np.int32).astype(np.int64)
        doc, at = _unpack(table.column("doc"), np.int64), _unpack(table.column("at"), np.int64)
        start, place = np.cumsum(size) - size, _unpack(table.column("place"), np.uint8)
        for bucket in np.flatnonzero(np.bincount(place)):
            own = np.flatnonzero(place == bucket)
            out.extend(_bucket(_gather(data, start[own], size[own]), size[own], doc[own], at[own]))
        return pa.concat_tables(out)

    def _bucket(data, size, doc, at) -> Iterator[pa.Table]:
        start = np.cumsum(size) - size
        mark = tokens.spans(data, start, start + size)
        keep, later = _merged(mark, doc)
        yield _spans(doc[later], at[later], (at + size)[later], mark[later])
        # Only a hash that several documents have can hold a repeat.
        least = _least(data, length)[start]
        order = np.lexsort((doc, least))
        order = order[keep[order]]
        head = np.flatnonzero(np.concatenate([[True], least[order][1:] != least[order][:-1]]))
        several = np.minimum.reduceat(doc[order], head) != np.maximum.reduceat(doc[order], head)
        some = order[np.repeat(several, np.diff(np.append(head, len(order))))]
        if len(some):
            yield _search(_gather(data, start[some], size[some]), size[some], doc[some], at[some])

    def _search(data, size, doc, at) -> pa.Table:
        start, whole = np.cumsum(size) - size, size - length + 1
        suffix = np.arange(whole.sum()) + np.repeat(start - np.cumsum(whole) + whole, whole)
        held = np.unique(np.searchsorted(start, _shared(data, suffix, np.repeat(doc, whole), length), side="right") - 1)
        if not len(held):
            return _spans(*np.zeros((4, 0), dtype=np.int64))
        data, size, doc, at = _gather(data, start[held], size[held]), size[held], doc[held], at[held]
        start = np.cumsum(size) - size
        fragment = np.repeat(np.arange(len(size)), size)
        order, common = _suffixes(data, (start + size)[fragment], length, int(size.max()))
        before = np.where(order > start[fragment[order]], data[np.maximum(order - 1, 0)], 256 + np.arange(len(order)))
        owner = doc[fragment[order]]
        reach = np.zeros(len(order), dtype=np.int64)
        for _, _, long, found in maximal_repeats(common, before, owner, length):
            reach[found] = long
        hit = np.flatnonzero(reach)
        # Overlapping spans of a fragment are passed on as one.
        ends = np.bincount(order[hit] + reach[hit], minlength=len(data) + 1)
        covered = np.cumsum(np.bincount(order[hit], minlength=len(data) + 1) - ends)[:-1] > 0
        edge = np.concatenate([[True], fragment[1:] != fragment[:-1]])
        begin = np.flatnonzero(covered & (edge | ~np.concatenate([[False], covered[:-1]])))
        end = np.flatnonzero(covered & np.concatenate([edge[1:] | ~covered[1:], [True]])) + 1
        own = fragment[begin]
        return _spans(doc[own], at[own] + begin - start[own], at[own] + end - start[own], tokens.spans(data, begin, end))

    return run


def _cut(names: list[str], whole_characters: bool):
    """Documents without the spans found for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            spans = batch.column(2)
            for i, text in enumerate(batch.column(1)):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                cover = np.zeros(len(data) + 1, dtype=np.int32)
                if (own := spans[i].values) is not None and len(own):
                    start, end, mark = (own.field(j).to_numpy() for j in range(3))
                    fits = end <= len(data)
                    start, end, mark = start[fits], end[fits], mark[fits]
                    # Of rows that share an id, only the one that a span was found in has its bytes.
                    right = tokens.spans(data, start, end).astype(np.uint32).view(np.int32) == mark
                    np.add.at(cover, start[right], 1)
                    np.add.at(cover, end[right], -1)
                gone = np.cumsum(cover)[:-1] > 0
                if whole_characters:
                    character = np.cumsum((data & 0xC0) != 0x80)
                    gone = (np.bincount(character, gone) > 0)[character] if len(data) else gone
                kept.append(data[~gone].tobytes())
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)),
                 pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()), *batch.columns[3:]],
                names,
            )

    return run


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, carry: Sequence[str] = (),
    whole_characters: bool = False,
) -> DataFrame:
    """Every document with what is left of it.

    Returns ``doc_id``, ``kept`` (binary), ``n_bytes`` of the input,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256``, and the
    columns named in ``carry`` in a struct ``carried``. With ``whole_characters``, a
    character goes wholly if one of its bytes does, so what is kept is text again.
    """
    carried = F.struct(*(F.col(c) for c in carry)).alias("carried")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), *([carried] if carry else []))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    packed = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _fragments(buckets, length), "bucket int, text binary, size binary, doc binary, at binary, place binary, spans binary"
    )
    spans = packed.groupBy("bucket").applyInArrow(_repeats(length), _SPAN)
    # Written, so that the shuffled fragments can go before the texts are shuffled.
    spans = stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "mark")).alias("spans")), "repeated-passages")
    held = docs.join(spans, "doc_id", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "spans", *docs.columns[2:])
    out = StructType.fromDDL("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    out = StructType([*out.fields, *docs.schema.fields[2:]])
    return held.mapInArrow(_cut(out.names, whole_characters), out)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the whole ``documents`` table keeps when repeated passages are removed."""
    return without_repeats(read_table(spark, base_dir, "documents")).drop("kept")
