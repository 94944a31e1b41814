"""Licence notices in documents, by MinHash bands over overlapping windows.

Notices are classed by length. For each class a text is seen through windows a
little longer than the notices, which overlap so that every notice lies whole in
one of them. The least hashes of a window's word 5-grams retrieve the notices it
may hold. What is retrieved is then verified exactly, by the share of the
notice's 5-grams that the text has around the window. Licences share wording, so
where several notices claim the same words, the one that explains most of them
is kept. A notice of two to four words is one shingle of its own length and is
looked up at every word; it counts where no longer notice stands.

Words are letters and digits, so punctuation and line breaks do not matter.
Null, empty and very short texts hold no notice. A notice that stands twice is
found twice. Repeated rows are scanned alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import read_table

from . import tokens
from .licence_notices import NOTICES

WORDS = 5
CONTAINED = 0.8
BANDS = 24
"""Bands of one least hash each. Of a notice's 5-grams, four fifths make at least 0.32 of
those in its window, which then meets the notice with chance 1 - (1 - 0.32)^24 = 99.99 %.
One hash is selective enough, as ordinary text has no 5-gram of a notice."""
_SEEDS = tokens.mix(np.arange(1, BANDS + 1, dtype=np.uint64))


class Notice(NamedTuple):
    licence: str
    grams: np.ndarray
    bands: np.ndarray
    words: int = WORDS


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, tokens.Words]:
    """Every 5-gram in order, and the bounds of each text's own; shorter texts have none."""
    word = tokens.words(data, offsets, tokens.LETTERS)
    grams, row = tokens.shingles(word.hash, word.bounds, WORDS)
    full = np.diff(word.bounds)[row] >= WORDS
    return grams[full], np.searchsorted(row[full], np.arange(len(offsets))), word


def _hashes(grams: np.ndarray) -> np.ndarray:
    return (grams ^ _SEEDS[:, None]) * np.uint64(0xD6E8FEB86659FD93)


def compile_notices(notices: Mapping[str, Sequence[str]]) -> list[Notice]:
    """Notices ready to be searched for; one of a single word cannot be."""
    out = []
    for licence, texts in notices.items():
        for text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            word = tokens.words(data, np.array([0, len(data)]), tokens.LETTERS)
            if len(word.hash) > 1:
                size = min(len(word.hash), WORDS)
                grams = np.unique(tokens.shingles(word.hash, word.bounds, size)[0])
                out.append(Notice(licence, grams, _hashes(grams).min(axis=1), size))
    return out


def _windows(grams: np.ndarray, classes: set[int]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """For each class of notices: its length, the step and the length of windows, and every window's least hashes."""
    least, step = _hashes(grams), 1
    for length in (1 << i for i in range(max(classes).bit_length())):
        while 4 * step < length:
            if least.shape[1] % 2:
                least = np.concatenate([least, least[:, -1:]], axis=1)
            least, step = np.minimum(least[:, ::2], least[:, 1::2]), 2 * step
        if length in classes:
            steps = length // step + (length > 1)
            padded = np.concatenate([least, np.repeat(least[:, -1:], steps - 1, axis=1)], axis=1)
            window = least
            for i in range(1, steps):
                window = np.minimum(window, padded[:, i : i + least.shape[1]])
            yield length, step, steps * step, window


def _near(window: np.ndarray, notices: Sequence[Notice]) -> np.ndarray:
    """The windows that may share a band with some notice, told by the low bits of the hashes; none that does is missed."""
    low, some = np.uint64(0xFFFF), np.zeros(window.shape[1], bool)
    for band, hashes in enumerate(window):
        known = np.zeros(1 << 16, bool)
        known[[int(x.bands[band] & low) for x in notices]] = True
        some |= known[hashes & low]
    return np.flatnonzero(some)


def _length_class(notice: Notice) -> int:
    return 1 << (len(notice.grams) - 1).bit_length()


def _short(word: tokens.Words, notices: Sequence[Notice], found: list[tuple]) -> Iterator[tuple[int, int, int, str, float]]:
    """Notices of fewer than five words, longest first, that stand outside those ``found``."""
    taken = np.zeros(len(word.hash), bool)
    for _, start, end, _, _ in found:
        taken[np.searchsorted(word.start, start) : np.searchsorted(word.start, end)] = True
    for size in range(WORDS - 1, 1, -1):
        licence = {int(x.grams[0]): x.licence for x in notices if x.words == size}
        grams, row = tokens.shingles(word.hash, word.bounds, size)
        full = np.diff(word.bounds)[row] >= size
        grams, row = grams[full], row[full]
        bounds = np.searchsorted(row, np.arange(len(word.bounds)))
        for i in np.flatnonzero(np.isin(grams, np.array(list(licence), np.uint64))).tolist():
            first = int(word.bounds[row[i]] + i - bounds[row[i]])
            if not taken[first : first + size].any():
                taken[first : first + size] = True
                yield int(row[i]), int(word.start[first]), int(word.end[first + size - 1]), licence[int(grams[i])], 1.0


def find(data: np.ndarray, offsets: np.ndarray, notices: Sequence[Notice]) -> list[tuple[int, int, int, str, float]]:
    """Text, first and last byte, licence and contained share of every notice in some texts."""
    grams, bounds, word = _grams(data, offsets)
    found = _long(grams, bounds, word, [x for x in notices if x.words == WORDS])
    return [*found, *_short(word, notices, found)]


def _long(grams: np.ndarray, bounds: np.ndarray, word: tokens.Words, notices: Sequence[Notice]) -> list[tuple[int, int, int, str, float]]:
    """Notices of five words or more."""
    if not len(grams) or not notices:
        return []
    n = np.diff(bounds)
    row = np.repeat(np.arange(len(n)), n)
    # The word that each 5-gram starts at.
    first = np.arange(len(grams)) + (word.bounds[:-1] - bounds[:-1])[row]
    found = []
    for length, step, size, window in _windows(grams, {_length_class(x) for x in notices}):
        own_class = [x for x in notices if _length_class(x) == length]
        near = _near(window, own_class)
        least = window[:, near]
        for notice in own_class:
            last = -1
            for at in near[(least == notice.bands[:, None]).any(axis=0)].tolist():
                low, high = max(last + 1, at * step - length), at * step + size + length
                same = np.flatnonzero(np.isin(grams[low:high], notice.grams)) + low
                # With fewer 5-grams left than the share needs, no notice follows.
                while len(same) >= CONTAINED * len(notice.grams):
                    own = same[(row[same] == row[same[0]]) & (same < same[0] + 2 * length)]
                    share = len(np.unique(grams[own])) / len(notice.grams)
                    if share >= CONTAINED:
                        last = int(own[-1])
                        start, end = word.start[first[own[0]]], word.end[first[last] + WORDS - 1]
                        found.append((own, share, (int(row[last]), int(start), int(end), notice.licence, share)))
                        same = same[same > last]
                    else:
                        same = same[1:]
    return _best(found, len(grams))


def _best(found: list[tuple[np.ndarray, float, tuple]], size: int) -> list[tuple]:
    """Of matches that share half of their 5-grams or more, the one with the most, then with the highest share.

    The share alone would prefer a two-clause licence to the three-clause one
    around it as soon as a name in the third clause is changed.
    """
    taken, kept = np.zeros(size, bool), []
    for own, _, match in sorted(found, key=lambda x: (-len(x[0]), -x[1])):
        if 2 * np.count_nonzero(taken[own]) < len(own):
            taken[own] = True
            kept.append(match)
    return kept


_FOUND = pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("contained", pa.float64())])


def scan(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the distinct ``licences`` (sorted) and all ``notices`` with their byte ranges, for every row."""
    known = compile_notices(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tokens.chunks(batch, "text"):
                each: list[list[dict]] = [[] for _ in offsets[1:]]
                for at, start, end, licence, share in sorted(find(data, offsets, known)):
                    each[at].append({"licence": licence, "start": start - int(offsets[at]), "end": end - int(offsets[at]), "contained": share})
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([sorted({x["licence"] for x in own}) for own in each], pa.list_(pa.string())), pa.array(each, pa.list_(_FOUND))],
                    ["doc_id", "licences", "notices"],
                )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, licences array<string>, notices array<struct<licence: string, start: long, end: long, contained: double>>"
    )


def documents_scanned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document of the ``documents`` table."""
    return scan(read_table(spark, base_dir, "documents"))
