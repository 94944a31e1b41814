"""Byte-level byte-pair encoding and decoding with Spark's own functions.

A text is split by the tokenizer's pattern; each match is encoded apart. A fold
over the bytes of a word merges, again and again, the neighbouring pair of the
lowest rank. Frequent words are folded once, with higher-order functions and the
ranks as a literal map; their ids are a literal map in turn, and documents look
them up. The rare words of each batch of documents go through the same fold in
numpy, for all words of a length at once. Which words are frequent changes the
speed, never the ids.

Null texts are empty and have no ids. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tideline.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^SPACE\p{L}\p{N}]+|[SPACE]+(?![^SPACE])|[SPACE]+".replace("SPACE", _SPACE)
)
"""The tokenizer's split pattern, with white space as Unicode has it."""

SLOTS = 1 << 16
FREQUENT = 1 << 16
"""Words that are encoded beforehand."""
LOOKED_AT = 16
"""Frequent words are counted in one text of so many."""
WORDS = 1 << 20
"""Words of whole texts that are encoded together."""
LONG = 48
"""Longer words, in bytes, are folded one by one."""
NONE = np.int32(np.iinfo(np.int32).max)
"""The rank of a pair that does not merge."""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, file)))}


def _slots(entries: Iterable[tuple[str, object]]) -> list[dict]:
    """A map in slots by checksum, since Spark searches a map from end to end."""
    slots: list[dict] = [{} for _ in range(SLOTS)]
    for key, value in entries:
        slots[zlib.crc32(key.encode()) % SLOTS][key] = value
    return slots


def _found(slots: Column, key: Column) -> Column:
    return F.try_element_at(F.get(slots, (F.crc32(key.cast("binary")) % SLOTS).cast("int")), key)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def encode_word(word: Column, ranks: Column) -> Column:
    """Ids of one non-empty word.

    The fold keeps the word's parts, runs of bytes with two hexadecimal digits
    each, and the rank of every neighbouring pair. A merge changes two pairs.
    """

    def rank(left: Column, right: Column) -> Column:
        return _found(ranks, F.concat(left, right))

    def one_if(condition: Column, item: Column) -> Column:
        return F.slice(F.array(item), F.lit(1), condition.cast("int"))

    def merge(parts: Column, pairs: Column, at: Column) -> Column:
        def state(both: Column) -> Column:
            new = F.concat(F.slice(parts, F.lit(1), at - 1), F.array(both), F.slice(parts, at + 2, F.size(parts)))
            before = one_if(at > 1, rank(F.get(parts, at - 2), both))
            after = one_if(at < F.size(pairs), rank(both, F.get(parts, at + 1)))
            rest = F.slice(pairs, at + 2, F.size(pairs))
            return F.struct(new.alias("parts"), F.concat(F.slice(pairs, F.lit(1), F.greatest(at - 2, F.lit(0))), before, after, rest).alias("pairs"))

        return _let(F.concat(F.get(parts, at - 1), F.get(parts, at)), state)

    def step(state: Column, _: Column) -> Column:
        parts, pairs = state["parts"], state["pairs"]
        at = F.array_position(pairs, F.array_min(pairs)).cast("int")
        return _let(at, lambda at: F.when(at.isNull(), state).otherwise(merge(parts, pairs, at)))

    def fold(digits: Column) -> Column:
        each = F.sequence(F.lit(1), F.length(digits) - 1, F.lit(2))
        single = F.transform(each, lambda i: F.substring(digits, i, F.lit(2)))
        pairs = F.transform(each, lambda i: _found(ranks, F.substring(digits, i, F.lit(4))))
        # The last byte has no neighbour.
        start = F.struct(single.alias("parts"), F.slice(pairs, F.lit(1), F.size(pairs) - 1).alias("pairs"))
        parts = F.aggregate(each, start, step, lambda state: state["parts"])
        whole = _found(ranks, digits)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(parts, lambda part: _found(ranks, part)))

    return _let(F.lower(F.hex(word.cast("binary"))), fold)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0))


def _literal(content: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(content, separators=(",", ":"))), kind)


def frequent_words(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> Column:
    """A literal with the ids of the frequent words of ``docs``."""
    some = docs.where(F.pmod(F.xxhash64(text), F.lit(LOOKED_AT)) == 0)
    counts = some.select(F.explode(_words(F.col(text))).alias("word")).groupBy("word").count()
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).select("word")
    top = top.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    table = _literal(_slots((token.hex(), rank) for token, rank in ranks.items()), "array<map<string, int>>")
    encoded = top.select("word", _let(table, lambda t: encode_word(F.col("word"), t)).alias("ids")).toArrow()
    return _literal(_slots(zip(encoded.column("word").to_pylist(), encoded.column("ids").to_pylist())), "array<map<string, array<int>>>")


def fold_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word, by the same merges as ``encode_word``; a queue finds the next one, so very long words are no trouble."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    # Where the part after each one, and the part before it, begins.
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs = [ranks.get(word[i : i + 2]) if i + 1 < n else None for i in range(n)]
    queue = [(rank, i) for i, rank in enumerate(pairs) if rank is not None]
    heapify(queue)
    while queue:
        rank, at = heappop(queue)
        if pairs[at] != rank:
            continue
        gone = after[at]
        after[at] = end = after[gone]
        pairs[gone] = None
        if end < n:
            before[end] = at
        for i in (before[at], at):
            if i >= 0:
                pairs[i] = ranks.get(word[i : after[after[i]]]) if after[i] < n else None
                if pairs[i] is not None:
                    heappush(queue, (pairs[i], i))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : after[at]]])
        at = after[at]
    return ids


class WordEncoder:
    """The fold over many words at once.

    All words that have ``n`` parts left are rows of one array. Each takes its
    next merge, which leaves ``n - 1`` parts, or is done.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens, self.ids = pa.array(list(ranks), pa.large_binary()), np.array(list(ranks.values()), np.int32)
        self.byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        pairs = pairs or {-1: int(NONE)}
        keys = np.array(list(pairs), np.int64)
        order = np.argsort(keys)
        self.pairs, self.merged = keys[order], np.array(list(pairs.values()), np.int32)[order]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NONE)

    def _fold(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The words numbered ``word``, of ``LONG`` bytes at most, and their ids as rows."""
        word = word[np.argsort(size[word], kind="stable")]
        cuts = np.searchsorted(size[word], np.arange(LONG + 2))
        own, parts, pairs = np.zeros(0, np.int64), np.zeros((0, LONG + 1), np.int32), np.zeros((0, LONG), np.int32)
        for n in range(LONG, 0, -1):
            new = word[cuts[n] : cuts[n + 1]]
            single = self.byte[data[start[new][:, None] + np.arange(n)]]
            own = np.concatenate([own, new])
            parts = np.concatenate([parts[:, :n], single])
            pairs = np.concatenate([pairs[:, : n - 1], self.rank(single[:, :-1], single[:, 1:])])
            if n == 1:
                yield own, parts
                return
            row = np.arange(len(own))
            at = pairs.argmin(axis=1)
            lowest = pairs[row, at]
            done = lowest == NONE
            yield own[done], parts[done]
            own, parts, pairs, at, lowest = (x[~done] for x in (own, parts, pairs, at, lowest))
            row = np.arange(len(own))
            parts[row, at] = lowest
            parts = parts[np.arange(n) != at[:, None] + 1].reshape(len(own), n - 1)
            pairs = pairs[np.arange(n - 1) != at[:, None]].reshape(len(own), n - 2)
            i = np.flatnonzero(at > 0)
            pairs[i, at[i] - 1] = self.rank(parts[i, at[i] - 1], lowest[i])
            i = np.flatnonzero(at < n - 2)
            pairs[i, at[i]] = self.rank(lowest[i], parts[i, at[i] + 1])

    def distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some non-empty words, and the bounds of each word's own."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        start, size = offsets[:-1], np.diff(offsets)
        token = pc.index_in(words, self.tokens).fill_null(-1).to_numpy()
        whole, rest = np.flatnonzero(token >= 0), token < 0
        found = [(whole, self.ids[token[whole]][:, None])]
        found += self._fold(data, start, size, np.flatnonzero(rest & (size <= LONG)))
        for i in np.flatnonzero(rest & (size > LONG)).tolist():
            found.append((np.array([i]), np.array([fold_word(words[i].as_py(), self.ranks)], np.int32)))
        n = np.zeros(len(words), np.int64)
        for own, ids in found:
            n[own] = ids.shape[1]
        bounds = np.concatenate([[0], np.cumsum(n)])
        flat = np.empty(bounds[-1], np.int32)
        for own, ids in found:
            flat[bounds[own][:, None] + np.arange(ids.shape[1])] = ids
        return flat, bounds

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words``, each distinct one encoded once, and the bounds of each word's own; a null has none."""
        each = words.dictionary_encode()
        flat, bounds = self.distinct(each.dictionary)
        # Nulls are a last word without ids.
        index = each.indices.fill_null(len(each.dictionary)).to_numpy()
        start, n = bounds[index], np.diff(bounds, append=bounds[-1])[index]
        ends = np.concatenate([[0], np.cumsum(n)])
        return flat[np.arange(ends[-1]) + np.repeat(start - ends[:-1], n)], ends


def _slices(lists: pa.Array) -> Iterator[slice]:
    """Rows with some ``WORDS`` words together, whole rows only."""
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + WORDS, side="right")))
        yield slice(start, end)
        start = end


def _bounds(lists: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def encode_distinct(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of its column ``text``.

    It needs no tables beforehand, for callers that want nothing but the ids.
    """
    split = docs.withColumn("ids", _words(F.col(text))).drop(text)
    kept = [c for c in split.columns if c != "ids"]
    encoder = WordEncoder(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch.column("ids")):
                rows = batch.slice(part.start, part.stop - part.start)
                words = rows.column("ids")
                ids, ends = encoder(words.flatten())
                lists = pa.ListArray.from_arrays(pa.array(ends[_bounds(words)], pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), lists], [*kept, "ids"])

    return split.select(*kept, "ids").mapInArrow(run, StructType([*split.select(kept).schema, StructField("ids", ArrayType(IntegerType()))]))


def encode(docs: DataFrame, ranks: dict[bytes, int], frequent: Column) -> DataFrame:
    """``docs`` with ``ids``, those of its column ``text``; ``frequent`` are the ids of some words."""
    encoder = WordEncoder(ranks)

    @F.arrow_udf("array<array<int>>")
    def fold(rare: pa.Array) -> pa.Array:
        parts = []
        for part in _slices(rare):
            words = rare[part]
            ids, ends = encoder(words.flatten())
            inner = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            parts.append(pa.ListArray.from_arrays(pa.array(_bounds(words), pa.int32()), inner))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.list_(pa.int32())))

    split = docs.withColumn("words", _words(F.col("text")))
    split = split.withColumn("known", _let(frequent, lambda t: F.transform("words", lambda word: _found(t, word))))
    # Words and their ids keep their places, so that no text is searched for its own words.
    rare = F.transform("words", lambda word, i: F.when(F.get("known", i).isNull(), word))
    ids = F.flatten(F.transform("known", lambda ids, i: F.coalesce(ids, F.get("folded", i))))
    return split.withColumn("folded", fold(rare)).withColumn("ids", ids).drop("words", "known", "folded")


def _joined(ids: Column, pieces: list[str]) -> Column:
    """The bytes that each id has in ``pieces``, joined as hexadecimal text in time proportional to their length."""
    return _let(_literal(pieces, "array<string>"), lambda table: F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ids stand for."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    return _joined(ids, pieces)


def id_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Ids as little-endian unsigned 32-bit integers."""
    return _joined(ids, [i.to_bytes(4, "little").hex() for i in range(max(ranks.values()) + 1)])


def round_trip(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, and checksums of the ids and of the bytes they decode to, for every row."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    ids = F.col("ids")
    return encode(docs, ranks, frequent_words(docs, ranks)).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(id_bytes(ids, ranks), 256).alias("ids_sha256"),
        F.sha2(decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def given_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Ranks from the folder ``tokenizer_dir``, by default the one that the environment variable ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def documents_encoded(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again.

    ``tokenizer_dir`` holds the rank file; by default it is what the environment
    variable ``TOKENIZER_DIR`` names.
    """
    return round_trip(read_table(spark, base_dir, "documents"), given_ranks(tokenizer_dir))
