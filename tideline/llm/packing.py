"""Best-fit packing of documents into training sequences of several lengths.

Every document takes its tokens, as the byte-pair encoder gives them, and one
end mark. Documents longer than the longest sequence are cut before the last
word that does not fit; a longer word is cut between characters. Pieces are placed
longest first, each into the sequence that it leaves the least room in. When
none has room, a new one is opened, of the length that costs the least for each
token it can be expected to hold: long sequences cost more for attention, short
ones more for what every sequence costs. In the end each sequence shrinks to
the shortest permitted length that holds its contents.

Documents are dealt at random into shards of bounded size, which are packed
apart; each loses at most a few unfilled sequences. Documents with null or
blank text have nothing to pack. Repeated rows are packed each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import read_table

from . import byte_pairs

CAPACITIES = (1024, 2048, 4096, 8192)
SHARD_BYTES = 8_000_000


def training_cost(capacity: int) -> float:
    """Relative cost of one sequence: its tokens, its attention, and a fixed part."""
    return capacity * (1 + capacity / 32_768) + 64


def pack(sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = training_cost) -> tuple[list[list[int]], list[int]]:
    """Items of each bin and the capacity of each bin; no size may exceed the largest capacity."""
    capacities = sorted(capacities)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    # Summed sizes of the items from each place on: what can still fill a bin.
    to_come = np.append(np.cumsum([sizes[i] for i in reversed(order)])[::-1], 0).tolist() if order else [0]
    bins: list[list[int]] = []
    room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for place, item in enumerate(order):
        size = sizes[item]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            left = rooms[at]
            own = room[left].pop()
            if not room[left]:
                del room[left], rooms[at]
        else:
            fit = [c for c in capacities if c >= size]
            left = min(fit, key=lambda c: (cost(c) / (size + min(c - size, to_come[place + 1])), c))
            own = len(bins)
            bins.append([])
        bins[own].append(item)
        left -= size
        if left:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append(own)
    return bins, [next(c for c in capacities if c >= sum(sizes[i] for i in own)) for own in bins]


_PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.int64()), ("text", pa.string()), ("ids", pa.list_(pa.int32()))])


def cuts(ids: np.ndarray, longest: int, word: np.ndarray, character: np.ndarray) -> list[int]:
    """Where pieces of at most ``longest`` tokens end; the last one has room for the end mark.

    ``word`` and ``character`` tell for each token id whether it starts one.
    """
    out, at = [], 0
    while len(ids) - at >= longest:
        end = at + longest
        if end < len(ids):
            for starts in (word, character):
                fit = np.flatnonzero(starts[ids[at + 1 : end + 1]])
                if len(fit):
                    end = at + 1 + int(fit[-1])
                    break
        out.append(end)
        at = end
    return [*out, len(ids)]


def _shard(capacities: Sequence[int], ranks: dict[bytes, int]):
    longest = max(capacities)

    def run(table: pa.Table) -> pa.Table:
        content = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            content[rank] = token
        word = np.array([token[:1].isspace() for token in content])
        character = np.array([not 0x80 <= (token or b" ")[0] < 0xC0 for token in content])
        pieces, sizes = [], []
        for batch in table.select(["doc_id", "ids"]).to_batches():
            for doc, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, at = own.values.to_numpy(), 0
                ends = cuts(ids, longest, word, character)
                for end in ends:
                    text = b"".join([content[i] for i in ids[at:end].tolist()]).decode("utf-8", "replace")
                    sizes.append(end - at)
                    pieces.append({"doc_id": doc, "start": at, "text": text, "ids": ids[at:end]})
                    at = end
                sizes[-1] += 1
        for piece, size in zip(pieces, sizes):
            piece["tokens"] = size
        bins, capacity = pack(sizes, capacities)
        shard = table.column("shard")[0].as_py()
        return pa.table(
            {
                "shard": pa.array([shard] * len(bins), pa.int64()),
                "sequence": pa.array(range(len(bins)), pa.int64()),
                "capacity": pa.array(capacity, pa.int32()),
                "used": pa.array([sum(sizes[i] for i in own) for own in bins], pa.int32()),
                "pieces": pa.array([[pieces[i] for i in own] for own in bins], pa.list_(_PIECE)),
            }
        )

    return run


def packed(
    docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text", capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """One row per sequence: ``shard``, ``sequence`` within it, ``capacity``, ``used`` tokens, and its ``pieces``.

    A piece has its ``doc_id``, the token it starts at, the number of its ``tokens`` with
    the end mark, its ``text``, and its token ``ids`` without the end mark. ``ranks`` are
    those of the byte-pair encoder.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // SHARD_BYTES + 1
    # The text's length takes part, so that rows without an id are spread as well.
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(shards)))
    encoded = byte_pairs.encode_distinct(dealt.where(F.col("text").rlike(r"[^ \t-\r]")), ranks)
    return encoded.groupBy("shard").applyInArrow(
        _shard(capacities, ranks),
        "shard long, sequence long, capacity int, used int, pieces array<struct<doc_id: long, start: long, tokens: long, text: string, ids: array<int>>>",
    )


def documents_packed(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table as training sequences, in tokens of the rank file in ``tokenizer_dir``."""
    return packed(read_table(spark, base_dir, "documents"), byte_pairs.given_ranks(tokenizer_dir))
