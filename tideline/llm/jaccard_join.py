"""Join of documents whose word 4-grams are alike, by a grouped prefix join.

Two documents link when the Jaccard similarity of their sets of word 4-grams
reaches a threshold. The sets are put in one common order, rare 4-grams first;
two sets can only link if their prefixes in that order share a 4-gram. Sets
that are equal are one node, and nodes with the same prefix and size are one
group, which stands for its members in the index. Group pairs that meet in the
index are expanded into members, filtered by a bound on their difference, and
what is left is compared in full.

What is returned are the classes of linked documents, so pairs inside a class
that is already known need no comparison. Members are first compared with the
few that look nearest to them; after that only pairs of different classes are
left, and every one of those that can link is compared. No link between
different classes is lost, and a crowd of near copies is not written out pair
by pair.

Documents with null or blank text have an empty set and link with nothing.
Repeated rows are copies. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import read_table

from . import tokens
from .components import components
from .storage import Scratch, stored

WORDS = 4
PERCENT = 85
NARROW = 300
"""Sets beyond this size fill the 512 parities and are told apart by wider ones."""
NEAREST = 2
"""How many of the most alike members of other classes each member is first compared with."""
ROUNDS = 2
"""Rounds of such comparisons before all that is left is compared."""
BLOCK = 1024
"""Members of one side of a comparison block."""
COUNTED = 400_000
"""Shingles that a task counts together; those that it sees no more than twice are not frequent."""
MARKED = 100_000
"""4-grams kept in the list of frequent ones; it only orders the sets, so its length never changes a result."""

_PARITY = [f"parity{i}" for i in range(8)]


def _sets(batch: pa.RecordBatch, column: str, k: int):
    for rows, data, offsets in tokens.chunks(batch, column):
        word = tokens.words(data, offsets)
        grams, row = tokens.distinct(*tokens.shingles(word.hash, word.bounds, k))
        yield rows, grams, row, np.searchsorted(row, np.arange(len(offsets)))


def _keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each row's whole set; 0 for an empty one."""
    n = np.diff(bounds)
    out = np.zeros(len(n), dtype=np.uint64)
    full = n > 0
    if full.any():
        sums = np.add.reduceat(tokens.mix(grams ^ np.uint64(0x5BF03635)), bounds[:-1][full])
        out[full] = tokens.mix(sums + n[full].astype(np.uint64))
    return out


def _wide_parity(grams: np.ndarray) -> bytes:
    """Parities of a large set over about as many bits as it has members."""
    size = 1 << (len(grams) - 1).bit_length()
    return np.packbits(np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def _differ(one: bytes, two: bytes) -> int:
    """A lower bound on the shingles that only one of two sets has. The wider parities are folded to the other's width."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)), key=len)
    if len(b) > len(a):
        b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(a ^ b).sum())


def _frequent(docs: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, ascending, and a rough count of each, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, grams, _, _ in _sets(batch, "text", k):
                held.append(grams)
                size += len(grams)
                if size >= COUNTED:
                    yield often(held)
                    held, size = [], 0
        if held:
            yield often(held)

    def often(held: list[np.ndarray]) -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(gram[n > 2].view(np.int64)), pa.array(n[n > 2])], ["gram", "n"])

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(MARKED).collect()
    gram = np.array([r.gram for r in top], dtype=np.int64).view(np.uint64)
    order = np.argsort(gram)
    return gram[order], np.array([r.n for r in top], dtype=np.int64)[order]


def _sketches(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Per document: size and key of its set, its prefix, and the parity of its shingles over 512 bits."""
    common, weight = _frequent(docs, k)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grams, row, bounds in _sets(batch, "text", k):
                n = np.diff(bounds)
                rank = np.zeros(len(grams), dtype=np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                    rank = np.where(common[at] == grams, weight[at], 0)
                ordered = grams[np.lexsort((grams, rank, row))]
                size = np.where(n > 0, n - (-(-percent * n // 100)) + 1, 0)
                ends = np.cumsum(size)
                take = np.arange(ends[-1]) - np.repeat(ends - size, size) + np.repeat(bounds[:-1], size)
                parity = np.zeros((8, len(n)), dtype=np.uint64)
                full = n > 0
                if full.any():
                    bit = np.uint64(1) << (grams & np.uint64(63))
                    word = (grams >> np.uint64(6)) & np.uint64(7)
                    for j in range(8):
                        parity[j, full] = np.bitwise_xor.reduceat(np.where(word == j, bit, np.uint64(0)), bounds[:-1][full])
                wide = [_wide_parity(grams[a:b]) if b - a > NARROW else None for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.record_batch(
                    [
                        rows.column(0),
                        rows.column(2),
                        pa.array(n),
                        pa.array(_keys(grams, bounds).view(np.int64), mask=~full),
                        tokens.lists(ordered[take], np.concatenate([[0], ends])),
                        pa.array(wide, pa.binary()),
                        *(pa.array(p.view(np.int64)) for p in parity),
                    ],
                    ["doc_id", "text_hash", "n", "key", "prefix", "wide", *_PARITY],
                )

    schema = "doc_id long, text_hash long, n long, key long, prefix array<long>, wide binary, " + ", ".join(f"{w} long" for w in _PARITY)
    return docs.mapInArrow(sketch, schema)


def _groups(nodes: DataFrame) -> DataFrame:
    """Every prefix shingle under which a group can meet another, or its members each other.

    ``gram``, ``group``, the shingle's place ``at`` in the prefix, and the one ``before`` it.
    """
    groups = nodes.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.min("prefix").alias("prefix"))
    steps = F.transform("prefix", lambda gram, at: F.struct(gram.alias("gram"), F.get("prefix", at - 1).alias("before")))
    index = groups.select("group", "members", F.posexplode(steps).alias("at", "step")).select("group", "members", "at", "step.*")
    shared = index.groupBy("gram").agg(F.count(F.lit(1)).alias("groups"), F.max("members").alias("most")).where("groups > 1 or most > 1")
    return index.join(shared, "gram").where("groups > 1 or (members > 1 and at = 0)").select("gram", "group", "at", "before")


def _near(postings: DataFrame, percent: int, nearest: int | None) -> DataFrame:
    """Pairs of nodes of different classes that share a prefix shingle and may link.

    A pair is told by the first shingle that both sets have in the common order:
    all others that they share come later in both, so their places bound how many
    there can be. Under later shingles most pairs are left out by that bound, and
    those that also share the shingle before have met there.

    With ``nearest``, only that many of the most alike partners of each node.
    """
    sizes = postings.groupBy("gram").agg(
        F.count(F.lit(1)).alias("m"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    blocks = F.ceil(F.col("m") / BLOCK).cast("int")
    # A frequent shingle's nodes are dealt into blocks, and each pair of blocks is compared apart:
    # a node of block b stands in the pairs (b, other) and (other, b), i <= j.
    placed = (
        postings.join(sizes.where("low < high").select("gram", "m"), "gram")
        .withColumn("own", F.pmod(F.xxhash64("key"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("gram", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "key", "component", "n", (F.col("n") - F.col("at")).alias("left"), "before", *_PARITY)
    )

    def pairs(i, j, own, key, part, n, left, before, bits):
        a = np.flatnonzero(own == i[0])
        b = a if i[0] == j[0] else np.flatnonzero(own != i[0])
        if not len(a) or not len(b):
            return None
        small, large = np.minimum(n[a][:, None], n[b][None, :]), np.maximum(n[a][:, None], n[b][None, :])
        total = small + large
        other = (part[a][:, None] != part[b][None, :]) & (before[a][:, None] != before[b][None, :]) & (100 * small >= percent * large)
        other &= (100 + percent) * np.minimum(left[a][:, None], left[b][None, :]) >= percent * total
        if not other.any():
            return None
        differ = np.zeros(other.shape, dtype=np.int64)
        for w in range(8):
            differ += np.bitwise_count(bits[w][a][:, None] ^ bits[w][b][None, :])
        # Sets that link differ in at most (1 - t) / (1 + t) of their summed sizes, and in no fewer shingles than parities.
        may = other & (differ * (100 + percent) <= (100 - percent) * total)
        if nearest is not None and min(may.shape) > nearest:
            share = np.where(may, differ / total, np.inf)
            keep = np.zeros_like(may)
            for axis in (0, 1):
                best = np.argpartition(share, nearest - 1, axis=axis).take(range(nearest), axis=axis)
                np.put_along_axis(keep, best, True, axis=axis)
            may &= keep
        x, y = np.nonzero(may)
        return (key[a[x]], key[b[y]]) if len(x) else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in range(batch.num_columns)]
            now = now if rest is None else [np.concatenate(c) for c in zip(rest, now)]
            edges = np.flatnonzero((now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1]) | (now[2][1:] != now[2][:-1])) + 1
            yield from found(now, np.concatenate([[0], edges]))
            rest = [c[edges[-1] :] for c in now] if len(edges) else now
        if rest is not None:
            yield from found(rest, np.array([0, len(rest[0])]))

    def found(columns, bounds):
        out = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                own = [c[start:end] for c in columns]
                if (pair := pairs(*own[1:9], [w.view(np.uint64) for w in own[9:]])) is not None:
                    out.append(pair)
        if out:
            x, y = (np.concatenate(c) for c in zip(*out))
            both = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)]), axis=1)
            yield pa.record_batch([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    cells = placed.repartition("gram", "i", "j").sortWithinPartitions("gram", "i", "j")
    return cells.mapInArrow(compare, "a long, b long").distinct()


def _close(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that wide parities do not rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column(2).to_numpy()
            sides = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())
            apart = np.array([_differ(x, y) if x and y else 0 for x, y in sides], dtype=np.int64)
            yield batch.filter(pa.array(apart * (100 + percent) <= (100 - percent) * total)).select(["a", "b"])

    one = nodes.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("wide").alias("x"))
    two = nodes.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("wide").alias("y"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "x", "y")
    return both.mapInArrow(run, "a long, b long")


def _whole_sets(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """``key`` and ``grams`` of the sets in ``pairs``, from their documents' texts.

    The ids of these documents are stored first, so Spark knows how few they are before
    it plans the join. While it finds them small enough to broadcast, no text is shuffled.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grams, _, bounds in _sets(batch, "text", k):
                yield pa.record_batch([pa.array(_keys(grams, bounds).view(np.int64)), tokens.lists(grams, bounds)], ["key", "grams"])

    ends = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    wanted = scratch.stored(nodes.join(ends, "key").select(F.col("first").alias("doc_id")))
    return docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(sets, "key long, grams array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, k: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs whose whole sets reach the threshold."""
    held = scratch.stored(_whole_sets(pairs, docs, nodes, k, scratch).dropDuplicates(["key"]))
    one = held.select(F.col("key").alias("a"), F.col("grams").alias("x"))
    two = held.select(F.col("key").alias("b"), F.col("grams").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "a").join(two, "b").where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def jaccard_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id``, ``text_hash`` (Spark's ``xxhash64``), ``n_shingles`` and ``component_id`` for every document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. A document without an id takes part in no link and has no class.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    scratch = Scratch(docs.sparkSession, "jaccard-join")
    sketches = scratch.stored(_sketches(docs, k, percent))
    nodes = (
        sketches.where("key is not null and doc_id is not null")
        .groupBy("key", "n")
        .agg(F.min("doc_id").alias("first"), F.min("prefix").alias("prefix"), F.min("wide").alias("wide"), *(F.min(w).alias(w) for w in _PARITY))
        .withColumn("group", F.xxhash64("n", "prefix"))
    )
    nodes = scratch.stored(nodes)
    # Nothing stands before a first shingle; the set's own key there equals no other's.
    postings = scratch.stored(
        _groups(nodes).join(nodes.drop("prefix", "first", "wide"), "group")
        .select("gram", "at", F.coalesce("before", "key").alias("before"), "key", "n", *_PARITY)
    )
    links, classes = None, None
    for nearest in [NEAREST] * ROUNDS + [None]:
        known = postings.withColumn("component", F.col("key"))
        if classes is not None:
            known = (
                postings.join(classes.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("component", F.coalesce("component", "key"))
            )
        pairs = scratch.stored(_close(_near(known, percent, nearest), nodes, percent))
        found = scratch.stored(_linked(pairs, docs, nodes, k, percent, scratch))
        if links is not None and found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        classes = scratch.stored(components(links))
    of_node = nodes.select("key", "first").join(classes.withColumnRenamed("node", "key"), "key", "left")
    of_node = of_node.withColumn("component", F.coalesce("component", "key"))
    least = of_node.groupBy("component").agg(F.min("first").alias("component_id"))
    named = of_node.join(least, "component").select("key", "component_id")
    result = (
        sketches.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "key")
        .join(named, "key", "left")
        .select("doc_id", "text_hash", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )
    result = stored(result, "jaccard-classes")
    scratch.discard()
    return result


def documents_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of alike texts over the whole ``documents`` table."""
    return jaccard_classes(read_table(spark, base_dir, "documents")).drop("text_hash")
