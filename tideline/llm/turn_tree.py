"""Shared beginnings of conversations, as a tree that is measured along its Euler tour.

Every distinct beginning of a conversation, a sequence of turns, is a node; the
empty one is the root. A node tells how many conversations begin with it, and what
a trainer saves in its subtree by reading each turn once for all of them.

The tour enters and leaves each node once, so it is a list of two arcs per node.
What lies between the two is the subtree, and sums over it are differences of sums
along the tour. The arcs are ranked by contraction: round by round, those with a
lower random value than both neighbours leave the list, and the arc before takes
over what they carry, until the rest fits one task; then they return in reverse
order. No step needs the children of a node, or a subtree, in one place.

Conversations without an id are left out. A null role or text is empty, and a null
turn comes first. Turns of one number stand in the order of their hashes; repeated
rows are turns of their own. Beginnings are told apart by 128 bits of hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import Scratch, stored

ARCS_AT_ONCE = 1 << 16
"""Arcs that one task ranks by itself, at most."""
SIBLINGS = 1 << 12
"""Range of node numbers whose siblings are put in order by one task."""
ENDS = 1 << 8
"""Range of conversation ids that one piece of a list of ids covers."""

KEY = ["depth", "a", "b"]
CARRIED = ["arcs", "leaves", "saved"]


def beginnings(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row per conversation and ``depth``: the beginning's hashes ``a`` and ``b``, those without its last turn, and whether it is whole."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), text, role).alias("y"),
        F.length(text).cast("long").alias("chars"),
    )
    known = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select(F.col("conv_id").cast("long")))
    # The empty beginning of each conversation sorts before its turns.
    empty = known.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        *[F.lit(None).cast("long").alias(c) for c in ("x", "y")], F.lit(0).cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("x").isNotNull(), F.asc_nulls_first("turn"), "x", "y")
    placed = turns.unionByName(empty).select(
        "conv_id", "x", "y", "chars",
        (F.row_number().over(order) - 1).alias("depth"), F.lead("conv_id").over(order).isNull().alias("ends"),
    )
    # A turn's hash depends on its place, so a beginning is the exclusive or of its turns' hashes.
    last = [F.when(F.col("depth") > 0, F.xxhash64("depth", *c)).otherwise(F.lit(0)).alias(n) for n, c in (("la", "xy"), ("lb", "yx"))]
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("conv_id", "depth", "chars", "ends", *last).select(
        "*", F.bit_xor("la").over(path).alias("a"), F.bit_xor("lb").over(path).alias("b")
    )
    return summed.select(
        "conv_id", *KEY, "chars", "ends", F.col("a").bitwiseXOR(F.col("la")).alias("above_a"), F.col("b").bitwiseXOR(F.col("lb")).alias("above_b")
    )


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the number of the node above, of the siblings before and after, and of the first and last child."""
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b")]
    block = F.floor(F.col("node") / SIBLINGS).alias("block")
    child = nodes.where("depth > 0").select("node", block, *above)
    # A node may have any number of children, so they are put in order range by range.
    ranges = child.groupBy(*KEY, "block").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n"))
    along = Window.partitionBy(*KEY).orderBy("block")
    ranges = ranges.select("*", F.lag("high").over(along).alias("earlier"), F.lead("low").over(along).alias("later"))
    ranges = ranges.join(nodes.select(*KEY, F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), KEY)
    within = Window.partitionBy("parent", "block").orderBy("node")
    siblings = child.join(ranges.select(*KEY, "block", "parent", "parent_conv_id", "earlier", "later"), [*KEY, "block"]).select(
        "node", "parent", "parent_conv_id",
        F.coalesce(F.lag("node").over(within), "earlier").alias("before"),
        F.coalesce(F.lead("node").over(within), "later").alias("after"),
    )
    children = ranges.groupBy(F.col("parent").alias("node")).agg(
        F.min("low").alias("first"), F.max("high").alias("last"), F.sum("n").alias("n_children")
    )
    return nodes.join(siblings, "node", "left").join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs: entering node ``n`` is arc ``2n``, leaving it ``2n + 1``. Entering carries what the node adds to sums."""
    def enter(node: str) -> Column:
        return F.col(node) * 2

    def leave(node: str) -> Column:
        return F.col(node) * 2 + 1

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    arcs = [
        F.struct(enter("node").alias("arc"), F.coalesce(leave("before"), enter("parent")).alias("prev"),
                 F.coalesce(enter("first"), leave("node")).alias("next"), one.alias("arcs"),
                 (F.col("n_children") == 0).cast("long").alias("leaves"), F.col("saving").alias("saved")),
        F.struct(leave("node").alias("arc"), F.coalesce(leave("last"), enter("node")).alias("prev"),
                 F.coalesce(enter("after"), leave("parent")).alias("next"), one.alias("arcs"), none.alias("leaves"), none.alias("saved")),
    ]
    return nodes.select(F.inline(F.array(*arcs)))


def _leaves_now(turn: int) -> Column:
    """Whether an arc leaves the list in this round: its random value is lower than those of both neighbours."""
    own, prev, next_ = (F.xxhash64(F.lit(turn), c) for c in ("arc", "prev", "next"))
    return F.coalesce(F.col("prev").isNotNull() & F.col("next").isNotNull() & (own < prev) & (own < next_), F.lit(False))


def _contracted(arcs: DataFrame, turn: int) -> DataFrame:
    gone, nothing = arcs.where(_leaves_now(turn)), F.lit(None).cast("long")
    stay = arcs.where(~_leaves_now(turn)).select("*", nothing.alias("new_prev"), nothing.alias("new_next"))
    to_prev = gone.select(F.col("prev").alias("arc"), nothing.alias("prev"), nothing.alias("next"), *CARRIED, nothing.alias("new_prev"), F.col("next").alias("new_next"))
    to_next = gone.select(F.col("next").alias("arc"), nothing.alias("prev"), nothing.alias("next"), *[F.lit(0).cast("long").alias(c) for c in CARRIED], F.col("prev").alias("new_prev"), nothing.alias("new_next"))
    return stay.unionByName(to_prev).unionByName(to_next).groupBy("arc").agg(
        F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"),
        F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
        *[F.sum(c).alias(c) for c in CARRIED],
    )


def _ranked_at_once(table: pa.Table) -> pa.Table:
    """Sums from each arc to the end of the list, by pointer jumping."""
    arc = table.column("arc").to_numpy()
    order = np.argsort(arc)
    following = table.column("next").fill_null(-1).to_numpy()
    end = len(arc)
    at = np.where(following < 0, end, order[np.minimum(np.searchsorted(arc, following, sorter=order), end - 1)])
    at = np.append(at, end)
    sums = np.stack([np.append(table.column(c).to_numpy(), 0) for c in CARRIED])
    while (at != end).any():
        sums = sums + sums[:, at]
        at = at[at]
    return pa.table([table.column("arc"), *map(pa.array, sums[:, :end])], ["arc", *CARRIED])


def list_sums(arcs: DataFrame, scratch: Scratch, at_once: int = ARCS_AT_ONCE) -> DataFrame:
    """For each arc of one linked list, the sums of what is carried from it to the end."""
    rounds = [scratch.stored(arcs)]
    while rounds[-1].count() > at_once:
        rounds.append(scratch.stored(_contracted(rounds[-1], len(rounds))))
    schema = ", ".join(f"{c} long" for c in ["arc", *CARRIED])
    known = scratch.stored(rounds[-1].groupBy(F.lit("list")).applyInArrow(_ranked_at_once, schema))
    for turn in range(len(rounds) - 1, 0, -1):
        after = known.select(F.col("arc").alias("next"), *[F.col(c).alias(f"{c}_after") for c in CARRIED])
        back = rounds[turn - 1].where(_leaves_now(turn)).join(after, "next")
        known = known.union(scratch.stored(back.select("arc", *[(F.col(c) + F.col(f"{c}_after")).alias(c) for c in CARRIED])))
    return known


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from pieces that come in order, however many there are."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def shared_beginnings(conversations: DataFrame, ids: DataFrame | None = None, at_once: int = ARCS_AT_ONCE) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``ids`` may name conversations without turns, which only begin with the root.
    A node is named by ``conv_id``, the least conversation that begins with it, and
    ``depth``, its turns; ``parent_conv_id`` names the node above. ``n_convs``
    conversations begin with it; ``n_children`` nodes are one turn longer;
    ``n_leaves`` nodes of its subtree have no children. ``saved_tokens`` counts the
    characters of last turns in its subtree that need no second reading.
    ``ends_sha256`` is a checksum of the ids of the conversations that end here,
    ascending and joined by commas. ``entered`` and ``left`` are the places of its
    arcs in the tour: a node is in the subtree of another if its places lie between
    the other's. No conversations give no rows.
    """
    scratch = Scratch(conversations.sparkSession, "turn-tree")
    try:
        begun = scratch.stored(beginnings(conversations, ids))
        nodes = begun.groupBy(*KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            *[F.first(c).alias(c) for c in ("chars", "above_a", "above_b")],
        )
        saving = (F.col("n_convs") - 1) * F.col("chars")
        nodes = scratch.stored(nodes.select(F.monotonically_increasing_id().alias("node"), "*", saving.alias("saving")))
        related = scratch.stored(_with_relatives(nodes))
        sums = list_sums(_tour(related), scratch, at_once)
        entering = F.col("arc") % 2 == 0
        spans = sums.groupBy(F.shiftright("arc", 1).alias("node")).agg(
            *[F.sum(F.when(entering, F.col(c)).otherwise(-F.col(c))).alias(c) for c in CARRIED[1:]],
            *[F.max(F.when(where, F.col("arcs"))).alias(n) for n, where in (("from_enter", entering), ("from_leave", ~entering))],
        )
        pieces = begun.where("ends").groupBy(*KEY, F.floor(F.col("conv_id") / ENDS).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        pieces = pieces.join(nodes.select(*KEY, "node"), KEY).select("node", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
        ends = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(_digests, "node long, ends_sha256 string")
        arcs = 2 * nodes.count()
        result = related.join(spans, "node").join(ends, "node", "left").select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
            (arcs - F.col("from_enter")).alias("entered"), (arcs - F.col("from_leave")).alias("left"),
        )
        return stored(result, "shared-beginnings")
    finally:
        scratch.discard()
