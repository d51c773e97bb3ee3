"""Prefix trie of conversations: what could be reused if shared beginnings were processed once.

Every distinct beginning of a conversation is a node.  Totals of subtrees are
found by time-forward processing: nodes are sorted by reverse level order,
deepest first, and each one sends its totals to its parent through a priority
queue that spills to disk.  A parent comes later in that order and takes out
all that its children sent.

The trie is cut so that many tasks can do this at once.  A node that more than
``1 / TOP`` of all turns pass through belongs to the top; there are fewer than
``TOP`` of those, whatever the input.  Each subtree hanging from the top is
worked off inside one shard.  The totals of the shards' roots are then added
up by parent and passed on in the same way through the top.

A node is known by a 128-bit hash of its turns, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirebook.session import new_workspace, shuffle_partitions

TOP = 1 << 16
QUEUED = 1 << 17
_IDS_A_PIECE = 1 << 14
_EMPTY = hashlib.sha256(b"").hexdigest()


class SpillingQueue:
    """A priority queue that holds at most ``limit`` items in memory; sorted runs of the others lie in temporary files."""

    def __init__(self, limit: int = QUEUED):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            run = tempfile.TemporaryFile()
            for x in sorted(self.heap):
                pickle.dump(x, run)
            run.seek(0)
            self.heap = []
            self._read(run)

    def _read(self, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def first(self) -> tuple | None:
        ends = [x for x in (self.heap and self.heap[0], self.runs and self.runs[0][0]) if x]
        return min(ends, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, run = heapq.heappop(self.runs)
            self._read(run)
            return item
        return heapq.heappop(self.heap)


_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_FOLDED = f"k1 bigint, k2 bigint, p1 bigint, p2 bigint, hangs boolean, {_NODE}"


def _fold(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes, which come deepest first.

    ``hangs`` marks nodes whose parent is not among these; a node brings the children, leaves and
    savings that it already has from elsewhere.
    """
    queue, out = SpillingQueue(limit), []

    def rows() -> pa.RecordBatch:
        types = {"boolean": pa.bool_(), "bigint": pa.int64()}
        fields = [x.split() for x in _FOLDED.split(", ")]
        columns = zip(*out) if out else [[]] * len(fields)
        batch = pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [f for f, _ in fields])
        out.clear()
        return batch

    names = ["depth", "k1", "k2", "p1", "p2", "hangs", "conv_id", "n_convs", "n_chars", "children", "leaves", "saved"]
    for batch in batches:
        for depth, k1, k2, p1, p2, hangs, conv, convs, chars, children, leaves, saved in zip(
                *(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in names)):
            saved += (convs - 1) * chars
            while (sent := queue.first()) and sent[:3] == (-depth, k1, k2):
                _, _, _, child = queue.pop()
                children, leaves, saved = children + 1, leaves + child[-2], saved + child[-1]
                out.append((*child[:4], False, *child[4:6], conv, *child[6:]))
            own = (k1, k2, p1, p2, conv, depth, convs, children, leaves or 1, saved)
            if hangs:
                out.append((*own[:4], True, *own[4:6], None, *own[6:]))
            else:
                queue.push((1 - depth, p1, p2, own))
            if len(out) >= 10_000:
                yield rows()
    yield rows()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversation ids of each node as comma-joined text, in pieces of bounded length."""
    node, ids = None, []
    for batch in batches:
        done = []
        for k1, k2, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (node != (k1, k2) or len(ids) == _IDS_A_PIECE):
                done.append((*node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = k1, k2
            ids.append(conv)
        yield _piece_rows(done)
    yield _piece_rows([(*node, ids[0], ",".join(map(str, ids)))] if ids else [])


def _piece_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], ["k1", "k2", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order."""
    node, sha = None, None
    for batch in batches:
        done = []
        for k1, k2, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (k1, k2):
                sha.update(b",")
            else:
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (k1, k2), hashlib.sha256()
            sha.update(ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*node, sha.hexdigest())] if node else [])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.string()])], ["e1", "e2", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, top: int = TOP, queued: int = QUEUED) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by ``turn``, null first; equal
    ones by their content, so repeated rows are turns of their own.  A null role or text counts as empty, and rows
    without a conv_id belong to no conversation.  ``conversations`` lists the conv_ids that exist where some have no
    turns; by default those with turns do.  Without conversations there are no nodes.

    * ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the node one turn shorter;
    * ``n_convs``, ``n_children`` and ``n_leaves`` count the conversations, the longer nodes next to it and the nodes
      in its subtree that nothing follows;
    * ``saved_tokens`` adds up, over the subtree, the characters that need not be processed again;
    * ``ends_sha256`` identifies the conversations that end at the node.
    """
    spark = turns.sparkSession
    ws = new_workspace(spark, "trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{ws}/{name}")
        return spark.read.parquet(f"{ws}/{name}")

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.char_length(text).cast("bigint").alias("n_chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beginnings = slim.withColumn("depth", F.row_number().over(order).cast("bigint")).select(
        "*", F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far).alias("k1"), F.bit_xor(F.xxhash64("b", "a", "depth")).over(so_far).alias("k2"),
        F.lead("a").over(order).isNull().alias("ends"))
    beginnings = stored(beginnings.select(
        "conv_id", "depth", "n_chars", "ends", "k1", "k2", *(F.lag(k, 1, 0).over(order).alias(p) for k, p in (("k1", "p1"), ("k2", "p2")))),
        "beginnings")
    ids = beginnings.where("depth = 1").select("conv_id") if conversations is None else stored(
        conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct(), "conversations")

    # The upper part: fewer than ``top`` nodes, because each of them holds more than its share of all rows.
    share = beginnings.count() // top + 1
    heavy = stored(beginnings.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share).select("k1", "k2"), "heavy")
    marked = beginnings.join(F.broadcast(heavy.withColumn("heavy", F.lit(True))), ["k1", "k2"], "left").withColumn("heavy", F.col("heavy").isNotNull())
    # Below the upper part all nodes of a subtree follow its first light node.
    light = F.when(~F.col("heavy"), F.struct("depth", "k1"))
    marked = marked.withColumn("root", F.min(light).over(Window.partitionBy("conv_id")))
    nodes = marked.groupBy("k1", "k2", "p1", "p2", "depth", "heavy").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_chars").alias("n_chars"),
        F.max("root.k1").alias("shard"), F.max(F.col("heavy") | (F.col("root.depth") == F.col("depth"))).alias("hangs"))
    nodes = stored(nodes, "nodes")
    nothing = [F.lit(0).cast("bigint").alias(c) for c in ("children", "leaves", "saved")]
    back = [F.desc("depth"), "k1", "k2"]
    lower = stored(nodes.where(~F.col("heavy")).repartition(shuffle_partitions(spark), "shard").select("*", *nothing).sortWithinPartitions(*back)
                   .mapInArrow(lambda b: _fold(b, queued), _FOLDED), "lower")

    sent = lower.where("hangs").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    zero = F.lit(0).cast("bigint")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in ("k1", "k2", "p1", "p2", "depth")), "conv_id", "n_convs", zero.alias("n_chars"), F.lit(True).alias("hangs"))
    upper = nodes.where("heavy").select("k1", "k2", "p1", "p2", "depth", "conv_id", "n_convs", "n_chars", F.lit(False).alias("hangs"))
    upper = upper.unionAll(root).join(sent, ["k1", "k2"], "left").fillna(0, ["children", "leaves", "saved"])
    upper = stored(upper.repartition(1).sortWithinPartitions(*back).mapInArrow(lambda b: _fold(b, queued), _FOLDED), "upper")  # fewer than ``top`` rows

    parents = upper.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("above"))
    hanging = lower.where("hangs").join(F.broadcast(parents), ["p1", "p2"]).withColumn("parent_conv_id", F.col("above"))
    columns = ["k1", "k2", *(c.split()[0] for c in _NODE.split(", "))]
    found = upper.select(*columns).unionAll(hanging.select(*columns)).unionAll(lower.where("NOT hangs").select(*columns))

    ends = beginnings.where("ends").select("k1", "k2", "conv_id")
    if conversations is not None:
        silent = ids.join(beginnings.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
        ends = ends.unionAll(silent.select(zero.alias("k1"), zero.alias("k2"), "conv_id"))
    # Many conversations may end at one node: many tasks join their ids, and one reads the joined pieces.
    n = shuffle_partitions(spark)
    pieces = ends.repartitionByRange(n, "k1", "k2", "conv_id").sortWithinPartitions("k1", "k2", "conv_id").mapInArrow(
        _pieces, "k1 bigint, k2 bigint, first bigint, ids string")
    digests = pieces.repartition(n, "k1", "k2").sortWithinPartitions("k1", "k2", "first").mapInArrow(
        _digests, "e1 bigint, e2 bigint, ends_sha256 string")
    same = (F.col("k1") == F.col("e1")) & (F.col("k2") == F.col("e2"))
    return found.join(digests, same, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"))
