"""The prefix trie of conversations: which ones begin alike, and how far.

Each turn becomes a fixed-width digest, so a conversation is a string of digests, its
path.  Among sorted paths, the longest common prefixes of neighbours describe the whole
trie.  Union-find joins neighbours in descending order of that length: whenever two
components meet, the place where they part is a branching node.

Every task does that for a range of paths.  Nodes on the way to its first or last path
may go on in the next range, all others are finished.  The unfinished ones, a few for each
task, are contracted: what hangs below them is summed up.  They are sorted paths again,
and the same step joins them across the ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import shuffle_partitions, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Characters of a turn's digest.
WIDTH = 32
#: Conversation ids that one row of ``endings`` lists lie within such a range.
IDS_AT_ONCE = 100_000

#: Characters of paths in one range.
PATHS_AT_ONCE = 1 << 24

NODE = {
    "conv_id": "long", "top": "int", "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_below": "long",
    "words": "array<long>", "end_id": "long", "parent_conv_id": "long", "parent_key": "string", "key": "string", "path": "string",
}
KINDS = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
NOBODY = 2**63 - 1


def paths(conversations: DataFrame) -> DataFrame:
    """conv_id, path and words (a count for each turn) of each conversation.

    ``conversations`` has conv_id and turns, an array of structs with role and text in
    their order.  A null role or text is empty; null turns are none.
    """
    turns = F.coalesce("turns", F.filter("turns", lambda t: F.lit(False)), F.array().cast(conversations.schema["turns"].dataType))
    role, text = (lambda t, c=c: F.coalesce(t[c].cast("string"), F.lit("")) for c in ("role", "text"))
    digest = lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.array_join(F.transform(turns, digest), "").alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(WORD)).cast("long")).alias("words"),
    )


def endings(found: DataFrame) -> DataFrame:
    """The conversations with the same path, in rows of bounded size.

    Returns path, words, part (ascending with the ids), conv_id (the smallest), n and ids,
    their ascending decimal ids, comma-joined.
    """
    part = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")
    return found.groupBy("path", part).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("words").alias("words"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )


@dataclass(slots=True)
class _Node:
    """A place in the trie: the first ``depth`` turns of ``path``."""

    path: str
    words: list[int]  # of each turn of the path
    depth: int
    first: int  # of the sorted paths, the range that passes here
    last: int
    conv_id: int = NOBODY
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0  # by all nodes below
    end_id: int | None = None  # smallest conversation that ends here
    parent: _Node | None = None

    @property
    def key(self) -> str:
        return hashlib.md5(self.path[: self.depth * WIDTH].encode()).hexdigest()

    def take(self, child: _Node) -> None:
        """Count what hangs below a child."""
        self.n += child.n
        self.conv_id = min(self.conv_id, child.conv_id)
        self.children += 1
        self.leaves += child.leaves or 1
        self.saved += child.saved + (child.n - 1) * sum(child.words[self.depth : child.depth])

    def row(self, top: int, whole: bool = False) -> tuple:
        """The node with the turns that lead to it from depth ``top``.  ``words`` has, for each
        of them, the words from there on; the root stands for an empty turn."""
        words = self.words[top : self.depth] if top >= 0 else [0]
        words = words if whole else list(accumulate(reversed(words)))[::-1]
        known = self.parent.conv_id if self.parent else None
        path = self.path[: self.depth * WIDTH] if whole else None
        return self.conv_id, top, self.n, self.children, self.leaves, self.saved, words, self.end_id, known, None, None, path


def _shared_turns(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a.startswith(b[: middle * WIDTH]) else (low, middle - 1)
    return low


def join_neighbours(leaves: list[_Node]) -> list[_Node]:
    """All nodes of the trie over nodes with distinct, ascending paths, parents set."""
    nodes, above, group = list(leaves), list(leaves), list(range(len(leaves)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    shared = [_shared_turns(a.path, b.path) for a, b in zip(leaves, leaves[1:])]
    # Of equal lengths the leftmost comes first, so the right one of two components never reaches up to where they part.
    for i in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
        left, right = find(i), find(i + 1)
        upper, lower = above[left], above[right]
        if upper.depth > shared[i]:
            upper.parent = _Node(upper.path, upper.words, shared[i], upper.first, upper.last)
            upper.parent.take(upper)
            upper = upper.parent
            nodes.append(upper)
        lower.parent = upper
        upper.take(lower)
        upper.last = lower.last
        group[right], above[left] = left, upper
    return nodes


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, KINDS[k]) for c, k in zip(zip(*rows), NODE.values())], list(NODE))


def _join_range(leaves: list[_Node]) -> pa.RecordBatch:
    """Finished nodes, and contracted ones (with a path) that other ranges may share."""
    own = {id(n): (n.conv_id, n.n) for n in leaves}
    nodes, end = join_neighbours(leaves), len(leaves) - 1
    open_ = {id(n): _Node(n.path, n.words, n.depth, 0, 0, *own.get(id(n), (NOBODY, 0)), end_id=n.end_id) for n in nodes if n.first == 0 or n.last == end}
    rows = []
    for node in nodes:
        if id(node) not in open_:
            above, row = open_.get(id(node.parent)), node.row(node.parent.depth)
            if above:
                above.take(node)
                row = (*row[:8], None, above.key, *row[10:])
            rows.append(row)
    return _batch(rows + [n.row(0, whole=True) for n in open_.values() if n.n])


def _ranges(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[pa.RecordBatch]:
    leaves, size = [], 0
    for batch in batches:
        for path, words, conv_id, n in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "conv_id", "n"))):
            leaves.append(_Node(path, words, len(words), len(leaves), len(leaves), conv_id, n, end_id=conv_id))
            size += len(path) + WIDTH
            if size >= at_once:
                yield _join_range(leaves)
                leaves, size = [], 0
    if leaves:
        yield _join_range(leaves)


def _across_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    leaves = []
    for batch in batches:
        for r in batch.to_pylist():
            at = len(leaves)
            leaves.append(_Node(r["path"], r["words"], len(r["words"]), at, at, r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_below"], r["end_id"]))
    if not leaves:
        return
    nodes = join_neighbours(leaves)
    top = next(n for n in nodes if n.parent is None)
    if top.depth:
        top.parent = _Node("", [], 0, 0, 0)
        top.parent.take(top)
        nodes.append(top.parent)
    rows = [n.row(n.parent.depth if n.parent else -1) for n in nodes]
    yield _batch([(*r[:10], n.key, None) for r, n in zip(rows, nodes)])


def prefix_trie(ends: DataFrame, at_once: int = PATHS_AT_ONCE) -> DataFrame:
    """The trie over all paths of :func:`endings`, a row for each chain of nodes.

    A chain is a node that ends a conversation or has several children, with the nodes
    above it that have one child and end nothing.  Returns conv_id (the smallest
    conversation that passes), top (depth above the chain, -1 for the root), n_convs,
    n_children and n_leaves, saved_below (see :func:`prefixes`), words (for each node of the chain,
    those from its last turn to the chain's end), end_id (smallest conversation that ends
    with the chain, if any) and parent_conv_id.  No conversations, no rows.  ``at_once``
    characters of paths make a range.
    """
    spark = ends.sparkSession
    leaves = ends.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.first("words").alias("words"))
    ranges = leaves.repartitionByRange(shuffle_partitions(spark), "path").sortWithinPartitions("path")
    shape = ", ".join(f"{n} {k}" for n, k in NODE.items())
    found = stored(ranges.mapInArrow(lambda rows: _ranges(rows, at_once), shape))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_below")]
    # Ranges are many rows each, so their ends fit in one task.
    shared = found.where("path is not null").groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums, F.first("words").alias("words"), F.min("end_id").alias("end_id"))
    joined = stored(shared.repartition(1).sortWithinPartitions("path").mapInArrow(_across_ranges, shape))
    names = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    finished = found.where("path is null").join(names, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return finished.drop("_parent").unionByName(joined).drop("parent_key", "key", "path")


def prefixes(trie: DataFrame) -> DataFrame:
    """Every node of a trie: each distinct beginning of conversations, the empty one included.

    Returns conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    (words that needn't be processed again if each node of the subtree is processed once)
    and, where conversations end, the trie's further columns; elsewhere these are null.
    """
    known = ["conv_id", "top", "n_convs", "n_children", "n_leaves", "saved_below", "words", "parent_conv_id"]
    rows = trie.select("*", F.posexplode("words").alias("_at", "_words"))
    ends = F.col("_at") == F.size("words") - 1
    return rows.select(
        "conv_id",
        (F.col("top") + 1 + F.col("_at")).cast("long").alias("depth"),
        F.when(F.col("_at") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(ends, F.col("n_children")).otherwise(1).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_below") + (F.col("n_convs") - 1) * F.col("_words")).alias("saved_tokens"),
        *[F.when(ends, F.col(c)).alias(c) for c in trie.columns if c not in known],
    )


def ids_sha256(ends: DataFrame) -> DataFrame:
    """end_id, the smallest conversation of each path, and the digest of all its ids.

    A digest is sequential, so one task reads a path's ids, but a row of them at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, end_id, digest = None, None, None
        for batch in batches:
            done = []
            for at, conv_id, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "ids"))):
                if at == path:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((end_id, digest.hexdigest()))
                path, end_id, digest = at, conv_id, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"end_id": pa.array([e for e, _ in done], pa.int64()), "ids_sha256": pa.array([d for _, d in done], pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"end_id": pa.array([end_id], pa.int64()), "ids_sha256": [digest.hexdigest()]})

    rows = ends.select(F.md5("path").alias("path"), "part", "conv_id", "ids")
    return rows.repartition("path").sortWithinPartitions("path", "part").mapInArrow(run, "end_id long, ids_sha256 string")
