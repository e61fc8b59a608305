"""How much of their beginnings conversations share: a prefix trie with totals per node."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.llm.arrow import arrow_schema
from gantry.llm.conversations import turn_digests
from gantry.llm.parentheses import BalancedParentheses
from gantry.session import broadcast_if_small, new_run_dir

#: Ids per block, in which the conversations of one path are gathered before they meet.
ID_BLOCK = 4096
#: Nodes of a shard, after which a task starts the next one, and the most paths that the last shard merges.
SHARD_NODES, LAST_PATHS = 200_000, 50_000
#: Fewest paths of a full shard. It hands on two, so that every round leaves fewer.
SHARD_PATHS = 8
NO_ID = np.iinfo(np.int64).max

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
CARRIED = "members:long, low:long, leaves:long, saved:long, children:long, ends:string"
FOUND = f"{NODE}, node_key binary, parent_key binary, path array<binary>, chars array<int>, carried array<struct<{CARRIED}>>"
NO_ENDS = hashlib.sha256().hexdigest()


class _Shard:
    """The trie of consecutive paths, written as parentheses while they arrive."""

    def __init__(self) -> None:
        self.opens = bytearray()
        self.parent, self.depth, self.chars, self.keys = [], [], [], []
        self.members, self.low, self.leaves, self.saved, self.children, self.ends = [], [], [], [], [], []
        self.path: list[bytes] = []
        self.paths = 0
        self.stack: list[int] = []
        self.first: tuple[list[bytes], list[int]] | None = None
        self.hasher = None

    def _open(self, name: bytes, chars: int) -> None:
        above = self.stack[-1] if self.stack else -1
        self.stack.append(len(self.parent))
        self.opens.append(1)
        self.parent.append(above)
        self.depth.append(len(self.stack) - 1)
        self.chars.append(chars)
        self.keys.append(hashlib.md5(self.keys[above] + name).digest() if above >= 0 else b"")
        for column, empty in ((self.members, 0), (self.low, NO_ID), (self.leaves, 0), (self.saved, 0), (self.children, 0), (self.ends, None)):
            column.append(empty)

    def _finish_ends(self) -> None:
        if self.hasher:
            self.ends[self.stack[-1]], self.hasher = self.hasher.hexdigest(), None

    def visit(self, path: list[bytes], chars: list[int]) -> None:
        """Make ``path`` the open one."""
        if not self.stack:
            self._open(b"", 0)
            self.first = path, chars
        elif path == self.path:
            return
        self._finish_ends()
        common = 0
        while common < min(len(path), len(self.path)) and path[common] == self.path[common]:
            common += 1
        self.opens += bytes(len(self.path) - common)
        del self.stack[common + 1 :]
        for name, size in zip(path[common:], chars[common:], strict=True):
            self._open(name, size)
        self.path = path
        self.paths += 1

    def end_here(self, members: int, low: int | None, ids: str) -> None:
        """Conversations that end with the open path; further ones may follow in order."""
        node = self.stack[-1]
        self.members[node] += members
        self.low[node] = min(self.low[node], NO_ID if low is None else low)
        if ids:
            if self.hasher:
                self.hasher.update(b",")
            else:
                self.hasher = hashlib.sha256()
            self.hasher.update(ids.encode())

    def carry(self, carried: list[dict]) -> None:
        """Add what other shards have counted below the nodes of the open path."""
        for node, more in zip(self.stack, carried, strict=True):
            for name in ("members", "leaves", "saved", "children"):
                getattr(self, name)[node] += more[name]
            self.low[node] = min(self.low[node], NO_ID if more["low"] is None else more["low"])
            self.ends[node] = self.ends[node] or more["ends"]

    def finish(self, whole: bool) -> list[dict]:
        """The nodes that no other shard can hold, and the two outermost paths with what is counted below them.

        ``whole``: there is no other shard, so all nodes are complete.
        """
        self._finish_ends()
        last_path, last_stack = self.path, list(self.stack)
        self.opens += bytes(len(self.stack))
        tree = BalancedParentheses(np.frombuffer(self.opens, np.uint8).astype(bool))
        start = np.flatnonzero(tree.opens)
        close = tree.find_close(start)
        end = np.arange(len(start)) + (close - start + 1) // 2
        parent, chars = np.array(self.parent), np.array(self.chars, np.int64)

        def below(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return total[end] - total[: len(end)]

        carried_children = np.array(self.children, np.int64)
        children = np.bincount(parent[1:], minlength=len(parent)) + carried_children
        members = below(np.array(self.members, np.int64))
        childless = tree.leaf_pairs(start, close) - below((np.diff(start, append=len(tree.opens)) > 1) & (carried_children > 0))
        leaves = childless + below(np.array(self.leaves, np.int64))
        own = (members - 1) * chars
        saved = below(own + np.array(self.saved, np.int64))
        low = self.low
        for node in range(len(low) - 1, 0, -1):
            low[parent[node]] = min(low[parent[node]], low[node])

        outer = np.zeros(len(parent), bool)
        spines = []
        if not whole:
            paths = [(*self.first, list(range(len(self.first[0]) + 1)))]
            if last_path != self.first[0]:
                paths.append((last_path, [self.chars[i] for i in last_stack[1:]], last_stack))
            for _, _, nodes in paths:
                outer[nodes] = True
            inner = [(x.copy(), x) for x in (members, leaves, saved, children)]
            inner[1][0][outer] -= (children[outer] == 0)
            inner[2][0][outer] -= own[outer]
            for node in np.flatnonzero(outer)[1:]:
                for rest, whole_sum in inner:
                    rest[parent[node]] -= 1 if whole_sum is children else whole_sum[node]
            written: set[int] = set()
            for path, sizes, nodes in paths:
                rows = []
                for node in nodes:
                    new = node not in written
                    written.add(node)
                    rows.append({
                        **{k: int(x[0][node]) if new else 0 for k, x in zip(("members", "leaves", "saved", "children"), inner, strict=True)},
                        "low": None if low[node] == NO_ID else low[node], "ends": self.ends[node]})
                spines.append({"path": path, "chars": sizes, "carried": rows})
        identity = [None if i == NO_ID else i for i in low]
        return spines + [
            {
                "conv_id": identity[i], "depth": self.depth[i], "parent_conv_id": identity[parent[i]] if i and not outer[parent[i]] else None,
                "n_convs": int(members[i]), "n_children": int(children[i]), "n_leaves": int(leaves[i]), "saved_tokens": int(saved[i]),
                "ends_sha256": self.ends[i] or NO_ENDS, "node_key": self.keys[i], "parent_key": self.keys[parent[i]] if i else None,
            }
            for i in np.flatnonzero(~outer).tolist()
        ]


def _build(whole: bool):
    schema = arrow_schema(FOUND)

    def written(shard: _Shard) -> Iterator[pa.RecordBatch]:
        rows = shard.finish(whole)
        for at in range(0, len(rows), 20_000):
            yield pa.RecordBatch.from_pylist(rows[at : at + 20_000], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            for row in batch.to_pylist():
                if not whole and len(shard.parent) >= SHARD_NODES and shard.paths >= SHARD_PATHS and row["path"] != shard.path:
                    yield from written(shard)
                    shard = _Shard()
                shard.visit(row["path"], row["chars"])
                if "carried" in row:
                    shard.carry(row["carried"])
                else:
                    shard.end_here(row["members"], row["low"], row["ids"])
        if shard.parent:
            yield from written(shard)

    return run


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations: a node of their prefix trie.

    ``conversations`` has ``conv_id`` and ``turns`` (see
    :func:`~gantry.llm.conversations.conversation_turns`); ``turns`` may be
    empty. A node stands for a sequence of turns, the root for none; its
    members are the conversations that begin with it. Columns: ``conv_id``
    (smallest member), ``depth`` (number of turns), ``parent_conv_id`` (that of
    the node one turn shorter; null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (characters saved in its subtree if each node's last text
    is stored once instead of once per member) and ``ends_sha256`` (digest of
    the ids of the conversations that end here, in order, joined by commas).
    Members without an id count, but are not listed. No conversations: no rows.

    Sorted by their turns, the conversations fall into shards of consecutive
    paths. Each shard is encoded as balanced parentheses, on which searches
    and running totals give every figure. Only nodes on the first and the last
    path of a shard can occur in others, too. These two paths go to another
    round with what was counted below them, until one shard holds the rest.
    """
    spark, run_dir = conversations.sparkSession, new_run_dir(conversations.sparkSession, "conversation-trie")
    # A conversation of any number of copies becomes a row per block of ids before its copies meet.
    paths = (
        conversations.select("conv_id", turn_digests().alias("path"), F.transform("turns", lambda t: F.char_length(t["text"])).alias("chars"))
        .groupBy("path", "chars", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
        .agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("low"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ","))
        .repartitionByRange("path").sortWithinPartitions("path", "block")
    )
    paths.mapInArrow(_build(whole=False), FOUND).write.parquet(f"{run_dir}/0")
    level = 0
    while True:
        spines = spark.read.parquet(f"{run_dir}/{level}").filter("path is not null").select("path", "chars", "carried")
        level += 1
        parts = -(-spines.count() // LAST_PATHS) or 1
        last = parts == 1
        dealt = (spines.repartition(1) if last else spines.repartitionByRange(parts, "path")).sortWithinPartitions("path")
        dealt.mapInArrow(_build(last), FOUND).write.parquet(f"{run_dir}/{level}")
        if last:
            break
    nodes = [spark.read.parquet(f"{run_dir}/{i}").filter("path is null") for i in range(level + 1)]
    merged = nodes[1]
    for more in nodes[2:]:
        merged = merged.unionByName(more)
    above = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("above_id"))
    return nodes[0].unionByName(merged).join(broadcast_if_small(above), "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
