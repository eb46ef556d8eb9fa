"""The prefix tree of conversations: which turns a cache could share.

Every conversation becomes a path, a string with a fixed-length step for each
turn, so that common first turns are common prefixes. Paths are sorted over the
cluster. Two neighbours join at the depth up to which they agree. Within a block
of rows these joins are made in descending depth with a union-find: each merge
of two components makes, or adds a child to, the branching node at that depth,
and the turns above a component down to the next merge are a chain of nodes with
the same members.

A node can have members in other blocks only if it lies on the first or the last
path of its block. Blocks name such open nodes by a hash of their prefix, and
their counts are added up by that name. What two neighbouring blocks both counted
along the prefix that they share is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once
from gamelens.llm.words import words_of

# A step has 32 characters for a turn's hash and 8 for its number of words.
STEP = 40
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = ("node_key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string, first_end long, "
               "first_path string, last_path string")
NODE_COLUMNS = [field.split()[0] for field in NODE_SCHEMA.split(", ")]


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, steps``: the turns of each conversation in order, as steps.

    Turns with the same number are ordered by their hash, a null number comes
    first, and a null role or text is empty. Rows without an id are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn_hash = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.concat(turn_hash, F.lpad(F.lower(F.hex(F.size(words_of(text)).cast("bigint"))), 8, "0"))
    return (conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", step.alias("step"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "step")))["step"].alias("steps")))


def with_shared_openings(paths: DataFrame, family: int = 20, longest: int = 4) -> DataFrame:
    """Conversations whose first turns are those of their family's first one.

    The first ``crc32(conv_id) % longest`` turns of a conversation are replaced
    by those of ``conv_id - conv_id % family`` (fewer, if it has fewer).
    """
    opening = (paths.where(F.col("conv_id") % family == 0)
               .select(F.col("conv_id").alias("family_id"), F.slice("steps", 1, longest - 1).alias("opening")))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % longest).cast("int")
    return (paths.join(opening, F.col("conv_id") - F.col("conv_id") % family == F.col("family_id"), "left")
            .select("conv_id", F.concat(F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), taken),
                                        F.slice("steps", taken + 1, F.size("steps"))).alias("steps")))


def shared_turns(a: str, b: str) -> int:
    """How many first turns two paths have in common."""
    turns, most = 0, min(len(a), len(b)) // STEP
    while turns < most and a.startswith(b[turns * STEP:(turns + 1) * STEP], turns * STEP):
        turns += 1
    return turns


def words_at(path: str, depth: int) -> int:
    """The number of words in the turn that leads to ``depth`` (none to the root)."""
    return int(path[depth * STEP - 8:depth * STEP], 16) if depth else 0


def prefix_keys(path: str) -> list[str]:
    """A hash of every prefix, from the root to the whole path."""
    running = hashlib.md5()
    keys = [running.hexdigest()]
    for first in range(0, len(path), STEP):
        running.update(path[first:first + STEP].encode())
        keys.append(running.hexdigest())
    return keys


class BlockForest:
    """The nodes of one block of sorted paths, each with the ids that end there."""

    def __init__(self, paths: list[str], ends: list[list[int]]):
        self.paths, self.ends = paths, ends
        self.rows: list[dict] = []
        self.above = list(range(len(paths)))
        # The top node of each component; a path of its own is a leaf so far.
        self.top = [len(path) // STEP for path in paths]
        self.members = [len(ids) for ids in ends]
        self.smallest = [ids[0] for ids in ends]
        self.last = list(range(len(paths)))
        self.children, self.leaves, self.saved = ([0] * len(paths) for _ in range(3))
        self.below: list[list[dict]] = [[] for _ in paths]
        self.keys = {0: prefix_keys(paths[0]), len(paths) - 1: prefix_keys(paths[-1])}

    def component(self, path: int) -> int:
        """The first path of a path's component."""
        while self.above[path] != path:
            self.above[path] = self.above[self.above[path]]
            path = self.above[path]
        return path

    def finish(self, part: int, depth: int) -> dict:
        """Write a component's nodes from its top up to ``depth``; returns the last one."""
        keys = self.keys.get(part) if part == 0 else self.keys.get(self.last[part])
        path, top = self.paths[part], self.top[part]
        for at in range(top, depth - 1, -1):
            self.saved[part] += (self.members[part] - 1) * words_at(path, at)
            node = {"conv_id": self.smallest[part], "depth": at, "n_convs": self.members[part],
                    "n_children": self.children[part] if at == top else 1, "n_leaves": self.leaves[part] or 1,
                    "saved_tokens": self.saved[part]}
            ends = self.ends[part] if at == top == len(path) // STEP else []
            text = ",".join(map(str, ends))
            if keys:
                node |= {"node_key": keys[at], "parent_key": keys[at - 1] if at else None}
                node |= {"ends": text, "first_end": ends[0]} if ends else {}
            else:
                node["ends_sha256"] = hashlib.sha256(text.encode()).hexdigest()
            for child in self.below[part]:
                child |= {"parent_key": keys[at]} if keys else {"parent_conv_id": self.smallest[part]}
            self.below[part] = [node]
            self.rows.append(node)
        return node

    def join(self, path: int, depth: int) -> None:
        """Merge the components of a path and the next one at a branching node."""
        left, right = self.component(path), path + 1
        if self.top[left] > depth:
            child = self.finish(left, depth + 1)
            self.top[left], self.children[left], self.leaves[left], self.below[left] = depth, 1, child["n_leaves"], [child]
        child = self.finish(right, depth + 1)
        self.above[right], self.last[left] = left, self.last[right]
        self.members[left] += self.members[right]
        self.smallest[left] = min(self.smallest[left], self.smallest[right])
        self.children[left] += 1
        self.leaves[left] += child["n_leaves"]
        self.saved[left] += self.saved[right]
        self.below[left].append(child)

    def nodes(self) -> list[dict]:
        """All nodes of the block, from the deepest joins to the root."""
        joins = [shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:])]
        for path in sorted(range(len(joins)), key=lambda path: -joins[path]):
            self.join(path, joins[path])
        self.finish(0, 0)
        return self.rows


def _rows(rows: list[dict]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array([row.get(name) for row in rows], types[field.split()[1]])
         for name, field in zip(NODE_COLUMNS, NODE_SCHEMA.split(", "))], NODE_COLUMNS)


def _block_nodes(block_rows: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), block_rows):
                paths: list[str] = []
                ends: list[list[int]] = []
                block = batch.slice(first, block_rows)
                for path, conv_id in zip(block["path"].to_pylist(), block["conv_id"].to_pylist()):
                    if not paths or paths[-1] != path:
                        paths.append(path)
                        ends.append([])
                    ends[-1].append(conv_id)
                border = {"first_path": paths[0], "last_path": paths[-1], "conv_id": ends[0][0]}
                yield _rows([*BlockForest(paths, ends).nodes(), border])
    return build


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each border between two blocks, what both counted, to be taken off."""
    for batch in batches:
        rows = []
        for last, following in zip(batch["last_path"].to_pylist(), batch["following"].to_pylist()):
            shared, saved = shared_turns(last, following), 0
            keys = prefix_keys(following[:shared * STEP])
            for depth in range(shared, -1, -1):
                saved += words_at(following, depth)
                rows.append({"node_key": keys[depth], "depth": depth, "n_convs": 0, "n_children": -(depth < shared),
                             "n_leaves": -(shared * STEP == len(last)), "saved_tokens": saved})
        yield _rows(rows)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of all ids that end at a node, from their parts in order."""
    key, running = None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([key]), pa.array([running.hexdigest()])], ["node_key", "ends_sha256"])
    for batch in batches:
        for node_key, ends in zip(batch["node_key"], batch["ends"]):
            if node_key.as_py() == key:
                running.update(b",")
            else:
                if running:
                    yield done()
                key, running = node_key.as_py(), hashlib.sha256()
            running.update(ends.as_py().encode())
    if running:
        yield done()


def prefix_trie(paths: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """One row for each distinct run of first turns.

    ``paths`` has ``conv_id, steps`` (see :func:`conversation_paths`). Returns
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` and
    ``saved_tokens`` over the subtree, and ``ends_sha256``, the hash of the ids
    that end at the node. Equal conversations share a node. Without
    conversations there is no node, not even a root.
    """
    ordered = (paths.select("conv_id", F.array_join("steps", "").alias("path"))
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    found = write_once(ordered.mapInArrow(_block_nodes(block_rows), NODE_SCHEMA), "trie-blocks")
    # One row for each block of conversations, so this order needs no partitions.
    borders = (found.where("first_path IS NOT NULL")
               .select("last_path", F.lead("first_path").over(Window.orderBy("first_path", "conv_id")).alias("following"))
               .where("following IS NOT NULL"))
    nodes = found.where("depth IS NOT NULL")
    on_border = nodes.where("node_key IS NOT NULL")
    ends = (on_border.where("ends IS NOT NULL").select("node_key", "first_end", "ends")
            .repartition("node_key").sortWithinPartitions("node_key", "first_end")
            .mapInArrow(_hash_ends, "node_key string, ends_sha256 string"))
    merged = write_once(
        on_border.unionByName(borders.mapInArrow(_counted_twice, NODE_SCHEMA)).groupBy("node_key")
        .agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
             *(F.sum(name).alias(name) for name in COUNTS))
        .join(ends, "node_key", "left").fillna(hashlib.sha256().hexdigest(), "ends_sha256"), "trie-borders")
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("border_parent"))
    return (nodes.where("node_key IS NULL").unionByName(merged, allowMissingColumns=True).join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "border_parent").alias("parent_conv_id"),
                    *COUNTS, "ends_sha256"))
