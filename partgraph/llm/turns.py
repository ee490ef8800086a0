"""The tree of beginnings that conversations share.

Each distinct beginning of a conversation, down to its last turn, is a node; the
root is the empty beginning. A node tells how many conversations start with it,
how often they branch below it, and how many words need not be encoded again when
shared beginnings are kept.

The tree is found by peeling. Conversations are sorted by their turns, so that
those with a common beginning are neighbours. From the greatest depth upwards,
the conversations that end there join the nodes left from the depth below, equal
beginnings merge into one node, and the last turn is stripped. A block of
conversations is peeled by one task. Nodes at a block's edges may go on in the
next one; what is known of them is passed on and peeled again, in fewer and
fewer blocks, until one is left. So neither a hot first turn nor a long
conversation needs a task or a job of its own.

Turns are compared by a 128-bit digest of role and text. Copies of one
conversation are merged in a sorted stream of ids, in constant memory.

Defined results: a null role or text is an empty one; conversations without
turns belong to the root; repeated rows of a table are turns of their own; rows
without a conversation id are left out; an empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgraph.llm.text import words, written

# A turn in a path: 16 bytes of digest, then 4 for its number of words.
TURN = 20
# Conversations and bytes of paths in one block.
BLOCK_ROWS, BLOCK_BYTES = 20_000, 64 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()

# What is known of a node: its members that end there, and the finished nodes
# below it. Only unfinished nodes have a path.
NODE = (
    "path binary, key string, parent_key string, parent_conv_id long, depth long, conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def with_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): one row for each conversation of a table with a row for
    each turn, in order of ``turn``, then role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    return rows.agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn(
        "turns", F.transform("turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    )


def _path(turns: Column) -> Column:
    def named(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(digest, F.lpad(F.hex(F.size(words(text))), 8, "0"))

    return F.unhex(F.array_join(F.transform(turns, named), ""))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The distinct conversations of a stream sorted by path and id, as nodes
    of which nothing but their end is known."""
    current = None
    for batch in batches:
        for path, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if path != current:
                if current is not None:
                    yield current, first, count, 0, 0, 0, ends.hexdigest()
                current, first, count, ends = path, conv_id, 0, hashlib.sha256()
            ends.update(b",%d" % conv_id if count else b"%d" % conv_id)
            count += 1
    if current is not None:
        yield current, first, count, 0, 0, 0, ends.hexdigest()


def _unfinished(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in ("path", "conv_id", *SUMS, "ends_sha256")))


def _blocks(rows: Iterator[tuple], n_rows: int) -> Iterator[list[tuple]]:
    """Rows in lists of bounded size."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[0])
        if len(block) >= n_rows or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _common_turns(paths: list[bytes]) -> np.ndarray:
    """How many turns each path shares with the one before it."""
    shared = np.zeros(len(paths), np.int64)
    for row, (a, b) in enumerate(zip(paths, paths[1:]), 1):
        at, most = 0, min(len(a), len(b))
        while at < most and a[at : at + TURN] == b[at : at + TURN]:
            at += TURN
        shared[row] = at // TURN
    return shared


def _key(path: bytes) -> str:
    return hashlib.md5(path).hexdigest()


def peeled(block: list[tuple], whole: bool, keyed: bool) -> pa.RecordBatch:
    """The nodes of a block of sorted rows. Unless the block is the ``whole``
    tree, those at its edges stay unfinished. ``keyed`` nodes can be looked up."""
    paths, conv_ids, *sums, ends = zip(*block)
    state = {"conv_id": np.array(conv_ids)} | {name: np.array(values) for name, values in zip(SUMS, sums)}
    depths, shared = np.array([len(path) // TURN for path in paths]), _common_turns(paths)
    # How many turns each row shares with the first or the last one.
    edges = np.full(len(paths), -1)
    if not whole:
        with_first = np.minimum.accumulate(np.append(depths[:1], shared[1:]))
        with_last = np.minimum.accumulate(np.append(shared[1:], depths[-1:])[::-1])[::-1]
        edges = np.maximum(with_first, with_last)
    by_depth = np.argsort(depths, kind="stable")
    level = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))
    # ``row`` is a node's first row, ``ends`` the row with the digest of its ends,
    # ``number`` its place among all nodes found.
    fields = ("row", "ends", "number", *state)
    rest = {name: np.empty(0, np.int64) for name in fields}
    found: list[dict[str, np.ndarray]] = []
    parent_row, parent_conv_id, n_found = [], [], 0
    for depth in range(len(level) - 2, -1, -1):
        own = by_depth[level[depth] : level[depth + 1]]
        with_ends = np.array([row if ends[row] else -1 for row in own.tolist()], np.int64)
        ended = {name: values[own] for name, values in state.items()} | {"row": own, "ends": with_ends, "number": np.full(len(own), -1)}
        here = {name: np.concatenate([rest[name], ended[name]]) for name in fields}
        if len(own):
            order = np.argsort(here["row"], kind="stable")
            here = {name: values[order] for name, values in here.items()}
        if not len(here["row"]):
            continue
        new = shared[here["row"]] < depth
        new[0] = True
        first = np.flatnonzero(new)
        nodes = {name: np.add.reduceat(here[name], first) for name in SUMS}
        nodes |= {"conv_id": np.minimum.reduceat(here["conv_id"], first), "ends": np.maximum.reduceat(here["ends"], first)}
        nodes |= {"row": here["row"][first], "depth": np.full(len(first), depth)}
        done = edges[nodes["row"]] < depth
        nodes["open"] = ~done
        # The nodes stripped of their last turn learn whose children they are.
        stripped = here["number"] >= 0
        parent = (np.cumsum(new) - 1)[stripped]
        parent_row.append((here["number"][stripped], np.where(done[parent], -1, nodes["row"][parent])))
        parent_conv_id.append((here["number"][stripped], nodes["conv_id"][parent]))
        if depth:
            n_words = np.array([int.from_bytes(paths[row][depth * TURN - 4 : depth * TURN]) for row in nodes["row"].tolist()])
            nodes["saved_tokens"] += done * (nodes["n_convs"] - 1) * n_words
        nodes["n_leaves"] += done & (nodes["n_children"] == 0)
        found.append(nodes)
        rest = {name: values[done] for name, values in nodes.items() if name in fields}
        n_rest = len(rest["row"])
        rest |= {"n_children": np.ones(n_rest, np.int64), "ends": np.full(n_rest, -1), "number": n_found + np.flatnonzero(done)}
        n_found += len(first)
    nodes = {name: np.concatenate([one[name] for one in found]) for name in found[0]}
    waits_for, parents = np.full(n_found, -1), np.full(n_found, -1)
    for numbers, rows in parent_row:
        waits_for[numbers] = rows
    known = np.zeros(n_found, bool)
    for numbers, ids in parent_conv_id:
        parents[numbers], known[numbers] = ids, True
    rows, depths = nodes["row"].tolist(), nodes["depth"].tolist()
    own_paths = [paths[row][: depth * TURN] for row, depth in zip(rows, depths)]
    return pa.RecordBatch.from_arrays([
        pa.array([path if is_open else None for path, is_open in zip(own_paths, nodes["open"])], pa.binary()),
        pa.array(map(_key, own_paths) if keyed else [None] * n_found, pa.string()),
        pa.array([_key(paths[row][: (depth - 1) * TURN]) if row >= 0 else None for row, depth in zip(waits_for.tolist(), depths)], pa.string()),
        pa.array(parents, mask=~known | (waits_for >= 0)),
        *(pa.array(nodes[name]) for name in ("depth", "conv_id", *SUMS)),
        pa.array([ends[row] if row >= 0 else None for row in nodes["ends"].tolist()], pa.string()),
    ], names=[field.split()[0] for field in NODE.split(", ")])


def _peeled(rows: DataFrame, read: Callable, n_rows: int, whole: bool, keyed: bool) -> DataFrame:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in [list(read(batches))] if whole else _blocks(read(batches), n_rows):
            yield peeled(block, whole, keyed)

    return written(rows.mapInArrow(blocks, NODE), "conversation-nodes")


def conversation_tree(conversations: DataFrame, n_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per node of the tree of ``conversations``, which have a
    ``conv_id`` and ``turns``, an array of (role, text).

    Nodes are named by ``depth`` and ``conv_id``, the smallest id of their
    members. ``n_convs`` counts the members, ``n_children`` the ways to go on,
    ``n_leaves`` the childless nodes of the subtree. ``saved_tokens`` counts the
    words of the subtree's turns that members share with others.
    ``ends_sha256`` is a digest of the ids of the conversations that end here.
    The first blocks have ``n_rows`` distinct conversations at most."""
    named = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), _path(F.col("turns")).alias("path"))
    paths = written(named, "conversation-paths")
    nodes = _peeled(paths.repartitionByRange("path").sortWithinPartitions("path", "conv_id"), _distinct, n_rows, False, False)
    rounds = [nodes.filter("path IS NULL")]
    while n_open := (unfinished := nodes.filter("path IS NOT NULL")).count():
        # Wider blocks have fewer edges, so each round leaves less.
        n_rows *= 2
        whole = n_open <= n_rows
        rows = unfinished.coalesce(1) if whole else unfinished.repartitionByRange(-(-n_open // n_rows), "path")
        nodes = _peeled(rows.sortWithinPartitions("path", "conv_id"), _unfinished, n_rows, whole, True)
        rounds.append(nodes.filter("path IS NULL"))
    found = reduce(DataFrame.unionByName, rounds)
    # Nodes whose parent was finished in a later round look it up.
    later = reduce(DataFrame.unionByName, rounds[1:] or rounds).select(F.col("key").alias("parent_key"), F.col("conv_id").alias("later"))
    waiting = found.filter("parent_key IS NOT NULL").join(later, "parent_key").withColumn("parent_conv_id", F.col("later"))
    return found.filter("parent_key IS NULL").unionByName(waiting.drop("later")).select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )
