"""Trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Every turn becomes a 64-bit id, so a conversation is a short row of numbers.
Spark deals the rows out in ranges of their order.  A task works on blocks of
them: the ids form a matrix padded to the longest row, and once it is sorted
each column shows where the nodes of one depth begin, which is all that is
needed to add them up.  Only nodes on a block's first and last row can go on in
another block; these few are recombined by the same computation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.llm.mixing import word_count
from popflow.llm.text import mix
from popflow.sources.staging import staged

BLOCK_CELLS = 1 << 21  # turns, padding included, of the conversations that are worked on at once
PIECE_IDS = 1000  # conversations in one piece of a long list of ids
PAD, NONE = np.iinfo(np.int64).min, np.iinfo(np.int64).max
NO_IDS = hashlib.sha256().hexdigest()

# A finished node; ``block`` and ``key`` point to its parent if that is on an outer path of the block.
NODE = pa.schema([(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "block", "key")] + [("ends_sha256", pa.string())])
# By depth along an outer path: its turns and their words, and of its nodes the
# members, the least of them, and what hangs below inside the block.
PATH = ("turns", "words", "members", "first", "children", "leaves", "saved")
FOUND = pa.schema([*NODE, ("ids", pa.string()), *((c, pa.list_(pa.int64())) for c in PATH)])


def turn_sequences(turns: DataFrame) -> DataFrame:
    """A row for each conversation of ``turns`` (``conv_id, turn, role, text``): its turns as ids and sizes.

    Returns ``conv_id, turns``, the latter an array of ``id, words``.  Turns go
    by ``turn`` (null first), then role and text; null roles and texts are
    empty.  Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    sized = F.struct("turn", "role", "text", F.greatest(F.xxhash64("role", "text"), F.lit(PAD + 1)).alias("id"), word_count(F.col("text")).alias("words"))
    ordered = F.sort_array(F.collect_list(sized))
    return said.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))


@dataclass
class Rows:
    """Sorted sequences, one per row, with values for each depth from 0 (the root) to their length."""

    turns: np.ndarray  # rows x longest, padded
    length: np.ndarray
    words: np.ndarray  # this and those below: rows x (longest + 1)
    members: np.ndarray
    first: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray


@dataclass
class Nodes:
    """The nodes of one depth, in the order of their first rows."""

    row: np.ndarray
    members: np.ndarray
    first: np.ndarray
    parent: np.ndarray  # place among the nodes of the depth before
    children: np.ndarray
    leaves: np.ndarray = None
    saved: np.ndarray = None


def _sum_up(rows: Rows) -> tuple[list[Nodes], np.ndarray, np.ndarray, np.ndarray]:
    """Nodes by depth; and by row and depth: where nodes begin, and the leaves and savings that begin there."""
    depths = range(rows.turns.shape[1] + 1)
    begins = np.ones((len(rows.turns), len(depths)), dtype=bool)
    begins[1:, 0] = False
    begins[1:, 1:] = np.logical_or.accumulate(rows.turns[1:] != rows.turns[:-1], axis=1)
    begins &= np.array(depths) <= rows.length[:, None]
    starts = [np.flatnonzero(begins[:, d]) for d in depths]
    below = rows.children.copy()
    below[:, :-1] += begins[:, 1:]
    leaves, saved, nodes = rows.leaves.copy(), rows.saved.copy(), []
    for d, at in zip(depths, starts):
        parent = np.searchsorted(starts[d - 1], at, side="right") - 1 if d else at
        nodes.append(Nodes(at, np.add.reduceat(rows.members[:, d], at), np.minimum.reduceat(rows.first[:, d], at), parent, np.add.reduceat(below[:, d], at)))
        leaves[at, d] += nodes[d].children == 0
        saved[at, d] += (nodes[d].members - 1) * rows.words[at, d]
    for name, own in (("leaves", leaves), ("saved", saved)):
        deeper = np.cumsum(own[:, ::-1], axis=1)[:, ::-1]
        for d, at in zip(depths, starts):
            setattr(nodes[d], name, np.add.reduceat(deeper[:, d], at))
    return nodes, begins, leaves, saved


def _prefix_keys(turns: np.ndarray) -> np.ndarray:
    """A 64-bit key for each prefix of each row, the empty one included."""
    keys = np.zeros((len(turns), turns.shape[1] + 1), dtype=np.uint64)
    for d in range(turns.shape[1]):
        keys[:, d + 1] = mix(keys[:, d] * np.uint64(0x9E3779B97F4A7C15) + turns[:, d].view(np.uint64) + np.uint64(d + 1))
    return keys.view(np.int64)


def _matrix(lists: pa.ListArray, width: int, fill: int = 0) -> np.ndarray:
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), width), fill, dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _batch(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    """``n`` rows of ``schema``; columns not given are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _node_columns(nodes: Nodes, parents: Nodes | None, depth: int, own: np.ndarray) -> dict:
    above = {"parent_conv_id": parents.first[nodes.parent[own]]} if parents else {}
    return {"depth": np.full(own.sum(), depth), "conv_id": nodes.first[own], "n_convs": nodes.members[own], "n_children": nodes.children[own], "n_leaves": nodes.leaves[own], "saved_tokens": nodes.saved[own], **above}


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _count_block(conv_ids: np.ndarray, turns: pa.ListArray, words: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a block; ids that end on its two outer paths; and these paths."""
    length = np.diff(turns.offsets.to_numpy())
    width = int(length.max())
    matrix = _matrix(turns, width, PAD)
    order = np.lexsort((conv_ids, *matrix.T[::-1]))
    conv_ids, length = conv_ids[order], length[order]
    inside = np.arange(width + 1) <= length[:, None]
    none = np.zeros(inside.shape, dtype=np.int64)
    rows = Rows(matrix[order], length, np.insert(_matrix(words, width), 0, 0, axis=1)[order], inside.astype(np.int64), np.where(inside, conv_ids[:, None], NONE), none, none, none)
    nodes, begins, leaves, saved = _sum_up(rows)
    keys = _prefix_keys(rows.turns)
    # How far each row runs along the first and the last one.
    along = [np.minimum(np.minimum(length, length[r]), np.logical_and.accumulate(rows.turns == rows.turns[r], axis=1).sum(axis=1)) for r in (0, -1)]
    outer = np.maximum(*along)
    block = int(keys[0, -1] ^ np.int64(conv_ids[0]))  # no other block begins with this conversation

    ends = {}
    last = np.ones(len(conv_ids), dtype=bool)
    last[:-1] = begins[1:, 1:].any(axis=1) | (length[1:] != length[:-1])
    stops = np.flatnonzero(last) + 1
    for a, b in zip(np.concatenate([[0], stops[:-1]]).tolist(), stops.tolist()):
        if length[a] > outer[a]:
            ends[a] = hashlib.sha256(_joined(conv_ids[a:b]).encode()).hexdigest()
        else:
            pieces = [conv_ids[i : min(i + PIECE_IDS, b)] for i in range(a, b, PIECE_IDS)]
            yield _batch(FOUND, len(pieces), key=[keys[a, length[a]]] * len(pieces), conv_id=[p[0] for p in pieces], ids=[_joined(p) for p in pieces])

    for d in range(1, width + 1):
        own = d > outer[nodes[d].row]
        if own.any():
            at = nodes[d].row[own]
            ended = [ends.get(r, NO_IDS) if n == d else NO_IDS for r, n in zip(at.tolist(), length[at].tolist())]
            closed = d - 1 > outer[at]  # else the parent may have a lesser member in another block
            yield _batch(FOUND, len(at), **_node_columns(nodes[d], nodes[d - 1], d, own), ends_sha256=ended, block=pa.array(np.full(len(at), block), mask=closed), key=pa.array(keys[at, d - 1], mask=closed))

    # Whatever hangs below the outer paths is added to the deepest of their nodes above it.
    beyond = np.arange(width + 1) > outer[:, None]
    next_depth = np.arange(width + 1) == outer[:, None] + 1
    hanging = np.stack([np.where(where, x, 0).sum(axis=1) for where, x in ((next_depth, begins), (beyond, leaves), (beyond, saved))])
    paths = {name: [] for name in PATH}
    for row, mine in ((0, along[0] >= along[1]), (len(length) - 1, along[0] < along[1])):
        size = int(length[row]) + 1
        sums = np.zeros((size, 3), dtype=np.int64)
        np.add.at(sums, outer[mine], hanging[:, mine].T)
        place = [np.searchsorted(nodes[d].row, row, side="right") - 1 for d in range(size)]
        members = np.array([nodes[d].members[k] for d, k in enumerate(place)])
        if row:
            members[: along[0][row] + 1] = 0  # counted on the first path
        for name, values in zip(PATH, (rows.turns[row, : size - 1], rows.words[row, :size], members, [nodes[d].first[k] for d, k in enumerate(place)], *sums.T)):
            paths[name].append(values)
        if len(length) == 1:
            break
    yield _batch(FOUND, len(paths["turns"]), block=[block] * len(paths["turns"]), **paths)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        conv_ids, turns = batch.column("conv_id").to_numpy(), batch.column("turns")
        sizes, begin = np.diff(turns.offsets.to_numpy()), 0
        while begin < len(conv_ids):
            cells = np.maximum.accumulate(sizes[begin:]) * np.arange(1, len(sizes) - begin + 1)
            stop = begin + max(1, int(np.searchsorted(cells, BLOCK_CELLS, side="right")))
            part = turns.slice(begin, stop - begin)
            lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes[begin:stop])]), pa.int32()), part.flatten().field(c)) for c in ("id", "words")]
            yield from _count_block(conv_ids[begin:stop], *lists)
            begin = stop


def _recombine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on outer paths of all blocks; and for each block the least members of those on its own paths."""
    given = list(batches)
    if not given:
        return
    paths = pa.Table.from_batches(given).combine_chunks()
    lists = {name: paths[name].chunk(0) for name in PATH}
    length = np.diff(lists["turns"].offsets.to_numpy())
    width = int(length.max())
    turns = _matrix(lists["turns"], width, PAD)
    order = np.lexsort((length, *turns.T[::-1]))
    rows = Rows(turns[order], length[order], *(_matrix(lists[name], width + 1, NONE if name == "first" else 0)[order] for name in PATH[1:]))
    nodes, begins, _, _ = _sum_up(rows)
    keys, blocks = _prefix_keys(rows.turns), paths["block"].to_numpy()[order]
    for d in range(width + 1):
        every = np.ones(len(nodes[d].row), dtype=bool)
        yield _batch(NODE, len(every), **_node_columns(nodes[d], nodes[d - 1] if d else None, d, every), key=keys[nodes[d].row, d])
        here = np.flatnonzero(rows.length >= d)
        place = np.searchsorted(nodes[d].row, here, side="right") - 1
        yield _batch(NODE, len(here), block=blocks[here], key=keys[here, d], conv_id=nodes[d].first[place])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, which come in order and piece by piece."""
    key, digest = None, None
    for batch in batches:
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k == key:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                yield pa.RecordBatch.from_pydict({"key": [key], "ended": [digest.hexdigest()]})
            key, digest = k, hashlib.sha256(ids.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ended": [digest.hexdigest()]})


def _ddl(schema: pa.Schema) -> str:
    types = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {types[f.type]}" for f in schema)


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """Every node of the trie of ``sequences`` (``conv_id, turns``, see :func:`turn_sequences`).

    A node is a distinct sequence of first turns, the empty one (the root)
    included; its members are the conversations that begin with it.  Returns

    * ``conv_id``, the least member, with ``depth`` a key of the node, and
      ``parent_conv_id``, that of the node one turn shorter (null for the root);
    * ``n_convs, n_children``: members, and nodes one turn longer;
    * ``n_leaves, saved_tokens``: childless nodes at or below it, and the words
      that need not be computed again there: those of each node's last turn
      times its members but one;
    * ``ends_sha256``: digest of the ids of the conversations that end here,
      ascending and joined by commas.

    Ids must be given once and not be null.  Conversations without turns end at
    the root; a table without conversations has no nodes.  Turns are told apart
    by a 64-bit hash.  The outer paths of all blocks, two for each, meet in one
    task.  So do the ids that end at one node, as pieces of a stream: a digest
    can't be computed in parallel.
    """
    ordered = sequences.select("conv_id", "turns").repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = staged(ordered.mapInArrow(_count, _ddl(FOUND)), "trie-blocks")
    shared = staged(found.where("members IS NOT NULL").repartition(1).mapInArrow(_recombine, _ddl(NODE)), "trie-paths")
    pieces = found.where("ids IS NOT NULL").select("key", "conv_id", "ids").repartition("key").sortWithinPartitions("key", "conv_id")
    ended = pieces.mapInArrow(_digest, "key long, ended string")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    outer = shared.where("depth IS NOT NULL").join(ended, "key", "left").withColumn("ends_sha256", F.coalesce("ended", F.lit(NO_IDS)))
    least = shared.where("depth IS NULL").groupBy("block", "key").agg(F.min("conv_id").alias("known"))
    inner = found.where("depth IS NOT NULL").join(least, ["block", "key"], "left").withColumn("parent_conv_id", F.coalesce("known", "parent_conv_id"))
    return outer.select(columns).union(inner.select(columns))
