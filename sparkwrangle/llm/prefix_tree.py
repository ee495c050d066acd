"""The tree of common beginnings of conversations, from sorted turn sequences.

Sorted by their turns, the conversations that begin alike stand next to each other. With the
number of turns that each shares with the one before it (its LCP), a prefix's members are found
by themselves: from any place, a binary search over range minima of the LCPs gives how far to the
left and to the right the prefix goes on. No stack and no tree is built.

The order is cut into blocks of bounded size. What a node needs are sums and minima over its
members, so a node that goes over the edge of a block is put together from its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.llm.words import mixed
from sparkwrangle.sources.workspace import Workspace

_BLOCK = 20_000  # different sequences in one task, about
_U64 = np.uint64
_NO_ENDS = hashlib.sha256().hexdigest()
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = f"open boolean, node_a long, node_b long, parent_a long, parent_b long, depth long, conv_id long, parent_conv_id long, {', '.join(f'{c} long' for c in _SUMS)}, ends_sha256 string"


class RangeMinimum:
    """Minima of any stretch of ``values``, from tables of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.tables = [values]
        while 2 ** len(self.tables) <= len(values):
            last, half = self.tables[-1], 2 ** (len(self.tables) - 1)
            self.tables.append(np.minimum(last[:-half], last[half:]))

    def least(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The smallest value from each ``left`` to its ``right``, both included."""
        out = np.empty(len(left), self.tables[0].dtype)
        level = np.frexp(right - left + 1)[1] - 1
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self.tables[k][left[some]], self.tables[k][right[some] - 2**k + 1])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last place whose sequence shares ``depth`` turns with the one at ``at``.

        ``values`` are LCPs with the place before. Both ends are searched on their own.
        """
        left, right, size = at.copy(), at.copy(), len(self.tables[0])
        for k in range(len(self.tables) - 1, -1, -1):
            table, step = self.tables[k], 2**k
            fits = right + step < size
            fits[fits] = table[right[fits] + 1] >= depth[fits]
            right[fits] += step
            fits = left >= step
            fits[fits] = table[left[fits] - step + 1] >= depth[fits]
            left[fits] -= step
        return left, right


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two sequences share from the first on."""
    n = min(len(a), len(b))
    other = np.flatnonzero((a[:n] != b[:n]).any(1))
    return int(other[0]) if len(other) else n


def _turns(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all turns, one row each, and where each sequence begins."""
    lists = column.combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return np.stack([lists.flatten().field(k).to_numpy() for k in (0, 1)], 1), offsets - offsets[0]


def _nodes(block: pa.Table, edges: pa.Table) -> pa.Table:
    """The nodes of a block of sorted sequences; ``edges`` has the last one before and the first one after it.

    ``open`` nodes go on beyond the block and hold its share only.
    """
    order = np.array(sorted(range(block.num_rows), key=block.column("place").to_numpy().__getitem__))
    block = block.take(order)
    turn, first = _turns(block.column("path"))
    size, m = np.diff(first), block.num_rows
    before, after = (edges.column(c)[0].as_py() if edges.num_rows else None for c in ("before", "after"))
    shared = lambda other, i: -1 if other is None else _common(np.array([[x["a"], x["b"]] for x in other], np.int64).reshape(-1, 2), turn[first[i] : first[i + 1]])
    reach_left, reach_right = shared(before, 0), shared(after, m - 1)

    lcp = np.empty(m, np.int64)
    lcp[0] = reach_left
    both = np.minimum(size[1:], size[:-1])
    offset = np.cumsum(both) - both
    nth = np.arange(both.sum()) - np.repeat(offset, both)
    differ = (turn[np.repeat(first[1:-1], both) + nth] != turn[np.repeat(first[:-2], both) + nth]).any(1)
    lcp[1:] = both
    np.minimum.at(lcp, np.repeat(np.arange(1, m), both)[differ], nth[differ])

    # Each prefix is looked for from the first sequence of the block that has it.
    new = np.where(np.arange(m) > 0, lcp + 1, 0)
    count = size - new + 1
    at = np.repeat(np.arange(m), count)
    depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + new[at]
    search, convs = RangeMinimum(lcp), RangeMinimum(block.column("conv_id").to_numpy())
    left, right = search.extents(at, depth)
    above = search.extents(at, depth - 1)
    beyond = lambda a, b, d: ((a == 0) & (d <= reach_left)) | ((b == m - 1) & (d <= reach_right))

    copies = block.column("copies").to_numpy()
    words = np.concatenate([[0], np.cumsum(block.column("words").combine_chunks().flatten().to_numpy())])
    until = lambda i, d: words[first[i] + np.maximum(d, 0)] - words[first[i]]  # words of the first d turns
    within = lambda values: (lambda s: s[right + 1] - s[left])(np.concatenate([[0], np.cumsum(values)]))
    every = np.arange(m)
    n_convs = within(copies)
    all_words = within(copies * until(every, size)) - n_convs * until(left, depth - 1)
    # Of each member, only the turns that the one before it lacks are nodes of their own.
    node_words = within(until(every, size) - until(every, lcp)) - np.maximum(until(left, depth - 1) - until(left, lcp[left]), 0)
    branch = np.sort(lcp * m + every)
    branches = np.searchsorted(branch, depth * m + right, side="right") - np.searchsorted(branch, depth * m + left)
    leaf = np.append(lcp[1:], reach_right) < size

    position = mixed(np.arange(1, int(size.max(initial=0)) + 1, dtype=_U64))
    inner = np.arange(len(turn)) - np.repeat(first[:-1], size)
    sums = [np.concatenate([[_U64(0)], np.cumsum(mixed(turn[:, k].view(_U64) ^ position[inner]), dtype=_U64)]) for k in (0, 1)]
    name = lambda k, d: (sums[k][first[left] + np.maximum(d, 0)] - sums[k][first[left]]).view(np.int64)
    is_open, parent_open = beyond(left, right, depth), beyond(*above, depth - 1)
    ends = pa.array(np.where(depth == size[left], left, -1)).to_numpy()
    ends = block.column("ends").combine_chunks().take(pa.array(ends, mask=ends < 0))
    only = lambda values, keep: pa.array(values, mask=~keep)
    return pa.table({
        "open": is_open,
        "node_a": only(name(0, depth), is_open), "node_b": only(name(1, depth), is_open),
        "parent_a": only(name(0, depth - 1), parent_open & (depth > 0)), "parent_b": only(name(1, depth - 1), parent_open & (depth > 0)),
        "depth": depth, "conv_id": convs.least(left, right), "parent_conv_id": only(convs.least(*above), ~parent_open & (depth > 0)),
        "n_convs": n_convs, "n_children": branches + ((lcp[left] < depth) & (size[left] > depth)), "n_leaves": within(leaf), "saved_tokens": all_words - node_words,
        "ends_sha256": ends,
    })


def _digests(conversations: DataFrame, parts: int) -> DataFrame:
    """``(mark, ends)``: per sequence the SHA-256 of its conversations' ids in numeric order.

    Ids are joined into pieces where they lie after a global sort, so that a sequence of very
    many conversations is one digest over few rows, and none of them is held whole.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cut = np.flatnonzero(np.append(True, np.any([np.diff(batch.column(c).to_numpy()) != 0 for c in ("mark", "more")], 0)))
                ids = [str(x) for x in batch.column("conv_id").to_pylist()]
                pieces = [",".join(ids[a:b]) for a, b in zip(cut, [*cut[1:], len(ids)])]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(cut)) for c in batch.columns), pa.array(pieces, pa.string())], [*batch.schema.names, "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        row = lambda: pa.RecordBatch.from_pylist([{"mark": now[0], "more": now[1], "ends": digest.hexdigest()}], pa.schema([("mark", pa.int64()), ("more", pa.int64()), ("ends", pa.string())]))
        for batch in batches:
            for mark, more, ids in zip(*(batch.column(c).to_pylist() for c in ("mark", "more", "ids"))):
                if (mark, more) == now:
                    digest.update(b",")
                else:
                    if now:
                        yield row()
                    now, digest = (mark, more), hashlib.sha256()
                digest.update(ids.encode())
        if now:
            yield row()

    order = ["mark", "more", "conv_id"]
    pieces = conversations.select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(joined, "mark long, more long, conv_id long, ids string")
    return pieces.repartition("mark", "more").sortWithinPartitions(*order).mapInArrow(digested, "mark long, more long, ends string")


def prefix_tree(turns: DataFrame, conversations: DataFrame, space: Workspace) -> DataFrame:
    """One row per different beginning of the conversations.

    ``turns`` has ``(conv_id, turn, role, text)``, put in order by ``turn`` (null first; ties by
    content), a null role or text counts as empty. ``conversations`` lists every ``conv_id``, also
    those without turns. A node is a sequence of the first ``depth`` turns; the root has none.

    ``conv_id`` is the smallest member, so the node's texts are that conversation's first turns.
    ``parent_conv_id`` is the same of the node one turn shorter (null for the root), ``n_convs`` the
    number of members, ``n_children`` and ``n_leaves`` count nodes right below and childless ones in
    the subtree. ``saved_tokens`` is how many words a cache of the subtree's turns saves: each node's
    words times its members but one. ``ends_sha256`` digests the ids of the conversations that end
    here, ascending and joined by commas. Without conversations there are no nodes; rows without a
    ``conv_id`` belong to none. A conversation is one row of 20 bytes a turn while it is sorted.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"))
    count = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", content.alias("t"), count.alias("n")).alias("x"))
    rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(rows.schema["x"].dataType).alias("x")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("x"))
    path = F.col("x.t")
    ordered = ordered.select("conv_id", path.alias("path"), F.col("x.n").alias("words"), F.xxhash64(path).alias("mark"), F.xxhash64(F.lit(1), path).alias("more"))
    ordered = space.write_and_read(ordered, "sequences")

    different = ordered.groupBy("mark", "more").agg(F.min_by(F.struct("path", "words"), "conv_id").alias("s"), F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    different = space.write_and_read(different.select("mark", "more", "s.*", "conv_id", "copies"), "different")
    blocks = 1 + different.count() // _BLOCK
    ends = _digests(ordered, max(blocks, 8))
    placed = different.join(ends, ["mark", "more"]).repartitionByRange(blocks, "path").sortWithinPartitions("path")
    placed = placed.select("path", "words", "conv_id", "copies", "ends", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("place"))
    placed = space.write_and_read(placed, "blocks")
    line = Window.orderBy("block")  # one row for each block
    edges = placed.groupBy("block").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    edges = edges.select("block", F.lag("high").over(line).alias("before"), F.lead("low").over(line).alias("after"))
    nodes = space.write_and_read(placed.groupBy("block").cogroup(edges.groupBy("block")).applyInArrow(_nodes, _NODES), "parts")

    key = ["node_a", "node_b", "depth"]
    whole = nodes.where("open").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _SUMS), *(F.max(c).alias(c) for c in ("ends_sha256", "parent_a", "parent_b")))
    whole = space.write_and_read(whole, "shared")
    out = nodes.where("not open").unionByName(whole, allowMissingColumns=True)
    parents = whole.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent"))
    out = out.join(parents, ["parent_a", "parent_b", "depth"], "left")
    return out.select("conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), *_SUMS, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
