"""Exact similarity join of documents as sets of word shingles.

Equal sets are compared once, by one representative. The range of hashes is cut into more
parts than two similar sets of that size can have differences, so at least one part holds
the same shingles in both. Documents that merely share a passage also agree in a part now and
then, so each set has a sketch: one bit for each class of shingles, which tells whether
their number is odd. Every difference of two sets changes one bit, so sets whose sketches
differ in more bits than similar ones can have differences are not linked. A sketch has about
as many bits as its set has shingles, since a short one tells long texts no longer apart, and
is folded where it meets a shorter one. Sets that
agree in a part and pass, if only by way of others, form a group, and groups are dealt into
tasks of bounded size; a large group is cut into blocks and each pair of blocks becomes a task.

A task compares its sets by two kinds of skipping. Its index lists are in the order of set
sizes, so the block of sets whose size fits is cut out by position and the rest is
skipped. And a set that resembles one already answered takes over that set's overlaps and
corrects them only by the shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.llm.graph import connected_components
from sparkwrangle.llm.words import Words, as_bytes, grams, mixed, slices
from sparkwrangle.sources.tables import table_path
from sparkwrangle.sources.workspace import Workspace

_U64 = np.uint64
_TASK_SETS = 1000  # of small groups, about
_LARGE = 2500  # sets in a group that is cut into blocks of half that size
_HEAVY = 1_000_000  # shingles in such a group, so that groups of long texts are cut too
_AT_ONCE = 4 << 20  # bytes of text of small groups compared at once, about
_LARGE_PART = 20_000  # sets that agree in one part, cut likewise; only their sketches are compared
_TASK_ROWS = 100_000  # sketches in one task, about
_BITS = 1024  # of the sketch of a short text
_MOST_BITS = 1 << 16  # of a long one; sets of far more shingles may form larger groups


def shingle_sets(texts: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(tokens, first)``: the distinct shingles of text i are ``tokens[first[i]:first[i + 1]]``, in order.

    A text of fewer than ``k`` words has one shingle of all its words, an empty one none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    tokens = grams(hashes, k)
    inside = words.inside(k)
    doc = words.text_of_word()[: len(tokens)][inside]
    tokens = tokens[inside] >> _U64(1)
    short = np.flatnonzero((words.sizes > 0) & (words.sizes < k))
    if len(short):
        whole = [grams(hashes[words.first[i] : words.first[i + 1]], int(words.sizes[i]))[0] >> _U64(1) for i in short]
        tokens, doc = np.concatenate([tokens, np.array(whole, _U64)]), np.concatenate([doc, short])
    order = np.argsort(tokens)
    order = order[np.argsort(doc[order].astype(np.uint16 if len(texts) < 65536 else np.int64), kind="stable")]
    tokens, doc = tokens[order], doc[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (doc[1:] != doc[:-1])
    return tokens[new], np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=len(texts)))]).astype(np.int64)


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Where classes of set sizes begin, such that similar sets are in one class or in neighbouring ones."""
    begins = [1]
    while begins[-1] <= largest:
        begins.append(begins[-1] * 100 // percent + 1)
    return np.array(begins)


def part_keys(tokens: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(key, set)`` for parts of each set, such that any two similar sets share a key.

    A pair is looked for in the class of its smaller set, so each set has keys for its own
    class and for the one below. Of the parts that a pair must have in common, more than a
    set has empty ones hold shingles; a set with too many empty parts has keys for those too.
    """
    sizes, keys, sets = np.diff(first), [np.empty(0, _U64)], [np.empty(0, np.int64)]
    begins = size_classes(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(begins, sizes, side="right") - 1
    top = np.append(begins[1:], 2 * begins[-1]) - 1
    most = (100 - percent) * (top + top * 100 // percent) // (100 + percent)  # differences of a pair
    spare = 1 + most // 4
    for kind in (own, own - 1):
        some = np.flatnonzero((sizes > 0) & (kind >= 0))
        if not len(some):
            continue
        parts = (most + spare)[kind[some]]
        at = _spread(first[some], first[some + 1])
        place = np.repeat(np.arange(len(some)), sizes[some])
        part = np.minimum((tokens[at] / 2.0**63 * parts[place]).astype(np.int64), parts[place] - 1)
        slot = (np.cumsum(parts) - parts)[place] + part
        new = np.flatnonzero(np.diff(slot, prepend=-1))
        content = np.add.reduceat(mixed(tokens[at]), new)
        used = np.bincount(place[new], minlength=len(some))
        salt = (kind[some].astype(_U64) << _U64(40))[place[new]] + part[new].astype(_U64)
        keys.append(mixed(content + mixed(salt)))
        sets.append(some[place[new]])
        for i in np.flatnonzero(parts - used >= spare[kind[some]]):
            empty = np.setdiff1d(np.arange(parts[i]), part[new][place[new] == i])
            keys.append(mixed(mixed((_U64(kind[some][i]) << _U64(40)) + empty.astype(_U64))))
            sets.append(np.full(len(empty), some[i]))
    return np.concatenate(keys), np.concatenate(sets)


def odd_sketches(tokens: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, which of the classes of shingles have an odd number of members in it."""
    sizes, spot, out = np.diff(first), mixed(tokens ^ _U64(0x5DEECE66D)), [b""] * (len(first) - 1)
    doublings = np.ceil(np.log2(np.clip(sizes, _BITS, _MOST_BITS) / _BITS)).astype(np.int64)
    for bits in (_BITS << np.unique(doublings)).tolist():
        alike = np.flatnonzero(_BITS << doublings == bits)
        for some in np.array_split(alike, 1 + len(alike) * bits // (1 << 22)):
            place = np.repeat(np.arange(len(some)) * bits, sizes[some])
            bit = (spot[_spread(first[some], first[some + 1])] % _U64(bits)).astype(np.int64)
            odd = np.bincount(place + bit, minlength=len(some) * bits) & 1
            for i, row in zip(some, np.packbits(odd.astype(bool).reshape(-1, bits), axis=1)):
                out[i] = row.tobytes()
    return out


def _described(docs: DataFrame, k: int) -> DataFrame:
    """Per document its set's size, a signature of the set and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 << 20):
            tokens, first = shingle_sets(as_bytes(batch.column("text")), k)
            sums = [np.concatenate([[_U64(0)], np.cumsum(mixed(tokens ^ _U64(salt)), dtype=_U64)]) for salt in (0x1234567, 0x89ABCDE)]
            marks = [pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(first)), *marks, pa.array(odd_sketches(tokens, first), pa.binary())], ["doc_id", "text_key", "n", "mark_a", "mark_b", "odd"])

    return docs.mapInArrow(run, "doc_id long, text_key long, n long, mark_a long, mark_b long, odd binary")


def _indexed(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``(key, doc_id)`` for each key of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, owner = part_keys(*shingle_sets(as_bytes(batch.column("text")), k), percent)
            keys = keys >> _U64(20)  # 44 bits are enough, as a chance match fails by the sketches, and take less room in the exchange
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("doc_id").take(pa.array(owner))], ["key", "doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "key long, doc_id long")


def _meet(rows: pa.Table, percent: int) -> pa.Table:
    """``(a, b)``: edges that connect the sets of each key whose sketches are close enough, as far as they are connected."""
    rows = rows.take(np.argsort(rows.column("key").to_numpy(), kind="stable"))
    key, ids, sizes = (rows.column(c).to_numpy() for c in ("key", "doc_id", "n"))
    odd = rows.column("odd").to_pylist()
    width = np.array([len(x) // 8 for x in odd])
    odd, at = np.frombuffer(b"".join(odd), _U64), np.cumsum(width) - width

    def folded(some: np.ndarray, to: int) -> np.ndarray:
        """The sketches of some sets, all as short as one of ``to`` words."""
        out = np.empty((len(some), to), _U64)
        for w in np.unique(width[some]):
            longer = width[some] == w
            out[longer] = np.bitwise_xor.reduce(odd[at[some[longer], None] + np.arange(w)].reshape(-1, w // to, to), axis=1)
        return out

    def near(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.bitwise_count(x ^ y).sum(-1, dtype=np.int64) * (100 + percent) <= (100 - percent) * n

    cuts = np.append(np.flatnonzero(np.diff(key, prepend=key[:1] - 1)), len(key))
    begin, count = cuts[:-1], np.diff(cuts)
    shortest, found = np.minimum.reduceat(width, begin), []
    for w in np.unique(shortest):
        two = begin[(count == 2) & (shortest == w)]
        two = two[near(folded(two, w), folded(two + 1, w), sizes[two] + sizes[two + 1])]
        found.append((ids[two], ids[two + 1]))
    for start, size, w in zip(begin[count > 2], count[count > 2], shortest[count > 2]):
        waiting = np.arange(start, start + size)
        sketch = folded(waiting, w)
        while len(waiting) > 1:  # whatever is near goes to the first one's side, and then what is near to that
            lead, side, waiting = waiting[0], [waiting[0]], waiting[1:]
            while side and len(waiting):
                x = side.pop()
                hit = near(sketch[waiting - start], sketch[x - start], sizes[waiting] + sizes[x])
                if hit.any():
                    side += waiting[hit].tolist()
                    found.append((ids[waiting[hit]], np.full(hit.sum(), ids[lead])))
                    waiting = waiting[~hit]
    a, b = (np.concatenate(x) for x in zip(*found))
    return pa.table({"a": a, "b": b})


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end."""
    sizes = np.maximum(ends - starts, 0)
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def link_sets(tokens: np.ndarray, first: np.ndarray, part: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(root, links)`` of each set: its component's first set here, and how many rows it links with.

    Sets link when ``100 * common >= percent * union``. If ``part`` has two values, only sets
    of different parts are compared. Sets must come in the order of their sizes.
    """
    m, sizes = len(first) - 1, np.diff(first)
    names, token = np.unique(tokens, return_inverse=True)
    owner = np.repeat(np.arange(m), sizes)
    by_token = np.argsort(token, kind="stable")
    lists = owner[by_token]  # for each token its sets, smallest set first
    begin = np.concatenate([[0], np.cumsum(np.bincount(token, minlength=len(names)))])
    keyed = token[by_token] * (m + 1) + lists
    root, links, both = np.arange(m), np.zeros(m, np.int64), len(np.unique(part)) > 1
    fits = np.searchsorted(sizes, sizes * 100 // percent, side="right")  # sets beyond are too large
    answers: dict[int, tuple[int, np.ndarray]] = {}
    host, likeness = np.full(m, -1), np.zeros(m)
    marked = np.zeros(len(names), bool)

    def overlaps(some: np.ndarray, after: int, stop: int) -> np.ndarray:
        a = np.searchsorted(keyed, some * (m + 1) + after, side="right")
        b = np.searchsorted(keyed, some * (m + 1) + stop)
        return np.bincount(lists[_spread(a, b)], minlength=m).astype(np.int32)

    for x in range(m):
        own, h = token[first[x] : first[x + 1]], host[x]
        if h >= 0 and answers[h][0] >= fits[x]:
            reach, base = answers[h]
            theirs = token[first[h] : first[h + 1]]
            marked[theirs] = True
            more = own[~marked[own]]
            marked[theirs] = False
            marked[own] = True
            fewer = theirs[~marked[theirs]]
            marked[own] = False
            common = base + overlaps(more, x, reach) - overlaps(fewer, x, reach)
        else:
            reach = int(np.searchsorted(sizes, sizes[x] * 110 // percent, side="right"))
            common = overlaps(own[begin[own + 1] - begin[own] > 1], x, reach)
        later = np.arange(x + 1, fits[x])
        shared = common[x + 1 : fits[x]]
        union = sizes[x] + sizes[x + 1 : fits[x]] - shared
        alike = shared / union
        closer = later[(alike > 0.8) & (alike > likeness[x + 1 : fits[x]])]
        if len(closer):
            host[closer], likeness[closer] = x, alike[closer - x - 1]
            answers[x] = (reach, common)
        hit = later[100 * shared >= percent * union]
        if both:
            hit = hit[part[hit] != part[x]]
        if len(hit):
            links[x] += copies[hit].sum()
            links[hit] += copies[x]
            joined = np.unique(root[np.append(hit, x)])
            root[np.isin(root, joined)] = joined[0]
    return root, links


def _compare(task: pa.Table, k: int, percent: int) -> pa.Table:
    """The links of a task's sets. Only sets of one group can link, so a few groups at a time are held as shingles."""
    task = task.take(np.argsort(task.column("component").to_numpy(), kind="stable"))
    group = task.column("component").to_numpy()
    piece = np.cumsum(pc.fill_null(pc.binary_length(task.column("text")), 0).to_numpy(), dtype=np.int64) // _AT_ONCE
    begins = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    cuts = [*begins[np.diff(piece[begins], prepend=-1) > 0], len(group)]
    return pa.concat_tables([_compare_groups(task.slice(a, b - a), k, percent) for a, b in zip(cuts, cuts[1:])])


def _compare_groups(group: pa.Table, k: int, percent: int) -> pa.Table:
    rows = np.stack([group.column("doc_id").to_numpy(), group.column("text_key").to_numpy()])
    group = group.take(np.unique(rows, axis=1, return_index=True)[1])  # a repeated row stands for itself once
    tokens, first = shingle_sets(as_bytes(group.column("text")), k)
    sizes = np.diff(first)
    order = np.argsort(sizes, kind="stable")
    tokens = tokens[_spread(first[:-1][order], first[1:][order])]
    first = np.concatenate([[0], np.cumsum(sizes[order])])
    column = lambda name: group.column(name).to_numpy()[order]
    ids = column("doc_id")
    root, links = link_sets(tokens, first, column("part"), column("copies"), percent)
    return pa.table({"a": ids, "b": ids[root], "text_key": column("text_key"), "links": links})


def join_similar(docs: DataFrame, space: Workspace, k: int = 4, percent: int = 85) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``n_links``; such columns of ``docs`` are replaced.

    Sets are the distinct runs of ``k`` words of whole texts, A to Z in lower case, or all
    words of a shorter text. Documents link when ``100 * common >= percent * union``; the
    component is the smallest ``doc_id`` reachable by links. Null and empty texts have an
    empty set and link with nothing. Rows that share a ``doc_id`` share its component; rows
    with a null id are compared with nothing and have a null component.
    """
    docs = docs.drop("n_shingles", "component_id", "n_links")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sets = space.write_and_read(_described(texts, k), "sets")
    named = sets.where("doc_id is not null and n > 0")
    mark = ["mark_a", "mark_b", "n"]
    groups = named.groupBy(*mark).agg(F.min(F.struct("doc_id", "text_key")).alias("r"), F.count("*").alias("copies"), F.any_value("odd").alias("odd"))
    groups = space.write_and_read(groups.select(*mark, F.col("r.doc_id").alias("node"), F.col("r.text_key").alias("node_key"), "copies", "odd"), "groups")

    # Of the sets that agree in a part, those with close sketches. Parts in which the same sets agree count
    # once, told by their number and a sum of hashes; where two such sums are equal, more sets are compared.
    part = Window.partitionBy("key")
    who = F.sum(F.shiftright(F.xxhash64("doc_id"), 28)).over(part)
    shared = _indexed(texts, k, percent).repartition("key").select("doc_id", F.count("*").over(part).alias("m"), who.alias("who")).where("m > 1")
    shared = shared.select("doc_id", F.xxhash64("m", "who").alias("key")).repartition("doc_id").distinct()
    shared = space.write_and_read(shared.join(groups.select(F.col("node").alias("doc_id"), "n", "odd"), "doc_id"), "agreeing")
    weight = F.sum(F.length("odd")) / (_BITS // 8)  # in sketches of short texts
    total = shared.agg(weight).first()[0] or 0
    many = shared.groupBy("key").agg(weight.alias("m")).where(F.col("m") > _LARGE_PART)
    shared = shared.join(F.broadcast(many.select("key", F.ceil(F.col("m") / (_LARGE_PART // 2)).cast("int").alias("cuts"))), "key", "left")
    common, cuts = F.col("cuts").isNotNull(), F.col("cuts")
    dealt = F.pmod(F.xxhash64("key"), F.lit(1 + int(total) // _TASK_ROWS)).cast("string")
    shared = shared.withColumn("part", F.when(common, F.pmod(F.xxhash64("doc_id"), cuts)).otherwise(0).cast("int"))
    shared = shared.withColumn("other", F.explode(F.when(common, F.sequence(F.lit(0), cuts - 1)).otherwise(F.array(F.lit(0)))))
    task = F.when(common, F.concat_ws("/", "key", F.least("part", "other"), F.greatest("part", "other"))).otherwise(dealt)
    close = shared.select(task.alias("task"), "key", "doc_id", "n", "odd").groupBy("task").applyInArrow(lambda t: _meet(t.drop_columns("task"), percent), "a long, b long")
    met = connected_components(close.distinct(), space, "met")

    # Repeated ids with different texts make no edge, but each of their sets must be compared.
    weight = groups.groupBy(F.col("node").alias("id")).agg(F.sum("n").alias("n"))
    size = met.join(weight, "id").groupBy("component").agg(F.count("*").alias("size"), F.sum("n").alias("weight"))
    total = size.agg(F.sum("size")).first()[0] or 0
    bucket = F.pmod(F.xxhash64("component"), F.lit(1 + total // _TASK_SETS))
    large = (F.col("size") > _LARGE) | (F.col("weight") > _HEAVY)
    blocks = F.greatest(F.ceil(F.col("size") / (_LARGE // 2)), F.ceil(F.col("weight") / (_HEAVY // 2)))
    placed = met.join(size, "component").withColumn("part", F.when(large, F.pmod(F.xxhash64("id"), blocks)).otherwise(0).cast("int"))
    other = F.when(large, F.sequence(F.lit(0), (blocks - 1).cast("int"))).otherwise(F.array(F.lit(0)))
    placed = placed.withColumn("other", F.explode(other)).select(
        F.col("id").alias("doc_id"),
        "component",
        "part",
        F.when(large, F.concat_ws("-", "component", F.least("part", "other"), F.greatest("part", "other"))).otherwise(bucket.cast("string")).alias("task"),
    )
    compared = groups.select(F.col("node").alias("doc_id"), F.col("node_key").alias("text_key"), "copies").join(placed, "doc_id")
    wanted = texts.join(compared, ["doc_id", "text_key"])
    found = wanted.groupBy("task").applyInArrow(lambda t: _compare(t, k, percent), "a long, b long, text_key long, links long")
    found = space.write_and_read(found, "compared")

    members = named.join(groups, mark).select("doc_id", "text_key", "node", "node_key", "copies")
    edges = found.select("a", "b").unionByName(members.select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    components = connected_components(edges, space, "linked").withColumnRenamed("id", "doc_id")
    links = found.groupBy(F.col("a").alias("node"), F.col("text_key").alias("node_key")).agg(F.sum("links").alias("links"))
    counted = members.join(links, ["node", "node_key"], "left").select("doc_id", "text_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    per_row = sets.select("doc_id", "text_key", F.col("n").alias("n_shingles")).distinct()
    per_row = per_row.join(counted.distinct(), ["doc_id", "text_key"], "left").join(components, "doc_id", "left")
    per_row = per_row.withColumnsRenamed({"doc_id": "_id", "text_key": "_key", "component": "_component", "n_links": "_links"})
    same = docs.withColumn("_text", F.xxhash64("text"))  # as a column, so that texts nobody asks for stay where they are
    same = same.join(per_row, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("_text")))
    return same.select(*docs.columns, "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"), F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"))


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its component of similar documents and its number of links."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return join_similar(docs, Workspace(spark, "similar-documents")).drop("text")
