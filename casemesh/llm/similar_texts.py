"""Exact n-gram Jaccard join of documents, with count-vector trees as the candidate filter.

A document is its set of distinct word n-grams.  Two documents link when the
Jaccard similarity of their sets reaches a threshold.  The join returns each
document's class: the documents reachable by links.

1. Equal sets collapse to one node before anything is compared.
2. Similar sets share one of their rarest n-grams: of n, the rarest
   n - ceil(t * n) + 1 must hold a shared one.  Rarity comes from a fixed-size
   table of counts over all documents; any order is correct, a good one keeps
   frequent phrases out of the keys.
3. N-grams are hashed into groups, and a node becomes the point of its group
   counts.  A tree over the points of each key bounds the overlap of two sets
   by the sum of the smaller coordinates.  Long texts have similar counts even
   if unrelated, so pairs also compare parity bits: two sets differ in at least
   as many n-grams as bits.
4. Surviving pairs are verified on the sets of their whole texts, for each node the best bounds
   first.  Later rounds skip pairs within a class, so a large group of near
   copies is joined without pairing all its members; they end when no
   surviving pair between different classes is left.

No step drops candidates, and keys with many nodes are dealt out in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemesh.llm import textbytes as tb
from casemesh.llm.components import components
from casemesh.llm.count_tree import group_pairs
from casemesh.llm.store import release, saved

GROUPS = 64  # coordinates of a point
COUNTERS = 1 << 20  # size of the table of n-gram counts: 4 MB
PARITY = 1 << 15  # most parity bits of a set: 4 kB
BLOCK = 2048  # nodes of one key compared with each other, or with as many of another block
PIECE = 20_000  # nodes read at once, and the rest of the last key's
PAIRS = 1 << 22  # square of the nodes that a search looks at together, in whole groups of up to BLOCK nodes and a few visitors
BROADCAST = 1_000_000  # ids that every executor may hold, about 50 MB


def _width(n: int) -> str:
    """The narrowest type that holds the counts of a set of ``n``."""
    return "<u1" if n < 1 << 8 else "<u2" if n < 1 << 16 else "<u4"


def _sets(part: tb.Slice, length: int):
    """Row number in the column and sorted distinct n-gram hashes of each text of a slice."""
    w = tb.words(part, tb.NOT_SPACE)
    grams = tb.runs(w.hash, length)
    for k in range(len(part.offsets) - 1):
        a, b = int(w.first[k]), int(w.first[k + 1])
        if b - a >= length:
            yield part.first + k, np.unique(grams[a : b - length + 1])
        elif b > a:
            yield part.first + k, tb.runs(w.hash[a:b], b - a)
        else:
            yield part.first + k, np.zeros(0, np.uint64)


def _node(grams: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    return int(tb.mix(np.array([tb.mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _parity(grams: np.ndarray, num: int, den: int) -> bytes:
    """Whether an odd number of n-grams falls on each bit.

    Unrelated sets differ in about half the bits.  There are three bits or more for
    every n-gram in which similar sets of this size may differ, so that this tells them apart.
    """
    bits = 64
    while bits < PARITY and bits * (den + num) < 6 * len(grams) * (den - num):
        bits *= 2
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _differing(parity: list, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many n-grams the sets ``i`` and ``j`` differ at least; the longer parity of a pair is folded."""
    size = np.array([len(p) for p in parity], dtype=np.int64) // 8
    least = np.minimum(size[i], size[j])
    out = np.zeros(len(i), dtype=np.int64)
    for words in np.unique(least):
        at = np.flatnonzero(least == words)
        fold = np.zeros((len(parity), words), dtype=np.uint64)
        for k in np.flatnonzero(size >= words):
            fold[k] = np.bitwise_xor.reduce(np.frombuffer(parity[k], np.uint64).reshape(-1, words))
        step = max(1, (1 << 20) // int(words))
        for k in range(0, len(at), step):
            some = at[k : k + step]
            out[some] = np.bitwise_count(fold[i[some]] ^ fold[j[some]]).sum(axis=1)
    return out


def _counts(length: int):
    def run(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in tb.slices(batch.column(0)):
                found = [s for _, s in _sets(part, length)]
                total += np.bincount((np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        step = COUNTERS // 256
        for k in range(256):
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([total[k * step :][:step].tobytes()], pa.binary())], ["part", "counts"])

    return run


def _add(batches):
    """Sum the count tables by part; a task holds one table at most."""
    total = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
    yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])


def gram_counts(docs: DataFrame, length: int) -> np.ndarray:
    """In how many documents the n-grams of each counter occur, over all documents."""
    tables = docs.select("text").mapInArrow(_counts(length), "part int, counts binary")
    rows = tables.repartition(16, "part").mapInArrow(_add, "part int, counts binary").collect()  # 8 MB for any input
    found = {r["part"]: np.frombuffer(r["counts"], dtype=np.int64) for r in rows}
    empty = np.zeros(COUNTERS // 256, dtype=np.int64)
    table = np.concatenate([found.get(k, empty) for k in range(256)])
    return np.minimum(table, np.iinfo(np.int32).max).astype(np.int32)


def _nodes(length: int, num: int, den: int, counts):
    def run(batches):
        table = counts.value
        for batch in batches:
            ids = batch.column(0)
            for part in tb.slices(batch.column(1)):
                rows, size, node, point, parity, keys = [], [], [], [], [], []
                for row, grams in _sets(part, length):
                    n = len(grams)
                    rows.append(row)
                    size.append(n)
                    node.append(_node(grams))
                    group = np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=GROUPS)
                    point.append(group.astype(_width(n)).tobytes())
                    parity.append(_parity(grams, num, den))
                    rarest = np.lexsort((grams, table[(grams % np.uint64(COUNTERS)).astype(np.int64)]))
                    keys.append(grams[rarest[: n - -(-num * n // den) + 1 if n else 0]].view(np.int64))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys), pa.int64())
                )
                yield pa.record_batch(
                    [ids.take(pa.array(rows)), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(point, pa.binary()), pa.array(parity, pa.binary()), lists],
                    ["id", "n", "node", "point", "parity", "keys"],
                )

    return run


def _own_texts(length: int):
    """Keep the rows (node, text) whose text has the node's set: ids may repeat with other texts."""

    def run(batches):
        for batch in batches:
            of = batch.column(0).to_numpy()
            own = np.zeros(len(of), dtype=bool)
            for part in tb.slices(batch.column(1)):
                for row, grams in _sets(part, length):
                    own[row] = _node(grams) == of[row]
            yield batch.filter(pa.array(own))

    return run


def _verify(length: int, num: int, den: int):
    def sets(column):
        return (grams for part in tb.slices(column) for _, grams in _sets(part, length))

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both * den >= num * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _ranks(of: np.ndarray, value: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """Position of each entry among those of the same ``of``, from 0, greatest value first."""
    order = np.lexsort((tie, -value, of))
    ranks = np.empty(len(of), dtype=np.int32)
    of = of[order]
    ranks[order] = np.arange(len(of)) - np.searchsorted(of, of)
    return ranks


def _candidates(num: int, den: int, first: int, last: int):
    """For the nodes of each (key, block, part): pairs of different classes whose bound ranks from first to last for either node.

    Rows come sorted by these three and are searched in pieces of whole groups.
    A key with pairs of a later rank gets a row of its own, with ``more`` and the key in ``a``.
    """

    def search(table: pa.Table):
        columns = [table[c].to_numpy() for c in ("key", "block", "part", "n", "root", "home", "node")]
        key, block, part = columns[:3]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1]) | (part[1:] != part[:-1])])
        edge = np.append(np.flatnonzero(new), len(key))
        turn = np.cumsum(np.diff(edge) ** 2) // PAIRS
        starts = edge[:-1][np.concatenate([[True], turn[1:] != turn[:-1]])]
        for a, b in zip(starts, np.append(starts[1:], len(key))):
            yield pairs(np.cumsum(new[a:b]), table["point"].slice(a, b - a), table["parity"].slice(a, b - a).to_pylist(), *(c[a:b] for c in (key, *columns[3:])))

    def pairs(group, points, parity, key, n, root, home, node) -> pa.RecordBatch:
        points = np.stack([np.frombuffer(p.as_buffer(), _width(k)).astype(np.int32) for p, k in zip(points, n)])
        i, j = (x.astype(np.int32) for x in group_pairs(points, group, num, den))
        differing = _differing(parity, i, j)
        close = differing * (den + num) <= (n[i] + n[j]) * (den - num)
        i, j, differing = i[close], j[close], differing[close]
        shared = [np.minimum(points[i[k : k + 20000]], points[j[k : k + 20000]]).sum(axis=1) for k in range(0, len(i), 20000)]
        shared = np.minimum(np.concatenate([np.zeros(0), *shared]), (n[i] + n[j] - differing) / 2)
        likely = (shared / (n[i] + n[j])).astype(np.float32)
        both = home[i] & home[j]
        partners = np.bincount(i[both], minlength=len(node)) + np.bincount(j[both], minlength=len(node))
        tie = np.argsort(np.argsort(node)).astype(np.int32)  # order of the nodes, in less memory
        found, later = [np.zeros((2, 0), np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(node), 256):
            # rank these nodes' partners at home here; classes and visitors don't change a rank
            left, right = (x // 256 == at // 256 for x in (i, j))
            left, right = left & home[j], right & home[i]
            one, other = np.concatenate([i[left], j[right]]), np.concatenate([j[left], i[right]])
            near = np.concatenate([likely[left], likely[right]])
            # the likeliest first, and so the one with most partners: near copies meet in the copy closest to all
            rank = np.minimum(_ranks(one, near, tie[other]), _ranks(one, partners[other], tie[other]))
            apart = root[one] != root[other]
            now = apart & (rank >= first) & (rank < last)
            found.append(np.sort(np.stack([node[one[now]], node[other[now]]]), axis=0))
            later.append(np.unique(key[one[apart & (rank >= last)]]))
        found, later = np.unique(np.concatenate(found, axis=1), axis=1), np.unique(np.concatenate(later))
        more = np.arange(found.shape[1] + len(later)) >= found.shape[1]
        return pa.record_batch([pa.array(np.append(found[0], later)), pa.array(np.append(found[1], later)), pa.array(more)], ["a", "b", "more"])

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            group = [batch[c].to_numpy() for c in ("key", "block", "part")]
            if rows >= PIECE:
                # the last group may go on in this batch
                old = held[-1]
                goes_on = np.all([c == old[name][-1].as_py() for c, name in zip(group, ("key", "block", "part"))], axis=0)
                cut = batch.num_rows if goes_on.all() else int(np.argmin(goes_on))
                held.append(batch.slice(0, cut))
                if cut == batch.num_rows:
                    continue
                yield from search(pa.Table.from_batches(held))
                held, rows, batch = [], 0, batch.slice(cut)
            held.append(batch)
            rows += batch.num_rows
        if held:
            yield from search(pa.Table.from_batches(held))

    return run


def similar_texts(
    docs: DataFrame, words: int = 5, num: int = 4, den: int = 5, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK
) -> DataFrame:
    """Classes of documents whose word n-grams have a Jaccard similarity of at least ``num / den``.

    Words are runs without white space, with A-Z taken as a-z.  A text of fewer
    words is one n-gram; without words, or null, it has none and links with
    nothing.  Returns, for every row: ``id_col``, n_shingles (size of its set),
    component_id (the smallest id reachable by links, itself included).  Rows
    that repeat an id take part as copies; a null id gets a null component
    unless it shares a class.  Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, words))
    rows = saved(
        docs.mapInArrow(_nodes(words, num, den, counts), f"id {docs.schema['id'].dataType.simpleString()}, n long, node long, point binary, parity binary, keys array<long>")
    )
    # equal sets are one node; its first document stands for it
    nodes = saved(
        rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("point").alias("point"), F.first("parity").alias("parity"), F.first("keys").alias("keys"))
    )
    keys = nodes.select(F.explode("keys").alias("key"), "node").repartition("key")
    # keys of the same nodes, as a shared passage has many, find the same pairs: one of them is enough
    same = [F.min("node"), F.max("node"), F.bit_xor(F.xxhash64("node")), F.count("*")]
    shared = keys.groupBy("key").agg(*(c.alias(f"s{k}") for k, c in enumerate(same))).where("s0 <> s1")
    members = saved(keys.join(shared.groupBy("s0", "s1", "s2", "s3").agg(F.min("key").alias("key")).select("key"), "key"))
    large = saved(members.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > block))
    has_large = not large.isEmpty()
    if large.count() <= BROADCAST:
        large = F.broadcast(large)
    points = nodes.select("node", "n", "point", "parity")

    def candidates(members: DataFrame, begin: int, end: int, spread: bool) -> DataFrame:
        # keys of one block are done before blocks are spread
        sized = members.join(large, "key", "inner" if spread else "left").withColumn("own", _own_block(block))
        if spread or begin:
            groups = _dealt(sized, spread, block)
        else:
            groups = sized.select("key", F.col("own").alias("block"), F.lit(0).alias("part"), "node", "root", F.lit(True).alias("home"))
        groups = groups.join(points, "node").repartition("key", "block", "part").sortWithinPartitions("key", "block", "part")
        return saved(groups.mapInArrow(_candidates(num, den, begin, end), "a long, b long, more boolean"))

    # a node without any likely partner is done, unless a block that it has not met yet holds one
    found = candidates(members.withColumn("root", F.col("node")), 0, 1, False)
    open_ = found.where("not more").select("a", "b").distinct().select(F.explode(F.array("a", "b")).alias("node"))
    open_ = saved(open_.unionByName(members.join(large, "key", "left_semi").select("node")).distinct())
    members = saved(members.join(open_, "node"))
    used = open_.join(nodes.select("node", "id"), "node")
    few = used.count() <= BROADCAST
    texts = docs.join(F.broadcast(used) if few else used, "id").select("node", "text").mapInArrow(_own_texts(words), "node long, text string")
    texts = saved(texts.groupBy("node").agg(F.first("text").alias("text")))

    tested = None

    def linked(found: DataFrame) -> DataFrame:
        nonlocal tested
        pairs = found.where("not more").select("a", "b").distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = saved(pairs)
        tested = pairs if tested is None else tested.unionByName(pairs)
        # later pairs concern few texts; only those move
        ends = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        moved = texts.join(F.broadcast(ends), "node") if ends.count() <= BROADCAST else texts
        both = pairs.join(moved.toDF("a", "x"), "a").join(moved.toDF("b", "y"), "b").select("a", "b", "x", "y")
        return both.mapInArrow(_verify(words, num, den), "a long, b long")

    def unfinished(found: DataFrame) -> DataFrame:
        return members.join(found.where("more").select(F.col("a").alias("key")).distinct(), "key", "left_semi")

    classes = components(linked(found))
    for spread in (False, True) if has_large else (False,):
        begin, end = (0, 1) if spread else (1, 6)
        if spread:
            members = saved(_staying(members.join(large, "key", "left_semi").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))))
        while spread and begin == 0 or not found.where("more").isEmpty():
            now = unfinished(found) if begin else members
            now = now.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
            found = candidates(now, begin, end, spread)
            classes = _merged(classes, saved(linked(found)))
            release(docs.sparkSession)
            begin, end = end, end * 6

    named = nodes.select("node", "id").join(classes, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(least, "root").select("node", "component_id")
    out = rows.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(named, "node", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Join classes (node, root) that new links between their nodes connect."""
    if links.isEmpty():
        return classes
    for side in ("a", "b"):
        links = links.join(classes.toDF(side, "top"), side, "left").withColumn(side, F.coalesce("top", side)).drop("top")
    joined = components(links).toDF("root", "top")
    kept = classes.join(joined, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    new = joined.join(classes.select(F.col("node").alias("root")), "root", "left_anti").toDF("node", "root")
    return saved(kept.unionByName(new))


def _blocks(block: int) -> Column:
    """Into how many blocks a key's nodes are dealt: a power of two."""
    return F.coalesce(F.pow(F.lit(2), F.ceil(F.log2(F.col("size") / block))), F.lit(1)).cast("int")


def _own_block(block: int) -> Column:
    """The block of its key that a node is at home in.

    Near copies share many keys.  They meet the same nodes in each, and so find the same pairs."""
    return F.pmod(F.xxhash64("node"), _blocks(block)).cast("int")


def _staying(members: DataFrame) -> DataFrame:
    """The nodes of each key with ``stays``: whether a node is of the key's largest class.

    Classes only grow together, so nodes that stay never need to meet.  The
    choice holds for all rounds: who visits whom decides which ranks are done.
    """
    classes = members.groupBy("key", "root").agg(F.count("*").alias("c"))
    main = classes.groupBy("key").agg(F.max_by("root", F.struct("c", "root")).alias("main"))
    return members.join(main, "key").select("key", "node", (F.col("root") == F.col("main")).alias("stays"))


def _dealt(members: DataFrame, spread: bool, block: int) -> DataFrame:
    """Deal the nodes of each key that still holds several classes into blocks of about ``block`` nodes.

    At first a large key's blocks are searched by themselves.  With ``spread``,
    nodes that don't stay also visit every other block, so that every pair of
    different classes meets.  Visitors are dealt into parts of a quarter of
    ``block``, and each part meets the nodes at home in a group of its own.
    """
    count = F.count(F.when(~F.col("stays"), 1)) if spread else F.lit(0)
    keys = members.groupBy("key").agg(F.min("root").alias("r0"), F.max("root").alias("r1"), count.alias("visitors")).where("r0 <> r1").select("key", "visitors")
    out = members.join(keys, "key")
    if not spread:
        return out.select("key", F.col("own").alias("block"), F.lit(0).alias("part"), "node", "root", F.lit(True).alias("home"))
    parts = F.greatest(F.ceil(F.col("visitors") * 4 / block), F.lit(1)).cast("int")
    place = lambda at, part: F.struct(at.alias("block"), part.alias("part"))
    home = F.transform(F.sequence(F.lit(0), parts - 1), lambda part: place(F.col("own"), part))
    part = F.pmod(F.xxhash64("node", "key"), parts).cast("int")
    others = F.filter(F.sequence(F.lit(0), _blocks(block) - 1), lambda at: ~F.col("stays") & (at != F.col("own")))
    places = F.explode(F.concat(home, F.transform(others, lambda at: place(at, part))))
    return out.withColumn("place", places).select("key", "place.*", "node", "root", (F.col("place.block") == F.col("own")).alias("home"))
