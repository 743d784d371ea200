"""Approximate nearest neighbours that stop reading a candidate once it is surely too far.

Vectors lie in lists around centres, and a query only visits the nearest lists.
All vectors are turned by one random rotation, after which any first m
dimensions hold about m / d of a distance.  The scan adds up distances in
blocks of columns and, after each block, abandons candidates whose partial
distance is significantly above the k-th best found so far.

How many lists a query has to visit depends on the data: it is measured on a
bounded sample, so that the wanted recall is also met where vectors hardly form
groups.  Each query searches its own list first, which gives the bound that
all others are held against.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemesh.llm.store import saved

SAMPLE = 20_000  # vectors that centres and the number of visits are fitted on
LIST = 1024  # vectors of a list, as long as that needs no more than LISTS of them
LISTS = 512
BLOCK = 4096  # candidates scanned together
QUERIES = 512  # queries that meet a block together
STEP = 16  # dimensions between two tests
DOUBT = 2.1  # standard errors beyond which a candidate is abandoned


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Lists:
    """Centres, rotation and number of lists to visit, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, k: int, recall: float):
        draw = np.random.default_rng(7)
        self.rotation = np.linalg.qr(draw.normal(size=(sample.shape[1],) * 2))[0]
        self.centres = sample[draw.permutation(len(sample))[:lists]]
        for _ in range(10 if lists > 1 else 0):
            of = self.nearest(sample, 1)[:, 0]
            total = np.zeros_like(self.centres)
            np.add.at(total, of, sample)
            size = np.sqrt((total * total).sum(axis=1, keepdims=True))
            self.centres = np.where(size > 0, total / np.maximum(size, 1e-300), self.centres)
        self.visits = self._visits(sample, k, recall)

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each vector, nearest first."""
        return np.argsort(-(vectors @ self.centres.T), axis=1, kind="stable")[:, :n]

    def _visits(self, sample: np.ndarray, k: int, recall: float) -> int:
        """The fewest lists that hold the wanted share of true neighbours within the sample."""
        trial = sample[:256]
        near = trial @ sample.T
        near[np.arange(len(trial)), np.arange(len(trial))] = -2
        near = np.argpartition(-near, min(k, len(sample) - 1), axis=1)[:, :k]
        place = np.argsort(self.nearest(trial, len(self.centres)), axis=1)
        at = np.take_along_axis(place, self.nearest(sample, 1)[:, 0][near], axis=1)
        return int(np.sort(at.ravel())[int(np.ceil(recall * at.size)) - 1]) + 1


def _read(batch, width: int):
    """Ids and vectors of a batch, without vectors that have no direction; shorter ones are filled up with zeros."""
    lists = batch.column(1)
    size = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
    with np.errstate(over="ignore"):
        length = (vectors * vectors).sum(axis=1)
    keep = (length > 0) & np.isfinite(length)
    return batch.column(0).to_numpy()[keep], vectors[keep]


def _listed(model, visits: int):
    """Each vector with its nearest lists; ``place`` 0 is its own."""

    def run(batches):
        width = len(model.value.rotation)
        for batch in batches:
            ids, vectors = _read(batch, width)
            if len(ids):
                lists = model.value.nearest(_unit(vectors), visits)
                n = lists.shape[1]
                data = pa.array([v.tobytes() for v in vectors], pa.binary()).take(pa.array(np.repeat(np.arange(len(ids)), n)))
                columns = [pa.array(np.repeat(ids, n)), data, pa.array(lists.ravel().astype(np.int32)), pa.array(np.tile(np.arange(n, dtype=np.int32), len(ids)))]
                yield pa.record_batch(columns, ["id", "vector", "list", "place"])

    return run


def _packed(limit: int):
    """Blocks of at most ``limit`` rows of one list and part; rows come sorted by both."""

    def run(batches):
        held, group = [], None
        for batch in batches:
            rows = list(zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns)))
            for row in rows:
                if held and (row[:2] != group or len(held) == limit):
                    yield block(group, held)
                    held = []
                group = row[:2]
                held.append(row[2:])
        if held:
            yield block(group, held)

    def block(group, rows):
        ids, bounds, vectors = zip(*rows)
        data = [np.array(ids, np.int64).tobytes(), np.array(bounds, np.float64).tobytes(), b"".join(vectors)]
        return pa.record_batch([pa.array([group[0]], pa.int32()), pa.array([group[1]], pa.int32()), *(pa.array([d], pa.binary()) for d in data)], ["list", "part", "ids", "bounds", "vectors"])

    return run


def scan(columns: np.ndarray, query: np.ndarray, rows: np.ndarray, bound: float) -> np.ndarray:
    """Those of ``rows`` whose squared distance to ``query`` may be within ``bound``, dimensions (lines of ``columns``) read in blocks."""
    d = len(columns)
    partial = np.zeros(len(rows))
    for at in range(0, d, STEP):
        read = min(at + STEP, d)
        apart = columns[at:read, rows] - query[at:read, None]
        partial += (apart * apart).sum(axis=0)
        most = bound * (read / d) * (1 + DOUBT / np.sqrt(read)) ** 2 if read < d else bound
        near = partial <= most + 1e-5
        if not near.all():
            rows, partial = rows[near], partial[near]
    return rows


def _search(model, k: int):
    def best(columns, vectors, ids, lengths, query, turned, own, bound):
        found = np.zeros(0, np.int64)
        scores = np.zeros(0)
        length = np.sqrt((query * query).sum())
        for at in range(0, len(ids), 512):
            rows = np.arange(at, min(at + 512, len(ids)))
            rows = scan(columns, turned, rows[ids[rows] != own], bound)
            near = (vectors[rows] * query).sum(axis=1) / (lengths[rows] * length)
            found, scores = np.append(found, rows), np.append(scores, near)
            order = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[order], scores[order]
            if len(found) == k:
                bound = min(bound, 2 - 2 * scores[-1])
        return ids[found], scores

    def run(batches):
        rotation = model.value.rotation
        d = len(rotation)
        for batch in batches:
            for q_ids, q_bounds, q_vectors, c_ids, c_vectors in zip(*batch.columns):
                q_ids, c_ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (q_ids, c_ids))
                bounds = np.frombuffer(q_bounds.as_buffer(), np.float64)
                queries, vectors = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, d) for x in (q_vectors, c_vectors))
                lengths = np.sqrt((vectors * vectors).sum(axis=1))
                columns = np.ascontiguousarray((_unit(vectors) @ rotation).T)
                turned = _unit(queries) @ rotation
                found = [best(columns, vectors, c_ids, lengths, *q) for q in zip(queries, turned, q_ids, bounds)]
                size = [len(f[0]) for f in found]
                ids, scores = (np.concatenate([f[c] for f in found]) for c in (0, 1))
                yield pa.record_batch([pa.array(np.repeat(q_ids, size)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def near_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` rows found nearest by cosine, itself left out.

    ``recall`` is the share of true neighbours that the visited lists should
    hold.  Centres are fitted on about ``SAMPLE`` vectors; every vector is in a
    list and can be found.  Tables below two lists' worth are searched whole.

    Vectors that are null, zero or hold a null, infinite or not-a-number
    component take no part, nor do null ids.  Shorter vectors count as filled
    up with zeros.  Returns query_id, rank (from 1), vec_id and score, the
    cosine of the original vectors; ties go to the smaller id.  Rows that
    repeat an id are candidates each, but never for their own id.  A query
    gets fewer rows only where there are fewer candidates.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("query"))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    spark = rows.sparkSession
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = int(min(1, SAMPLE / count) * (1 << 30))
    drawn = rows.select("id", "vector").where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= share).limit(2 * SAMPLE).toArrow()
    sample = [_read(b, width)[1] for b in drawn.to_batches()]
    sample = _unit(np.concatenate([*sample, np.eye(1, width)])[: max(1, sum(map(len, sample)))])
    model = Lists(sample, max(1, min(LISTS, count // LIST, len(sample) // 8)), k, recall)
    shared = spark.sparkContext.broadcast(model)

    listed = "id long, vector binary, list int, place int"
    candidates = saved(rows.select("id", "vector").mapInArrow(_listed(shared, 1), listed))
    # a list is cut into parts, so that none is too large for one task
    parts = candidates.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("size"))
    parts = F.broadcast(saved(parts))  # as many rows as lists

    def packed(side: DataFrame, limit: int) -> DataFrame:
        side = side.select("list", "part", "id", "bound", "vector").repartition("list", "part").sortWithinPartitions("list", "part")
        return side.mapInArrow(_packed(limit), "list int, part int, ids binary, bounds binary, vectors binary")

    own_part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    blocks = saved(packed(candidates.join(parts, "list").select("*", own_part).withColumn("bound", F.lit(0.0)), BLOCK)).select("list", "part", F.col("ids").alias("c_ids"), F.col("vectors").alias("c_vectors"))

    def search(queries: DataFrame) -> DataFrame:
        asked = queries.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        tiles = packed(asked, QUERIES).join(blocks, ["list", "part"])
        return tiles.select("ids", "bounds", "vectors", "c_ids", "c_vectors").mapInArrow(_search(shared, k), "query_id long, vec_id long, score double")

    queries = rows.where("query").select("id", "vector").dropDuplicates(["id"]).mapInArrow(_listed(shared, len(model.centres)), listed)
    # lists without enough candidates don't count as visits
    before = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    queries = queries.join(parts.select("list", "size"), "list").withColumn("met", F.coalesce(F.sum("size").over(before), F.lit(0)))
    queries = saved(queries.where((F.col("place") < model.visits) | (F.col("met") <= k)).drop("size", "met"))
    first = saved(search(queries.where("place = 0").withColumn("bound", F.lit(float("inf")))))
    bounds = _best(first, k).groupBy("query_id").agg(F.when(F.count("*") == k, 2 - 2 * F.min("score")).otherwise(float("inf")).alias("bound"))
    rest = queries.where("place > 0").join(bounds.withColumnRenamed("query_id", "id"), "id", "left").fillna(float("inf"), ["bound"])
    return _best(first.unionByName(search(rest)), k).select("query_id", "rank", "vec_id", "score")
