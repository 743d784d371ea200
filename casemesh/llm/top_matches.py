"""Exact top-k search by inner product, one term at a time over postings.

Vectors are packed in blocks.  A block of candidates stores, for each term,
its postings: which rows hold the term and with what weight.  A query's terms
add their weighted postings to an array with one score per candidate; the best
of each block are selected and merged.  Every query meets every block, so the
result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096  # candidates, and queries, scored together


def _pack(batches):
    """Blocks of vectors as (ids, weights, width): one row of weights per term."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            vectors = part.column(1)
            size = np.diff(vectors.offsets.to_numpy())
            width = int(size.max(initial=0))
            weights = np.zeros((len(size), width), np.int64)  # a shorter vector lacks the last terms
            row = np.repeat(np.arange(len(size)), size)
            weights[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten().to_numpy(zero_copy_only=False)
            ids = part.column(0).to_numpy().astype(np.int64)
            yield pa.record_batch([pa.array([ids.tobytes()]), pa.array([np.ascontiguousarray(weights.T).tobytes()]), pa.array([width], pa.int32())], ["ids", "weights", "width"])


def _check_range(queries: np.ndarray, candidates: np.ndarray) -> None:
    """Refuse weights whose scores might not fit into 64 bits."""
    terms = min(len(queries), len(candidates))
    largest = [np.abs(side[:terms].astype(float)).max(axis=1, initial=0) for side in (queries, candidates)]
    if largest[0] @ largest[1] >= 2.0**62:
        raise OverflowError("components are too large for exact scores; use a smaller scale")


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of each query (row) with each candidate (column); both inputs hold a row per term."""
    out = np.zeros((queries.shape[1], candidates.shape[1]), np.int64)
    for wanted, weights in zip(queries, candidates):
        rows, posted = np.flatnonzero(wanted), np.flatnonzero(weights)
        if len(rows) * 2 > len(wanted) and len(posted) * 2 > len(weights):
            for q in rows:  # most rows hold the term: add the whole line
                out[q] += wanted[q] * weights
        elif len(rows) and len(posted):
            for q in rows:
                out[q, posted] += wanted[q] * weights[posted]
    return out


def _search(k: int):
    def best(row: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            at = np.flatnonzero(row >= least)  # ties included
        else:
            at = np.arange(len(row))
        return at[np.lexsort((ids[at], -row[at]))][:k]

    def run(batches):
        for batch in batches:
            for q_ids, q_weights, q_width, c_ids, c_weights, c_width in zip(*batch.columns):
                q_ids, c_ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (q_ids, c_ids))
                queries = np.frombuffer(q_weights.as_buffer(), np.int64).reshape(q_width.as_py(), len(q_ids))
                candidates = np.frombuffer(c_weights.as_buffer(), np.int64).reshape(c_width.as_py(), len(c_ids))
                _check_range(queries, candidates)
                for at in range(0, len(q_ids), 256):
                    found = []
                    for q, row in zip(q_ids[at : at + 256], scores(queries[:, at : at + 256], candidates)):
                        other = c_ids != q
                        row, ids = row[other], c_ids[other]
                        found += [(q, ids[i], row[i]) for i in best(row, ids)]
                    yield pa.record_batch([pa.array(np.array([f[c] for f in found], np.int64)) for c in range(3)], ["query_id", "vec_id", "score"])

    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows of largest inner product.

    Components are turned into floor(scale * x).  Vectors that are null or hold
    a null, infinite or not-a-number component take no part, nor do null ids.
    A shorter vector counts as filled up with zeros.  Components so
    large that a score might pass 64 bits fail the job.  Ties go to the smaller
    id.  Returns query_id, rank (from 1), vec_id and score; rows that repeat an
    id are candidates each, but never for their own id.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weight = lambda x: F.floor(x.cast("double") * scale).cast("long")
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, weight).alias("vector"), is_query.alias("query"))
    packed = "ids binary, weights binary, width int"
    candidates = rows.select("id", "vector").mapInArrow(_pack, packed)
    # the query set is gathered in blocks, which then visit groups of candidate blocks
    asked = rows.where("query").select("id", "vector")
    parts = max(1, -(-asked.count() // BLOCK))
    queries = asked.dropDuplicates(["id"]).repartition(parts, "id").mapInArrow(_pack, packed).toDF("q_ids", "q_weights", "q_width")
    groups = max(8, rows.count() // (4 * BLOCK))
    queries = queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    candidates = candidates.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    tiles = queries.join(candidates, "group").select("q_ids", "q_weights", "q_width", "ids", "weights", "width")
    found = tiles.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
