"""Finding and removing benchmark passages in training texts.

The word n-grams of the benchmark are a small set that every task holds.
Documents are scanned once, without a shuffle: each window of words is looked
up by its hash and verified word by word.  A benchmark beyond ``INDEX_BYTES``
is scanned in slices of that size, one after another; each row carries its
unchanged text and the hits so far from scan to scan.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemesh.llm import textbytes as tb
from casemesh.llm.store import saved

INDEX_BYTES = 16 << 20  # benchmark text that one scan holds in memory


def _normal(words: tb.Words, data: bytes, k: int, length: int) -> bytes:
    """``length`` words from word ``k`` on, with A-Z as a-z and one space between them."""
    return b" ".join(data[words.start[i] : words.end[i]] for i in range(k, k + length)).lower()


def window_index(items: list[tuple[str, str | None]], length: int) -> dict[int, dict[int, dict[bytes, list[str]]]]:
    """By number of words, then by hash: the windows and the items that hold each.

    An item of fewer than ``length`` words is one window; an item without
    words has none.
    """
    index: dict = {}
    ids = [i for i, _ in items]
    for part in tb.slices(pa.array([t for _, t in items], pa.string())):
        found, data = tb.words(part, tb.ALPHANUMERIC), part.data.tobytes()
        for k in range(len(part.offsets) - 1):
            a, b = int(found.first[k]), int(found.first[k + 1])
            size = min(length, b - a)
            if not size:
                continue
            for at, h in zip(range(a, b), tb.runs(found.hash[a:b], size).tolist()):
                owners = index.setdefault(size, {}).setdefault(h, {}).setdefault(_normal(found, data, at, size), [])
                if ids[part.first + k] not in owners:
                    owners.append(ids[part.first + k])
    return index


def _scan(index):
    """Per row: number of words, word ranges that windows cover, items found; added to those of an earlier scan, if given."""

    def run(batches):
        windows = index.value
        known = {size: np.array(sorted(hashes), np.uint64) for size, hashes in windows.items()}
        for batch in batches:
            for part in tb.slices(batch.column(1)):
                found, data = tb.words(part, tb.ALPHANUMERIC), None
                texts = len(part.offsets) - 1
                hits: list[list] = [[] for _ in range(texts)]
                items: list[set] = [set() for _ in range(texts)]
                if batch.num_columns > 2:
                    before, named = (c.slice(part.first, texts).to_pylist() for c in batch.columns[2:])
                    hits, items = [[(r["begin"], r["end"]) for r in h] for h in before], [set(x) for x in named]
                for size, hashes in known.items():
                    grams = tb.runs(found.hash, size)
                    place = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
                    at = np.flatnonzero(hashes[place] == grams)
                    text = np.searchsorted(found.first, at, side="right") - 1
                    inside = at + size <= found.first[text + 1]
                    for k, t in zip(at[inside].tolist(), text[inside].tolist()):
                        data = data or part.data.tobytes()
                        if owners := windows[size][int(grams[k])].get(_normal(found, data, k, size)):
                            hits[t].append((k - int(found.first[t]), k - int(found.first[t]) + size))
                            items[t].update(owners)
                rows = batch.column(0).slice(part.first, texts)
                ranges = [[{"begin": a, "end": b} for a, b in merged(h)] for h in hits]
                yield pa.record_batch(
                    [rows, pa.array(np.diff(found.first)), pa.array(ranges, _RANGES), pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))],
                    ["row", "n_words", "hits", "items"],
                )

    return run


_RANGES = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
_FOUND = "n_words long, hits array<struct<begin: long, end: long>>, items array<string>"


def merged(ranges) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, row_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Words of each document that occur in a window of ``length`` words of the benchmark.

    Words are runs of letters and digits, with A-Z as a-z.  Returns for every
    row: ``row_col``, n_words, hits (merged ranges of word numbers), items (ids
    of the items found, as sorted text).  Null texts have no words.  An item
    without an id marks words but is not listed.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("i"), F.col(item_text_col).alias("t"))
    texts = docs.select(F.col(row_col).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {texts.schema['row'].dataType.simpleString()}, {_FOUND}"
    texts, index = _marked(texts, 1, items, length, index_bytes)
    return texts.mapInArrow(_scan(index), schema).withColumnRenamed("row", row_col)


def _marked(docs: DataFrame, at: int, items: DataFrame, length: int, index_bytes: int):
    """``docs`` and the index of the benchmark's last slice; if there are others, with their hits and items as two more columns."""
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    slices = -(-size // index_bytes) or 1
    hits, items_found = (F.lit(None).cast(kind) for kind in ("array<struct<begin: long, end: long>>", "array<string>"))
    schema = docs.select("*", hits.alias("hits"), items_found.alias("items")).schema
    for k in range(slices):
        part = items if slices == 1 else items.where(F.pmod(F.xxhash64("t"), F.lit(slices)) == k)
        index = docs.sparkSession.sparkContext.broadcast(window_index([tuple(r) for r in part.collect()], length))
        if k < slices - 1:
            docs = saved(docs.mapInArrow(_mark(index, at, len(schema) - 2), schema))
    return docs, index


def _numbered(batch: pa.RecordBatch, at: int, width: int) -> pa.RecordBatch:
    """Row number and text, with what earlier scans added after the first ``width`` columns."""
    columns = [pa.array(range(batch.num_rows), pa.int64()), batch.column(at), *batch.columns[width:]]
    return pa.record_batch(columns, ["row", "text", "hits", "items"][: len(columns)])


def _mark(index, at: int, width: int):
    def run(batches):
        for batch in batches:
            done = 0
            for found in _scan(index)([_numbered(batch, at, width)]):
                rows = batch.slice(done, found.num_rows)
                done += found.num_rows
                yield pa.record_batch([*rows.columns[:width], *found.columns[2:]], [*batch.schema.names[:width], "hits", "items"])

    return run


def remove_overlap(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, text_col: str = "text", most: float = 0.5, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """``docs`` without benchmark passages.

    Passages are cut out of a text from their first to their last word.  A
    document of which more than the share ``most`` of the words is hit goes as
    a whole.  Other rows, null texts and other columns stay as they are.
    """
    items = benchmark.select(F.lit(None).cast("string").alias("i"), F.col("text").alias("t"))
    at = docs.columns.index(text_col)
    marked, index = _marked(docs, at, items, length, index_bytes)
    return marked.mapInArrow(_cut(index, at, len(docs.columns), most), docs.schema)


def _cut(index, at: int, width: int, most: float):
    def run(batches):
        for batch in batches:
            text = batch.column(at)
            keep, cleaned = [], text.to_pylist()
            for found in _scan(index)([_numbered(batch, at, width)]):
                for row, n, hits in zip(*(c.to_pylist() for c in found.columns[:3])):
                    keep.append(sum(h["end"] - h["begin"] for h in hits) <= most * n)
                    if hits and keep[-1]:
                        cleaned[row] = _without(cleaned[row], hits)
            columns = batch.columns[:width]
            columns[at] = pa.array(cleaned, text.type)
            yield pa.record_batch(columns, batch.schema.names[:width]).filter(pa.array(keep, pa.bool_()))

    return run


def _without(text: str, hits: list) -> str:
    data = text.encode()
    (part,) = tb.slices(pa.array([text], pa.string()))
    found = tb.words(part, tb.ALPHANUMERIC)
    edges = [0, *(int(x) for h in hits for x in (found.start[h["begin"]], found.end[h["end"] - 1])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def overlap_digest(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Counts of hit words and the items found in each document, with a digest of the item list."""
    found = benchmark_overlap(docs, benchmark, length)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["begin"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
