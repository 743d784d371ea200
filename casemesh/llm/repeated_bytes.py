"""Removal of long byte strings that occur more than once in a corpus, with suffix arrays per shard.

Every window of ``length`` bytes that also starts anywhere else, in the same
or another text, is found and all its occurrences are covered.  Comparing
each shard's suffix array with every other one would grow with the square of
the corpus, so shards are formed by content, which brings equal windows
together:

1. Each window belongs to its anchor, the 40-byte piece in it with the least
   hash.  Equal windows have equal anchors.  Neighbouring windows with one
   anchor form a segment, about 280 bytes long.
2. Windows whose anchor occurs once are not repeated.  Segments that occur
   more than once as a whole are repeated whole; they are only counted.
3. The distinct segments of each remaining anchor go to one shard.  Its suffix
   array and common prefixes show which windows are equal.
4. An anchor with very many distinct segments is dealt out to several shards.
   Each gives the distinct windows it has, and a binary search over these
   sorted lists finds what shards have in common.

Matches never cross texts.  Nothing is sampled or capped.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemesh.llm import textbytes as tb
from casemesh.llm.store import saved
from casemesh.llm.suffix_array import repeated_windows

ANCHOR = 40
SHARD_BYTES = 256 << 10
SHARE = 2048  # distinct segments of one anchor that one shard takes
PART = 100_000  # windows of split anchors whose lists are merged together
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values)
    rows = np.full((-(-n // width), width), np.iinfo(np.uint64).max, np.uint64)
    rows.ravel()[:n] = values
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def _segments(part: tb.Slice, length: int):
    """Text number, begin of the first window, windows, anchor hash and whole hash of each segment."""
    found = []
    for at in range(0, max(0, len(part.data) - length + 1), tb.SLICE_BYTES):  # a very long text goes in pieces
        data = part.data[at : at + tb.SLICE_BYTES + length - 1]
        power, inverse = tb.powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(tb.BYTE_VALUES[data] * power[:-1], out=total[1:])
        pieces = tb.mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
        places = np.arange(len(pieces), dtype=np.uint64)
        anchor = (_least((pieces & _HIGH) | places, length - ANCHOR + 1) & _LOW).astype(np.int64)
        begin = np.arange(len(anchor))
        text = np.searchsorted(part.offsets, at + begin, side="right") - 1
        inside = at + begin + length <= part.offsets[text + 1]
        begin, anchor, text = begin[inside], anchor[inside], text[inside]
        if not len(begin):
            continue
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
        windows = np.diff(np.append(new, len(begin)))
        first = begin[new]
        whole = tb.mix((total[first + windows + length - 1] - total[first]) * inverse[first] + windows.astype(np.uint64))
        found.append((text[new], at + first - part.offsets[text[new]], windows, pieces[anchor[new]].view(np.int64), whole.view(np.int64)))
    return [np.concatenate(x) for x in zip(*found)] if found else None


def _find_segments(length: int):
    def run(batches):
        for batch in batches:
            for part in tb.slices(batch.column(1)):
                if found := _segments(part, length):
                    text, *columns = found
                    doc = batch.column(0).take(pa.array(part.first + text))
                    yield pa.record_batch([doc, *map(pa.array, columns)], ["doc", "begin", "windows", "anchor", "segment"])

    return run


def _cut_segments(length: int):
    """The bytes of the wanted segments of each text."""

    def run(batches):
        for batch in batches:
            for part in tb.slices(batch.column(0)):
                data = part.data.tobytes()
                rows = [
                    (w["anchor"], w["share"], w["segment"], w["whole"], w["split"], data[o + w["begin"] : o + w["begin"] + w["windows"] + length - 1])
                    for o, wanted in zip(part.offsets.tolist(), batch.column(1).slice(part.first, len(part.offsets) - 1).to_pylist())
                    for w in wanted
                ]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _CUT.types)], schema=_CUT)

    return run


_CUT = pa.schema([("anchor", pa.int64()), ("share", pa.int32()), ("segment", pa.int64()), ("whole", pa.bool_()), ("split", pa.bool_()), ("data", pa.binary())])


def _search_shards(length: int, parts: int):
    """Runs of repeated windows in each segment; for split anchors also the shard's distinct windows, as a sorted list for each part of their hashes.

    Rows come sorted by anchor and share, so a shard ends only between two of these.
    """

    def search(rows: list):
        data = np.frombuffer(b"".join(r[5] for r in rows), np.uint8)
        sizes = np.array([len(r[5]) for r in rows])
        start = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(rows)), sizes)
        wanted = np.arange(len(data)) - start[owner] <= sizes[owner] - length
        begin, group = repeated_windows(data, wanted, length)
        _, group, count = np.unique(group, return_inverse=True, return_counts=True)
        whole, split = (np.array([r[k] for r in rows]) for k in (3, 4))
        again = (count[group] > 1) & ~whole[owner[begin]]
        hit = np.sort(begin[again])
        new = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)])) if len(hit) else hit
        last = np.append(new[1:], len(hit)) - 1 if len(hit) else hit
        segment = np.array([r[2] for r in rows], np.int64)
        own = owner[hit[new]]
        out = [segment[own], hit[new] - start[own], hit[last] + 1 - start[own]]
        none = np.zeros(len(new), np.int32)
        yield pa.record_batch([*map(pa.array, out), pa.array(none), pa.nulls(len(new), pa.binary())], _HITS)
        shown = np.flatnonzero(split[owner[begin]])
        if len(shown):  # one window of each group, in sorted lists
            one = shown[np.unique(group[shown], return_index=True)[1]]
            one = one[np.argsort(begin[one])]
            at = begin[one]
            windows = np.zeros(len(at), _WINDOW)
            windows["print"] = tb.span_hashes(data, at, at + length)
            windows["segment"], windows["at"] = segment[owner[at]], at - start[owner[at]]
            windows["alone"] = (count[group[one]] == 1) & ~whole[owner[at]]
            windows = windows[np.argsort(windows["print"])]
            lists = _by_part(windows, parts)
            zero = np.zeros(len(lists), np.int64)
            yield pa.record_batch([pa.array(zero)] * 3 + [pa.array([k for k, _ in lists], pa.int32()), pa.array([w.tobytes() for _, w in lists], pa.binary())], _HITS)

    def run(batches):
        rows, size, seen = [], 0, set()
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[:2] != rows[-1][:2]:
                    seen = set()
                    if size >= SHARD_BYTES:
                        yield from search(rows)
                        rows, size = [], 0
                if row[2] not in seen:  # repeated input rows cut the same segment
                    seen.add(row[2])
                    rows.append(row)
                    size += len(row[5])
        if rows:
            yield from search(rows)

    return run


_HITS = ["segment", "from", "to", "part", "windows"]
_WINDOW = np.dtype([("print", "<u8"), ("segment", "<i8"), ("at", "<i8"), ("alone", "?")])


def _by_part(windows: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
    """Cut windows sorted by hash into ``parts`` equal ranges of hashes; empty ones are left out."""
    edges = np.searchsorted(windows["print"], np.array([(k << 64) // parts for k in range(1, parts)], np.uint64))
    return [(k, w) for k, w in enumerate(np.split(windows, edges)) if len(w)]


def _merge_shards(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Windows that are alone in their shard but that a binary search finds in another one's list."""
    lists = [np.frombuffer(w.as_buffer(), _WINDOW) for w in table["windows"]]
    every = np.sort(np.concatenate([w["print"] for w in lists]))
    found = []
    for w in lists:
        times = np.searchsorted(every, w["print"], side="right") - np.searchsorted(every, w["print"], side="left")
        found.append(w[(times > 1) & w["alone"]])
    found = np.concatenate(found)
    return pa.table({"segment": pa.array(found["segment"]), "from": pa.array(found["at"]), "to": pa.array(found["at"] + 1)})


def with_repeats(docs: DataFrame, length: int = 200, text_col: str = "text", out_col: str = "repeats", share: int = SHARE) -> DataFrame:
    """``docs`` with the byte ranges of each text that repeated strings of ``length`` bytes cover.

    ``out_col`` is an array of (begin, end) in UTF-8 bytes, neither sorted nor
    merged; null if there is none.  A null text has none.  Rows are kept as
    they are, also repeated ones, which repeat each other's text.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must exceed {ANCHOR} bytes")
    key = F.xxhash64(*[c for c in docs.columns if dict(docs.dtypes)[c] in ("bigint", "int", "string")])
    texts = docs.select(key.alias("doc"), F.col(text_col).alias("text"))
    every = texts.mapInArrow(_find_segments(length), "doc long, begin long, windows long, anchor long, segment long")
    shared = every.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("segment") < F.max("segment")).alias("several")).where("n > 1")
    found = saved(every.join(shared, "anchor"))

    distinct = found.groupBy("segment").agg(
        F.count("*").alias("times"), F.first("anchor").alias("anchor"), F.first("windows").alias("windows"),
        F.first("n").alias("n"), F.first("several").alias("several"), F.min(F.struct("doc", "begin")).alias("place"),
    )
    distinct = saved(distinct)
    whole = distinct.where("times > 1").select("segment", F.lit(0).cast("long").alias("from"), F.col("windows").alias("to"))
    shares = F.ceil(F.col("n") / share).cast("int")
    wanted = distinct.where("several").select(
        F.col("place.doc").alias("doc"),
        F.struct(
            F.col("place.begin").alias("begin"), "windows", "anchor", "segment", F.pmod("segment", shares).cast("int").alias("share"),
            (F.col("times") > 1).alias("whole"), (shares > 1).alias("split"),
        ).alias("w"),
    )
    cut = texts.join(wanted.groupBy("doc").agg(F.collect_list("w").alias("w")), "doc").select("text", "w")
    cut = cut.mapInArrow(_cut_segments(length), "anchor long, share int, segment long, whole boolean, split boolean, data binary")
    shards = cut.repartition("anchor", "share").sortWithinPartitions("anchor", "share")
    split = distinct.where("several").where(F.col("n") > share).agg(F.sum("windows")).first()[0] or 0
    hits = saved(shards.mapInArrow(_search_shards(length, split // PART + 1), "segment long, from long, to long, part int, windows binary"))
    merged = hits.where("windows is not null").groupBy("part").applyInArrow(_merge_shards, "segment long, from long, to long")
    partly = hits.where("windows is null").select("segment", "from", "to").unionByName(merged)

    ranges = found.select("doc", "begin", "segment").join(whole.unionByName(partly), "segment")
    ranges = ranges.select("doc", F.struct((F.col("begin") + F.col("from")).alias("begin"), (F.col("begin") + F.col("to") + length - 1).alias("end")).alias("r"))
    ranges = ranges.groupBy("doc").agg(F.collect_set("r").alias(out_col))
    name = "doc" if "doc" not in docs.columns else "doc_key_of_repeats"
    return docs.withColumn(name, key).join(ranges.withColumnRenamed("doc", name), name, "left").drop(name)


def merged_ranges(ranges: list | None) -> list[tuple[int, int]]:
    """Sorted ranges, with overlapping and touching ones joined."""
    out = []
    for r in sorted((r["begin"], r["end"]) for r in ranges or []):
        if out and r[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], r[1]))
        else:
            out.append(r)
    return out


def remaining(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """What merged ranges leave of a text."""
    edges = [0, *(x for r in ranges for x in r), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """``docs`` without the repeated strings in its texts; characters cut in half go as a whole.

    Rows, other columns and null texts stay as they are; a text may become empty.
    """
    found = with_repeats(docs, length, text_col, "ranges_of_repeats")

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            cleaned = [
                t if not r else remaining(t.encode(), merged_ranges(r)).decode(errors="ignore")
                for t, r in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())
            ]
            columns = batch.columns[:-1]
            columns[at] = pa.array(cleaned, batch.column(at).type)
            yield pa.record_batch(columns, batch.schema.names[:-1])

    return found.select(*docs.columns, "ranges_of_repeats").mapInArrow(run, docs.schema)


def repeat_digest(docs: DataFrame, length: int = 200, share: int = SHARE) -> DataFrame:
    """What removing repeated strings leaves of each document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""

    def run(batches):
        for batch in batches:
            rows = []
            for t, r in zip(batch.column(1), batch.column(2).to_pylist()):
                t, r = (t.as_buffer().to_pybytes() if t.is_valid else b""), merged_ranges(r)
                rows.append((len(t), sum(b - a for a, b in r), len(r), hashlib.sha256(remaining(t, r)).hexdigest()))
            yield pa.record_batch([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_repeats(docs.select("doc_id", "text"), length, share=share)
    return found.select("doc_id", "text", "repeats").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
