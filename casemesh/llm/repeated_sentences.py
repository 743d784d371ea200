"""Removal of sentences that repeat earlier ones, by hashing runs of consecutive sentences.

From each sentence on, and up to each sentence, the shortest run with enough
sentences and words is hashed, so every sentence of a repeated passage lies in
a run within the passage.  A text of fewer sentences is one run.  A run that occurs more than once in the corpus stays where it occurs first, by
document id and place; every sentence of its other occurrences goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemesh.llm import textbytes as tb

RUN = 2  # sentences in a run
RUN_WORDS = 10  # words it holds at least, so that short phrases may recur
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True
# Sentence marks of other scripts, by their UTF-8 bytes: Chinese and Japanese, Indic, Arabic and Urdu, Armenian, Ethiopic, Burmese, Khmer, Tibetan.
_MARKS = {n: np.array([int.from_bytes(c.encode(), "big") for c in "。！？．｡।॥؟۔։።፧။។།" if len(c.encode()) == n]) for n in (2, 3)}
_LEADS = np.zeros(256, bool)  # first bytes of these marks, and of Chinese characters and kana
_LEADS[[0xD6, 0xD8, 0xDB, 0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF]] = True


def _words(part: tb.Slice) -> tuple[tb.Slice, tb.Words]:
    """The slice with a full stop for each byte of other scripts' sentence marks, and its words.

    Chinese and Japanese put no spaces between words; there each character counts as one.
    """
    at = np.flatnonzero(_LEADS[part.data])
    if not len(at):
        return part, tb.words(part, tb.ALPHANUMERIC)
    ahead = np.append(part.data, np.zeros(2, np.uint8)).astype(np.int64)
    two = ahead[at] << 8 | ahead[at + 1]
    three = two << 8 | ahead[at + 2]
    data = part.data.copy()
    for size, code in ((2, two), (3, three)):
        marks = at[np.isin(code, _MARKS[size])]
        for k in range(size):
            data[marks + k] = ord(".")
    part = part._replace(data=data)
    found = tb.words(part, tb.ALPHANUMERIC)
    single = at[((two >= 0xE381) & (two <= 0xE383)) | ((two >= 0xE390) & (two <= 0xE9BF))]
    cuts = np.unique(np.concatenate([single, single + 3]))
    word = np.searchsorted(found.start, cuts, side="right") - 1
    cuts = cuts[(word >= 0) & (cuts > found.start[word]) & (cuts < found.end[word])] if len(found.start) else cuts[:0]
    if not len(cuts):
        return part, found
    start, end = np.sort(np.append(found.start, cuts)), np.sort(np.append(found.end, cuts))
    return part, tb.Words(start, end, tb.span_hashes(data, start, end, tb.FOLDED_VALUES), np.searchsorted(start, part.offsets))


def _sentences(part: tb.Slice, found: tb.Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first word of each sentence, and of the first sentence of each text."""
    ends = np.concatenate([[0], np.cumsum(_ENDS[part.data])])
    new = np.ones(len(found.start), bool)
    new[1:] = ends[found.start[1:]] > ends[found.end[:-1]]
    new[found.first[:-1][found.first[:-1] < len(new)]] = True
    begin = np.flatnonzero(new)
    return begin, np.searchsorted(begin, found.first)


def _spans(edge: np.ndarray, first: np.ndarray, run: int, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First sentence of each run and the one after its last; sentence k holds the words from ``edge[k]`` to ``edge[k + 1]``."""
    at = np.arange(len(edge) - 1)
    text = np.searchsorted(first, at, side="right") - 1
    least = np.minimum(run, first[text + 1] - first[text])
    ahead = np.maximum(at + least, np.searchsorted(edge, edge[at] + run_words))
    back = np.minimum(at + 1 - least, np.searchsorted(edge, edge[at + 1] - run_words, side="right") - 1)
    fits, fits_back = ahead <= first[text + 1], back >= first[text]
    # most runs up to a sentence are also the run from their first sentence on
    fits_back &= ahead[np.maximum(back, 0)] != at + 1
    return np.append(at[fits], back[fits_back]), np.append(ahead[fits], at[fits_back] + 1)


def _runs(run: int, run_words: int):
    def find(batches):
        for batch in batches:
            for part in tb.slices(batch.column(1)):
                part, words = _words(part)
                begin, first = _sentences(part, words)
                if not len(begin):
                    continue
                edge = np.append(begin, len(words.hash))
                at, end = _spans(edge, first, run, run_words)
                text = np.searchsorted(first, at, side="right") - 1
                power, inverse = tb.powers(len(words.hash) + 1)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * power[:-1])])
                a, b = edge[at], edge[end]
                print_ = tb.mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
                rows = pa.array(part.first + text)
                yield pa.record_batch(
                    [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(at - first[text]), pa.array(end - at), pa.array(print_.view(np.int64))],
                    ["id", "doc", "at", "size", "run"],
                )

    return find


def _cut(at: int):
    """Take the sentences of the listed runs out of each text, each with what follows up to the next."""

    def clean(batches):
        for batch in batches:
            texts, repeats = batch.column(at), batch.column(batch.num_columns - 1)
            cleaned, total, gone = texts.to_pylist(), [], []
            for part in tb.slices(texts):
                marked, words = _words(part)
                begin, first = _sentences(marked, words)
                for k in range(len(part.offsets) - 1):
                    a, b = first[k], first[k + 1]
                    total.append(int(b - a))
                    found = repeats[part.first + k].as_py()
                    drop = sorted({s for r in found or () for s in range(r["at"], r["at"] + r["size"])})
                    gone.append(len(drop))
                    if drop:
                        edges = np.append(words.start[begin[a:b]], part.offsets[k + 1])
                        keep = np.ones(int(part.offsets[k + 1] - part.offsets[k]), bool)
                        for s in drop:
                            keep[edges[s] - part.offsets[k] : edges[s + 1] - part.offsets[k]] = False
                        cleaned[part.first + k] = part.data[part.offsets[k] : part.offsets[k + 1]][keep].tobytes().decode()
            columns = batch.columns[:-1]
            columns[at] = pa.array(cleaned, texts.type)
            yield pa.record_batch([*columns, pa.array(total, pa.int64()), pa.array(gone, pa.int64())], [*batch.schema.names[:-1], "n_sentences", "n_removed"])

    return clean


def remove_repeated_sentences(docs: DataFrame, run: int = RUN, run_words: int = RUN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated runs of at least ``run`` sentences and ``run_words`` words; adds n_sentences and n_removed.

    Sentences end at a full stop, exclamation or question mark or a line break
    and are compared by their words, with A-Z as a-z.  A null text stays null.
    Rows that repeat both id and text are one document; a null id comes last.
    Input columns called n_sentences or n_removed are replaced, all others stay.
    """
    docs = docs.drop("n_sentences", "n_removed")
    free = "_" * max(map(len, docs.columns))  # longer than any input column's name with what follows it
    found_runs, run_doc = f"{free}runs", f"{free}doc"
    key = F.xxhash64(id_col, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key.alias("doc"))
    kind = texts.schema["id"].dataType.simpleString()
    runs = texts.mapInArrow(_runs(run, run_words), f"id {kind}, doc long, at long, size long, run long")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "doc", "at")
    firsts = runs.groupBy("run").agg(F.min(place).alias("f"), F.max(place).alias("l")).where("f <> l").select("run", F.col("f.doc").alias("f_doc"), F.col("f.at").alias("f_at"))
    again = runs.join(firsts, "run").where("doc <> f_doc or at <> f_at").groupBy("doc").agg(F.collect_set(F.struct("at", "size")).alias(found_runs))
    found = docs.withColumn(run_doc, key).join(again.withColumnRenamed("doc", run_doc), run_doc, "left").select(*docs.columns, found_runs)
    schema = docs.select("*", F.lit(0).cast("long").alias("n_sentences"), F.lit(0).cast("long").alias("n_removed")).schema
    return found.mapInArrow(_cut(docs.columns.index(text_col)), schema)
