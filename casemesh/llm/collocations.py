"""Phrase collocations by stripes: per prefix, a counter of the words that follow it.

A phrase is a run of words within a piece of text between punctuation marks.
Phrases grow by one word per round:

1. Each task keeps a stripe for every prefix, a counter of its next words, and
   only looks at places where both the prefix and the phrase without its first
   word are frequent.  A bitmap of fixed size tells; it may keep a rare phrase
   but never loses a frequent one, so counts are exact at any size.
   A row holds all of a task's stripes whose prefixes lie in one part of the
   numbers, so rows follow the texts read, not the prefixes that are frequent.
2. Stripes of one prefix are merged elementwise.  A merged stripe gives the
   frequent extensions, and its largest entry whether an extension always
   comes along with the prefix.
3. An extension takes the counts of its parts from the two phrases that it
   extends, so no further pass over the texts is needed to score it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemesh.llm import textbytes as tb
from casemesh.llm.store import saved

MARK_BITS = 26  # log2 of the bits that mark frequent phrases: 8 MB
HELD = 1 << 20  # entries of all stripes that a task holds before it hands them on
WIDE = 2_000_000  # occurrences from which a prefix has its stripe cut into 256 shares by next word, merged apart
PART_WORDS = 1 << 18  # words of text for each part of the prefix numbers, whose stripes are merged at once
LEAST_PARTS = 1 << 10

ENDS = np.zeros(256, dtype=bool)  # bytes that end a piece
ENDS[[*b".,;:!?\n\v\f\r"]] = True
WORD = ~ENDS
WORD[[*b" \t"]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0xA24BAED4963EE407)


def _extend(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of a phrase with one more word; that of a single word is its hash."""
    return phrase * _BASE + word


def _phrases(words: np.ndarray, length: int) -> np.ndarray:
    """The number of the phrase of ``length`` words from each word on."""
    out = np.zeros(max(0, len(words) - length + 1), dtype=np.uint64)
    for k in range(length):
        out = _extend(out, words[k : k + len(out)])
    return out


def _tokens(batch: pa.RecordBatch):
    """For each slice of texts: the slice, its words, their numbers within their language, and the piece of each."""
    groups = batch.column(0).dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(g.encode(), digest_size=8).digest()) for g in groups.dictionary.to_pylist()], dtype=np.uint64)
    salts = salts[groups.indices.to_numpy()]
    for part in tb.slices(batch.column(1)):
        found = tb.words(part, WORD)
        text = np.repeat(np.arange(len(part.offsets) - 1), np.diff(found.first))
        ends = np.cumsum(ENDS[part.data])
        yield part, found, tb.mix(found.hash ^ salts[part.first + text]), ends[found.start] + text, text


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given spans as lower-case strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    letters = LOWER[data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def _words(batches):
    """Occurrences of each word in each slice of texts."""
    for batch in batches:
        for part, found, number, _, text in _tokens(batch):
            number, at, n = np.unique(number, return_index=True, return_counts=True)
            group = batch.column(0).take(pa.array(part.first + text[at]))
            yield pa.record_batch(
                [group, pa.array(number.view(np.int64)), _spelled(part.data, found.start[at], found.end[at]), pa.array(n)], ["lang", "phrase", "text", "n"]
            )


def _summed(entries: list[tuple]) -> tuple:
    """Add up counts (last column) of equal phrases (first column)."""
    columns = [np.concatenate(c) for c in zip(*entries)]
    phrase, at, where = np.unique(columns[0], return_index=True, return_inverse=True)
    n = np.zeros(len(phrase), dtype=np.int64)
    np.add.at(n, where, columns[-1])
    return (phrase, *(c[at] for c in columns[1:-1]), n)


def _marked(marks: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    bit = phrases >> np.uint64(64 - MARK_BITS)
    return (marks[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


STRIPES = ["part", "prefixes", "inners", "sizes", "words", "counts"]  # one row holds many stripes, with how many words each has


def _stripes(length: int, marks, wide, parts: int):
    """Stripes of the prefixes of phrases of ``length`` words; ``inner`` is the prefix without its first word.

    ``parts``, a power of two, tells into how many parts the numbers of prefixes are cut."""

    def found(batch):
        for _, _, words, piece, _ in _tokens(batch):
            if len(words) < length:
                continue
            short = _phrases(words, length - 1)
            common = _marked(marks.value, short)
            at = np.flatnonzero(common[:-1] & common[1:] & (piece[: len(short) - 1] == piece[length - 1 :]))
            prefix, last = short[at], words[at + length - 1]
            inner = _phrases(words, length - 2)[at + 1] if length > 2 else np.zeros(len(at), np.uint64)
            yield _summed([(_extend(prefix, last), prefix, inner, last, np.ones(len(at), np.int64))])

    def stripes(entries):
        _, prefix, inner, last, n = entries
        # shares of a wide prefix go to different parts
        spread = np.where(_marked(wide.value, prefix), tb.mix(prefix ^ (last >> np.uint64(56))), prefix)
        part = (spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        order = np.lexsort((prefix, part))
        prefix, inner, last, n, part = (c[order] for c in (prefix, inner, last, n, part))
        rows = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
        new = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])])[: len(prefix)])
        size = np.diff(np.append(new, len(prefix)))
        lists = lambda offsets, columns: [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(c.view(np.int64))) for c in columns]
        heads = lists(np.append(np.searchsorted(new, rows), len(new)), (prefix[new], inner[new], size))
        return pa.record_batch([pa.array(part[rows].astype(np.int32)), *heads, *lists(np.append(rows, len(prefix)), (last, n))], STRIPES)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for entries in found(batch):
                held.append(entries)
                size += len(entries[0])
                if size > HELD:
                    held = [_summed(held)]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield stripes(held[0])
                        held, size = [], 0
        if held:
            yield stripes(_summed(held))

    return run


def _merge(least: int):
    """Merge the stripes of each part, which come one after another, and return the entries that reach ``least``."""

    def flat(batch):
        prefix, inner, size, last, n = (batch[c].flatten().to_numpy() for c in STRIPES[1:])
        prefix, inner, last = np.repeat(prefix, size).view(np.uint64), np.repeat(inner, size).view(np.uint64), last.view(np.uint64)
        return _extend(prefix, last), prefix, inner, last, np.repeat(batch["part"].to_numpy(), np.diff(batch["words"].offsets.to_numpy())), n

    def frequent(entries):
        phrase, prefix, inner, last, _, n = entries
        keep = n >= least
        rest = _extend(inner[keep], last[keep])
        return pa.record_batch([pa.array(c.view(np.int64)) for c in (phrase[keep], prefix[keep], rest, n[keep])], ["phrase", "prefix", "rest", "n"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(flat(batch))
            size += len(held[-1][0])
            if size > HELD:
                # the last part may go on in the next batch
                last = held[-1][4][-1]
                merged = _summed(held)
                open_ = merged[4] == last
                yield frequent([c[~open_] for c in merged])
                held = [tuple(c[open_] for c in merged)]
                size = len(held[0][0])
        if held:
            yield frequent(_summed(held))

    return run


def _bitmaps(batches):
    """One bitmap for each sixteenth of the phrase numbers."""
    parts = {}
    for batch in batches:
        bit = np.unique(batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - MARK_BITS))
        for part in np.unique(bit >> np.uint64(MARK_BITS - 4)):
            of = (bit[bit >> np.uint64(MARK_BITS - 4) == part] & np.uint64((1 << (MARK_BITS - 4)) - 1)).astype(np.int64)
            np.bitwise_or.at(parts.setdefault(int(part), np.zeros(1 << (MARK_BITS - 7), np.uint8)), of >> 3, np.uint8(1) << (of & 7).astype(np.uint8))
    yield pa.record_batch([pa.array(list(parts), pa.int32()), pa.array([b.tobytes() for b in parts.values()], pa.binary())], ["part", "bits"])


def _marks(phrases: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bit of each given phrase is set."""
    rows = phrases.select("phrase").repartition(16, F.shiftrightunsigned("phrase", 60)).mapInArrow(_bitmaps, "part int, bits binary")
    out = np.zeros((16, 1 << (MARK_BITS - 7)), np.uint8)
    for row in rows.collect():  # 8 MB for any input
        out[row["part"]] |= np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, lang_col: str = "lang", text_col: str = "text", no_lang: str = "und"
) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance.

    Candidates are phrases of 2 to ``longest`` words that occur at least
    ``least`` times.  With ``n`` words in the language, a cut of a phrase that
    occurs ``a`` times into parts that occur ``l`` and ``r`` times scores
    floor(1000 * a * n / (l * r)); the lowest-scoring cut counts, the first of
    equal ones.  Phrases that only ever occur inside one longer candidate are
    left out.

    Words are runs without blanks, tabs or the marks that end a piece, with A-Z
    taken as a-z.  A null language is ``no_lang``; null and empty texts have no
    words; repeated rows count each time; other columns are not read.  Returns
    for each language its ``best`` phrases by score, count and spelling: lang,
    rank, phrase, a, l, r, n, score.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(no_lang)).alias("lang"), F.col(text_col).alias("text"))
    words = docs.mapInArrow(_words, "lang string, phrase long, text string, n long")
    words = saved(words.groupBy("lang", "phrase", "text").agg(F.sum("n").alias("n")))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    total = sizes.agg(F.sum("words")).first()[0] or 0
    parts = max(LEAST_PARTS, 1 << (total // PART_WORDS).bit_length())
    none = F.array().cast("array<bigint>")
    shorter = words.where(F.col("n") >= least).withColumns({"last": F.col("text"), "lefts": none, "rights": none})
    candidates = None
    for length in range(2, longest + 1):
        marks, wide = (docs.sparkSession.sparkContext.broadcast(_marks(shorter.where(F.col("n") >= n))) for n in (least, WIDE))
        stripes = docs.mapInArrow(_stripes(length, marks, wide, parts), ", ".join(["part int", *(f"{c} array<long>" for c in STRIPES[1:])]))
        stripes = stripes.repartition("part").sortWithinPartitions("part")
        found = stripes.mapInArrow(_merge(least), "phrase long, prefix long, rest long, n long")
        head = shorter.select(F.col("phrase").alias("prefix"), "lang", F.col("text").alias("head"), "lefts", F.col("n").alias("left"))
        tail = shorter.select(F.col("phrase").alias("rest"), "last", "rights", F.col("n").alias("right"))
        longer = saved(
            found.join(head, "prefix").join(tail, "rest").select(
                "lang", "phrase", "prefix", "rest", "n", "last",
                F.concat_ws(" ", "head", "last").alias("text"),
                F.concat("lefts", F.array("left")).alias("lefts"),  # counts of the first 1, 2, ... words
                F.concat(F.array("right"), "rights").alias("rights"),  # and of what follows them
            )
        )
        if candidates is not None:
            candidates.append(_alone(shorter, longer))
        else:
            candidates = []
        shorter = longer
    candidates.append(shorter)
    found = candidates[0].select("lang", "text", "n", "lefts", "rights")
    for more in candidates[1:]:
        found = found.unionByName(more.select(*found.columns))
    return _ranked(found, sizes, best)


def _alone(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that also occur outside each extension by one word; longer ones can't cover more."""
    covers = longer.select(F.col("prefix").alias("phrase"), "n").unionByName(longer.select(F.col("rest").alias("phrase"), "n"))
    covers = covers.groupBy("phrase").agg(F.max("n").alias("covered"))
    return phrases.join(covers, "phrase", "left").where("covered is null or covered < n")


def _ranked(phrases: DataFrame, sizes: DataFrame, best: int) -> DataFrame:
    """The best phrases of each language; products are held in 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    cut = lambda l, k: F.struct(l.alias("l"), F.element_at("rights", k + 1).alias("r"), k.alias("k"))
    scored = phrases.join(F.broadcast(sizes), "lang").withColumn("cuts", F.transform("lefts", cut))
    scored = scored.select("lang", "text", "n", "words", F.explode("cuts").alias("cut")).select("lang", "text", "n", "words", "cut.*")
    scored = scored.withColumns({"above": wide(F.col("n")) * wide(F.col("words")) * 1000, "below": wide(F.col("l")) * wide(F.col("r"))})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "text", "n", "words").agg(lowest).select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
