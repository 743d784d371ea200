"""Toxicity scores from subword-bag embeddings and a linear softmax, trained here in numpy.

A word is the bag of its character n-grams, so an unseen misspelling shares
most of its vectors with the word it imitates.  Neighbouring words also have a
vector as a pair, which tells a toxic phrase from its harmless words.  The
vectors of a few consecutive words and their pairs are averaged and
classified; a document scores as its most toxic stretch, however long the rest
of it is.  As the classifier is linear, scoring needs one number per bucket of
n-grams or pairs, which every task holds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemesh.llm import textbytes as tb

SUBWORDS = 1 << 18  # buckets of character n-grams
PAIRS = 1 << 18  # buckets of neighbouring words, after those
BUCKETS = SUBWORDS + PAIRS
WIDTH = 16  # length of a subword vector
WORDS = 1 << 14  # distinct words spelled out at once
STRETCH = 2  # consecutive words averaged into one bag at most, with the pairs between them
RARE = 60  # documents of each class that a pair is taken to have been in before any was seen
SAMPLE = 3000  # labelled documents to train on at most, half of them toxic
SAMPLE_BYTES = 20_000  # longer texts are not used for training
STEPS = 15
PACE = 0.2  # the largest change of a vector in one step
RIDGE = 1e-4
TOXIC = 0.3  # a score from here on marks a document as toxic


def subwords(part: tb.Slice, found: tb.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the subwords of each distinct word, where each word's begin, and the word at each place."""
    _, one, word = np.unique(found.hash, return_index=True, return_inverse=True)
    buckets, count = zip(*(_spelled(part, found.start[one[k : k + WORDS]], found.end[one[k : k + WORDS]]) for k in range(0, len(one), WORDS)))
    count = np.concatenate(count)
    return np.concatenate(buckets), np.cumsum(count) - count, word


def _spelled(part: tb.Slice, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of the given words, one word after another, and how many each has."""
    size = end - start + 2
    begin = np.cumsum(size) - size
    data = np.full(int(size.sum()), ord("<"), np.uint8)  # <word>
    inner = np.arange(len(data)) - np.repeat(begin, size)
    letter = (inner > 0) & (inner < np.repeat(size, size) - 1)
    data[letter] = part.data[(np.repeat(start, size) + inner - 1)[letter]]
    data[begin + size - 1] = ord(">")
    left = np.repeat(begin + size, size) - np.arange(len(data))
    starts, ends = [begin], [begin + size]  # the whole word, and its n-grams of 3 to 6 bytes
    for n in range(3, 7):
        at = np.flatnonzero(left >= n)
        starts.append(at)
        ends.append(at + n)
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    buckets = (tb.span_hashes(data, starts, ends, tb.FOLDED_VALUES) % np.uint64(SUBWORDS)).astype(np.int32)
    return buckets, np.diff(np.append(np.searchsorted(starts, begin), len(starts)))


class Units(NamedTuple):
    """The words of a slice of texts with the pair of neighbours between every two, in order."""

    buckets: np.ndarray  # of all distinct words, then of all pairs
    begin: np.ndarray  # where the buckets of each word or pair begin
    count: np.ndarray  # how many it has
    at: np.ndarray  # the word or pair at each place
    first: np.ndarray  # the place at which each text begins, and the end


def units(part: tb.Slice) -> Units:
    found = tb.words(part, tb.ALPHANUMERIC)
    texts = np.diff(found.first)
    first = np.concatenate([[0], np.cumsum(np.maximum(2 * texts - 1, 0))])
    if not len(found.hash):
        return Units(*(np.zeros(0, np.int64) for _ in range(4)), first)
    buckets, begin, word = subwords(part, found)
    inner = np.ones(len(word), bool)
    inner[found.first[1:][texts > 0] - 1] = False  # a text's last word has no next one
    left = np.flatnonzero(inner)
    pairs = tb.runs(found.hash, 2)[left] % np.uint64(PAIRS)
    place = np.arange(len(word)) + np.cumsum(inner) - inner
    at = np.empty(len(word) + len(left), np.int64)
    at[place] = word
    at[place[left] + 1] = len(begin) + np.arange(len(left))
    begin = np.concatenate([begin, len(buckets) + np.arange(len(left))])
    buckets = np.concatenate([buckets, SUBWORDS + pairs.astype(np.int32)])
    return Units(buckets, begin, np.diff(np.append(begin, len(buckets))), at, first)


class Model(NamedTuple):
    weights: np.ndarray  # what each subword adds to the logit, float32
    bias: float

    def logits(self, part: tb.Slice) -> np.ndarray:
        """The logit of each text's most toxic stretch; of a text without words, the bias and less."""
        found = units(part)
        if not len(found.at):
            return np.full(len(part.offsets) - 1, min(self.bias, 0.0) - 5)
        each = np.add.reduceat(self.weights[found.buckets].astype(np.float64), found.begin) / found.count
        *_, best = _stretches(each[found.at], found.first)
        return np.where(np.isneginf(best), min(self.bias, 0.0) - 5, best + self.bias)


def _stretches(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, length and value of each text's most toxic stretch of one to STRETCH words; minus infinity without words.

    A stretch is worth the mean of its words and pairs times the root of their
    number: several that point the same way weigh more than one of them.
    """
    texts = len(first) - 1
    place, size, best = np.zeros(texts, np.int64), np.zeros(texts, np.int64), np.full(texts, -np.inf)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return place, size, best
    owner = np.repeat(np.arange(texts, dtype=np.int32), np.diff(first))
    left = np.repeat(first[1:], np.diff(first))
    left -= np.arange(len(values))
    total = np.concatenate([[0.0], np.cumsum(values)])
    for length in range(1, 2 * STRETCH, 2):
        worth = np.full(len(values), -np.inf)
        begins = max(0, len(values) - length + 1)
        np.subtract(total[length:], total[:begins], out=worth[:begins])
        worth /= np.sqrt(length)
        worth[left < length] = -np.inf  # it would run on into the next text
        top = np.full(texts, -np.inf)
        top[filled] = np.maximum.reduceat(worth, first[filled])
        at = np.flatnonzero((worth == top[owner]) & (top > best)[owner])
        owners, one = np.unique(owner[at], return_index=True)
        place[owners], size[owners], best[owners] = at[one], length, top[owners]
    return place, size, best


def train(texts: list[str], labels: np.ndarray, rate: float | None = None) -> Model:
    """Fit subword vectors and the softmax together on whole documents; ``rate`` is the share of toxic ones to expect.

    Vectors start along the softmax direction by how much likelier a subword
    is in toxic texts.  Gradient steps then move vectors and softmax together,
    following each text's most toxic stretch, and the scale and bias are set
    last so that scores are probabilities at ``rate``.
    """
    labels = np.asarray(labels, float)
    if rate is None:
        rate = (labels.sum() + 0.5) / (len(labels) + 1)
    if not len(labels) or labels.min() == labels.max():
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(rate / (1 - rate))))
    (part,) = tb.slices(pa.array(texts, pa.string()), limit=1 << 40)
    buckets, begin, count, word, first = units(part)
    toxic, clean = _documents_with(buckets, begin, count, word, first, labels)
    prior = np.where(np.arange(BUCKETS) < SUBWORDS, 1, RARE)
    odds = np.log((toxic + prior) / (clean * labels.sum() / (1 - labels).sum() + prior))

    rng = np.random.default_rng(1)
    softmax = rng.standard_normal(WIDTH, np.float32)  # toxic minus clean
    softmax /= np.linalg.norm(softmax)
    vectors = rng.standard_normal((BUCKETS, WIDTH), np.float32)
    vectors *= np.float32(0.01)
    vectors += np.outer(odds.astype(np.float32), softmax)
    weight = np.where(labels == 1, rate / labels.sum(), (1 - rate) / (1 - labels).sum())
    scale, bias = 1.0, 0.0
    for step in range(STEPS + 1):
        values = (np.add.reduceat((vectors @ softmax).astype(np.float64)[buckets], begin) / count)[word]
        start, size, best = _stretches(values, first)
        best = np.where(size > 0, best, 0)
        scale, bias = _calibrate(best, labels, weight, scale, bias)
        if step == STEPS:
            break
        error = (_probability(scale * best + bias) - labels) * weight
        push = np.zeros(len(values) + 1)
        np.add.at(push, start, error / np.sqrt(np.maximum(size, 1)))
        np.add.at(push, start + size, -error / np.sqrt(np.maximum(size, 1)))
        by_word = np.bincount(word, np.cumsum(push)[:-1], minlength=len(begin)) / count
        slope = np.bincount(buckets, np.repeat(by_word, count), minlength=BUCKETS).astype(np.float32)
        turn = slope @ vectors
        vectors -= np.outer(np.float32(PACE) * slope / (np.float32(1e-12) + np.abs(slope).max()), softmax)
        softmax -= np.float32(0.1 * PACE) * turn / (np.float32(1e-12) + np.abs(turn).max())
    return Model((scale * (vectors @ softmax)).astype(np.float32), float(bias))


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _documents_with(buckets, begin, count, word, first, labels) -> tuple[np.ndarray, np.ndarray]:
    """In how many toxic and in how many clean documents each subword occurs."""
    toxic, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for k, label in enumerate(labels):
        own = np.unique(word[first[k] : first[k + 1]])
        if len(own):
            n = count[own]
            places = np.repeat(begin[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            (toxic if label else clean)[np.unique(buckets[places])] += 1
    return toxic, clean


def _calibrate(value, labels, weight, scale, bias) -> tuple[float, float]:
    """A few Newton steps of logistic regression on one value, slightly held back from certainty."""
    x = np.stack([value, np.ones_like(value)])
    at = np.array([scale, bias])
    for _ in range(12):
        p = _probability(at @ x)
        slope = x @ ((p - labels) * weight) + RIDGE * np.array([at[0], 0])
        curve = (x * (p * (1 - p) * weight)) @ x.T + np.diag([RIDGE, 1e-9])
        at = at - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Train on at most ``sample`` labelled documents of at most ``sample_bytes`` bytes, picked by the hash of their ids.

    The sample is of bounded size; one task trains on it, and only the model comes back."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # ids first, so that only the sample's texts move
    short = docs.where(F.octet_length("text") <= sample_bytes).select("doc_id").join(known, "doc_id")
    rows = None
    for label in (0, 1):
        picked = short.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2).distinct()
        some = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").limit(sample // 2).select("text", "toxic")
        rows = some if rows is None else rows.unionByName(some)
    rate = known.agg((F.sum("toxic") + 0.5) / (F.count("*") + 1)).first()[0] or 0.01

    def run(batches):
        found = sorted(((y, x or "") for b in batches for x, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist())))
        if found:
            model = train([text for _, text in found], np.array([toxic for toxic, _ in found]), rate)
            yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    found = rows.repartition(1).mapInArrow(run, "weights binary, bias double").first()
    return Model(np.frombuffer(found["weights"], np.float32), found["bias"]) if found else train([], np.zeros(0), rate)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score(docs: DataFrame, model: Model, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null and empty texts get a low one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            found = [shared.value.logits(part) for part in tb.slices(batch.column(at))]
            scores = _probability(np.concatenate(found)) if found else np.zeros(0)
            yield pa.record_batch([*batch.columns, pa.array(scores)], [*batch.schema.names, out_col])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(out_col)).schema)
