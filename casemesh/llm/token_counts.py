"""Token counts by byte-pair merging, without producing any token ids.

For tokenizer files that split a text into words and merge the bytes of each
word, the last one marked as a word's end.  A word starts as one symbol per
byte and every merge takes one away, so its tokens are its bytes less its merges.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 1 << 18  # word counts that a task keeps at once


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols, spare = [], 0
    for b in range(256):
        symbols.append(chr(b if b in printable else 256 + spare))
        spare += b not in printable
    return symbols


class WordMerges(dict):
    """Tokens of a word, remembered; ``pairs`` maps two adjacent symbols to the merge's rank and its result."""

    def __init__(self, model: dict):
        super().__init__()
        self.symbols, self.end = _byte_symbols(), model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.pairs = {(a, b): (rank, a + b) for rank, (a, b) in enumerate(merges)}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self.count(word)
        if len(word) < 64:
            self[word] = count
        return count

    def count(self, word: str) -> int:
        """Merge the adjacent pair of lowest rank, the leftmost first, until none is left."""
        parts = [self.symbols[b] for b in word.encode()]
        parts[-1] += self.end
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list = []

        def offer(i: int) -> None:
            j = right[i]
            if i >= 0 and j < len(parts) and (found := self.pairs.get((parts[i], parts[j]))):
                heapq.heappush(heap, (found[0], i, parts[i], parts[j], found[1]))

        for i in range(len(parts) - 1):
            offer(i)
        tokens = len(parts)
        while heap:
            _, i, a, b, both = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one of the two has merged since
            parts[i], parts[j] = both, None
            right[i] = right[j]
            if right[i] < len(parts):
                left[right[i]] = i
            tokens -= 1
            offer(i)
            if left[i] >= 0:
                offer(left[i])
        return tokens


class Counter:
    """Counts the tokens of whole texts as the library for the tokenizer file does by default."""

    def __init__(self, definition: dict):
        model, steps = definition["model"], definition["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in definition["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError("this tokenizer file does not merge the bytes of lower-case words")
        self.words = WordMerges(model)
        special = [re.escape(t["content"]) for t in definition["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.split = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))

    def __call__(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1  # each special string is one token
        for part in parts:
            # characters are lowered one by one: a sigma at a word's end is no special case
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.words.__getitem__, self.split.findall(part)))
        return total


def read_definition(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: ``id_col``, n_bytes, n_tokens, over_limit.  Null counts as empty.

    The driver reads the tokenizer file, a few megabytes, and sends it to the tasks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def run(batches):
        count = Counter(definition.value)
        for batch in batches:
            tokens = [count(t.as_py()) if t.is_valid else 0 for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    found = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return found.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
