"""Counts equal to the tokenizers library's."""

import os
import random

from tokenizers import Tokenizer

from casemesh.llm.token_counts import Counter, read_definition, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(spark):
    rng = random.Random(3)
    letters = "aaeeiot nrs  lLdDéÉßüñ'’0129.,!?\n\t  \x1c\x85ΣσςİΑ中文😀é<|>_-`"
    texts = ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(400)]
    texts += ["", "it's WE'LL you're", "a <|endoftext|> b<|startoftext|>", "x" * 5000, "The quick brown fox " * 300, "<|endoftext|><|endoftext|>", "ΟΔΟΣ ΟΔΟΣ.", "\0 \x7f"]
    library = Tokenizer.from_file(FILE)
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    count = Counter(read_definition(FILE))
    assert [(t, count(t)) for t in texts] == list(zip(texts, want))
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in token_counts(docs, FILE).collect()}
    assert got == {k: (len(t.encode()), n, n > 2048) for k, (t, n) in enumerate(zip(texts, want))} | {None: (0, 0, False)}
    assert token_counts(docs.limit(0), FILE).count() == 0
