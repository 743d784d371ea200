"""Exact round trips of formatted chats.  All turns here are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from casemesh.llm.chat_format import chat_digest, format_chats, read_turns


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_round_trip(spark):
    rng = random.Random(2)
    bits = ["<|im_end|>", "<|im_start|>assistant ok", "<", "|", "\\", "<\\|", "<\\\\|", "\n", "é😀", "a", "<|nl|>", "$1", " "]
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "a\nb<|x"]), "".join(rng.choices(bits, k=rng.randrange(9)))))
    rows += [(100, 0, "assistant", None), (100, 1, None, "x"), (101, None, "assistant", "late"), (101, 1, "assistant", "b"), (101, 1, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat_digest(frame).collect()}
    want = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        loss = "".join(x for *_, r, x in own if r == "assistant")
        want[conv] = (len(own), sha("".join(f"{r}\n{x}\n" for *_, r, x in own)), len(loss), sha(loss))
    assert got == want
    assert chat_digest(frame.limit(0)).count() == 0


def test_layouts_give_the_same_turns(spark):
    said = [("user", "Why?\n\nBecause of x"), ("assistant", "So.")]
    fields = {
        "id": "int", "formatted": "string", "messages": "array<struct<role: string, content: string>>", "conversations": "array<struct<from: string, value: string>>",
        "prompt": "string", "completion": "string", "response": "string", "instruction": "string", "input": "string", "output": "string",
    }
    filled = [
        {"messages": said}, {"conversations": [("human", said[0][1]), ("gpt", said[1][1])]}, {"prompt": said[0][1], "completion": "So."},
        {"prompt": said[0][1], "response": "So."}, {"instruction": "Why?", "input": "Because of x", "output": "So."},
        {"instruction": said[0][1], "output": "So."}, {"instruction": said[0][1], "response": "So."}, {"output": "So."}, {},
    ]
    rows = [tuple({"id": k, **r}.get(f) for f in fields) for k, r in enumerate(filled)]
    frame = spark.createDataFrame(rows, ", ".join(f"`{k}` {v}" for k, v in fields.items()))
    found = format_chats(frame).withColumn("turns", read_turns(F.col("formatted"))).orderBy("id").collect()
    assert [[tuple(t) for t in r["turns"]] if r["turns"] is not None else None for r in found] == [said] * 7 + [None] * 2
    assert found[0]["formatted"][slice(found[0]["loss_spans"][0]["begin"], None)].startswith("So.<|im_end|>")
