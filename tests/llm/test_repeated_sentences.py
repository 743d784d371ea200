"""Repeated sentence runs against a plain search."""

import random
import re

from casemesh.llm.repeated_sentences import remove_repeated_sentences


def test_equals_brute_force(spark):
    rng = random.Random(8)
    some = lambda: " ".join(rng.choices(["alpha", "Beta", "gamma", "été", "x", "delta"], k=rng.choice([1, 4, 7, 9]))) + rng.choice([". ", "!\n", "? ", "\n\n"])
    shared = [[some() for _ in range(5)] for _ in range(4)]
    texts = ["".join([some() for _ in range(rng.randrange(5))] + rng.choice(shared) + [some() for _ in range(3)]) for _ in range(40)] + ["", None, "..", "One"]
    split = lambda t: [tuple(w) for s in re.split(r"[.!?\n]+", t or "") if (w := re.findall(r"\w+", s.lower()))]
    seen, want = {}, []
    for k, t in enumerate(texts):
        s, gone = split(t), set()
        least = min(2, len(s))
        long = [(i, j) for i in range(len(s)) for j in range(i + least, len(s) + 1) if sum(map(len, s[i:j])) >= 10]
        # the shortest run from each sentence on, and up to each sentence
        for i, j in sorted({(i, min(y for x, y in long if x == i)) for i, _ in long} | {(max(x for x, y in long if y == j), j) for _, j in long}):
            if seen.setdefault(sum(s[i:j], ()), (k, i)) != (k, i):
                gone |= set(range(i, j))
        want.append((k, [x for i, x in enumerate(s) if i not in gone], len(s), len(gone)))
    docs = spark.createDataFrame([(k, t, "z", k) for k, t in enumerate(texts)], "doc_id long, text string, run_doc string, repeated_runs long").repartition(3)
    got = sorted(remove_repeated_sentences(docs).collect())
    assert [(r["doc_id"], split(r["text"]), r["n_sentences"], r["n_removed"]) for r in got] == want
    assert all(r["run_doc"] == "z" and r["repeated_runs"] == r["doc_id"] for r in got)
    assert got[41]["text"] is None and remove_repeated_sentences(docs.limit(0)).count() == 0


def test_single_sentences_short_lines_and_other_scripts(spark):
    one = "a text without any mark that ends a sentence but with more than ten words"
    menu = "\n".join(f"dish {k}" for k in range(30))
    chinese = ["今天的天气非常好。", "我们一起去公园散步吧！", "你想不想喝一杯热茶？"]
    hindi = ["यह एक छोटा सा गाँव है।", "यहाँ के लोग बहुत अच्छे हैं।"]
    texts = [one, one, "Menu of today\n" + menu, "Another page\n" + menu, "".join(chinese), "他昨天回家了。" + "".join(chinese[:2]) + "再见。"]
    texts += [" ".join(hindi), "नमस्ते। " + " ".join(hindi), "Yes, thanks.", "Yes, thanks."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = [r["text"] for r in sorted(remove_repeated_sentences(docs).collect())]
    assert got == [one, "", texts[2], "Another page\n", texts[4], "他昨天回家了。再见。", texts[6], "नमस्ते। ", "Yes, thanks.", "Yes, thanks."]
