"""People found by a plain search over made-up party records."""

import random

from casemesh.functions import protect
from casemesh.plans.person_index import person_index

CF = "AJBH string, XMMC string, DSRZJHM string, DSRLXDH string"
JMLT = "AJID string, GXRXM string, GXRZJH string, GXRLXFS string"


def expected(records):
    """Merge sets of keys until none overlap; each record is (source, case, keys)."""
    groups = []
    for _, _, keys in records:
        if keys:
            joined = [g for g in groups if g & keys]
            groups = [g for g in groups if not g & keys] + [set().union(keys, *joined)]
    return {(min(g), s, case) for s, case, keys in records if case is not None for g in groups if g & keys}


def test_equals_plain_search(spark):
    rng = random.Random(2)
    number = lambda k: f"{k:018d}"
    # made-up people: a chain of 60 records, each sharing one key with the next
    chain = [(f"c{k}", f"n{(k + 1) // 2}", number(k // 2), "1") for k in range(60)]
    loose = [
        (rng.choice(["a", "b", "x", None]), rng.choice(["ann", "bo", "", None]), rng.choice([number(900), number(901), "12", None]), rng.choice(["7", "8", "", None]))
        for _ in range(40)
    ]
    first, second = chain[::2] + loose[:25] + [("s", "z", "11010119900101 123x", "5")] * 2, chain[1::2] + loose[25:] + [("t", None, "11010119900101123X", None)]
    got = person_index(spark.createDataFrame(first, CF), spark.createDataFrame(second, JMLT), "made-up-seed")

    texts = set()
    records = []
    for source, rows in ((2, first), (1, second)):
        for case, name, num, phone in rows:
            num = (num or "").replace(" ", "").upper()
            keys = {num} if len(num) in (15, 18) else set()
            keys |= {f"{name}|{phone}"} if name and phone else set()
            texts |= keys
            records.append((source, case, keys))
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    secret = {r.t: r.e for r in frame.select("t", protect.encrypt("t", "made-up-seed").alias("e")).collect()}
    want = expected([(s, c, {secret[k] for k in keys}) for s, c, keys in records])
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_empty_tables(spark):
    assert person_index(spark.createDataFrame([], CF), spark.createDataFrame([], JMLT), "made-up-seed").count() == 0
