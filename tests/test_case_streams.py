"""Streams of made-up steps and cases, delivered in several files and with restarts between them."""

import datetime as dt
import random
import uuid

from casemesh import settings as S
from casemesh.schemas import SOURCE_SCHEMAS
from casemesh.session import fresh_folder
from casemesh.sinks.store import TableStore
from casemesh.streaming.early_steps import run_early_steps
from casemesh.streaming.silent_cases import ALERTS, run_silent_cases

START = dt.datetime(2022, 1, 1)
DAY = dt.timedelta(days=1)
CTX = S.RunContext.for_run_date(S.STANDARD_RUN_DATE)
TAGS = "name string, code string, tag_code string"


def deliver(spark, root, table, rows):
    """Add one file to a streamed table; columns not given are NULL."""
    columns = SOURCE_SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(c) for c in columns.names) for r in rows], columns).coalesce(1).write.mode("append").parquet(f"{root}/{table}")


def made_up(seed, days=200):
    """Events by the day they arrive, at most two days after their own time."""
    rng = random.Random(seed)
    steps, cases = [], []
    for _ in range(260):
        key = rng.choice(["a", "a", "a", "b", "c", "d", "lost", None])
        steps.append((key, START + rng.randrange(days) * DAY + dt.timedelta(seconds=rng.choice([0, 0, 7])), rng.random() * 2))
    for key, first in (("a", 75), ("b", 0), ("c", 150), ("d", 90)):
        for _ in range(4):
            cases.append((key, START + rng.randrange(first, days) * DAY, rng.random() * 2))
    return steps + steps[:5], cases + cases[:3], rng


def run_in_parts(spark, steps, cases, rng, process):
    """Deliver rows in the order they arrive, and process after each of several deliveries."""
    root = fresh_folder(spark, "made-up")
    text = lambda t: t.strftime("%Y%m%d%H%M%S")
    state = {(k, t): str(rng.choice([0, 1, 2])) for k, t, _ in cases}
    edges = [0, 60, 61, 140, 204]
    for low, high in zip(edges, edges[1:]):
        now = lambda r: low <= (r[1] - START) / DAY + r[2] < high
        deliver(spark, root, "v_spjg", [{"UUID": uuid.uuid4().hex, "LSH": k, "SPSJ": text(t), "CZMC": "step"} for k, t, _ in filter(now, steps)])
        deliver(spark, root, "v_sjxx", [{"ID": k, "GXSJ": text(t), "BLZT": state[k, t]} for k, t, _ in filter(now, cases)])
        process(f"{root}/v_spjg", f"{root}/v_sjxx", root)
    process(f"{root}/v_spjg", f"{root}/v_sjxx", root)  # a restart without new rows
    return root, state


def test_early_steps_wait_for_their_case(spark):
    steps, cases, rng = made_up(1)
    root, _ = run_in_parts(spark, steps, cases, rng, lambda s, c, root: run_early_steps(spark, s, c, root))
    first = {k: min(t for key, t, _ in cases if key == k) for k, _, _ in cases}
    linked = [t for k, t, _ in steps if k in first and first[k] <= t + 30 * DAY]
    assert sorted(r.create_time for r in spark.read.parquet(f"{root}/linked").collect()) == sorted(linked)
    # the wait of other steps is over once rows of both streams are later, by the delay too
    latest = min(max(t for k, t, _ in rows if k) for rows in (steps, cases))
    lost = {(k, t) for k, t, _ in steps if k and not (k in first and first[k] <= t + 30 * DAY) and t + 32 * DAY < latest}
    assert lost and {(r.LSH, r.step_time) for r in spark.read.parquet(f"{root}/expired").collect()} == lost


def test_one_alert_per_silent_period(spark):
    steps, cases, rng = made_up(3)
    steps = [s for s in steps if s[0] != "a" or (s[1] - START).days % 50 < 10]
    tags = spark.createDataFrame([], TAGS)
    store = TableStore(spark, fresh_folder(spark, "alerts"))
    checkpoint = f"{store.root}/_checkpoints/alerts"
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    _, state = run_in_parts(spark, steps, cases, rng, lambda s, c, _: run_silent_cases(spark, s, c, tags, store, checkpoint, CTX, silent_days=10))
    spark.conf.unset("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition")
    events = {(k, t) for k, t, _ in steps + cases if k}
    latest = max(t for _, t in events)
    status = {"0": 1, "1": None, "2": 3}
    want = set()
    for k, t in events:
        if latest > t + 12 * DAY and not any(key == k and t < other <= t + 10 * DAY for key, other in events):
            known = max(((v, s) for (key, v), s in state.items() if key == k and v <= t), default=(None, "1"))
            if status[known[1]] != 3:
                want.add((k, t, status[known[1]]))
    got = [tuple(r) for r in store.read(ALERTS).collect()]
    assert len(got) == len(set(got)) > 5 and set(got) == want


def test_a_batch_adds_one_small_file_to_each_partition(spark):
    # made up: many cases with one step each in January, and a much later one that ends their silence
    steps = [{"UUID": str(k), "LSH": f"case {k}", "SPSJ": "20220110080000"} for k in range(200)] + [{"LSH": "later", "SPSJ": "20220601080000"}]
    root = fresh_folder(spark, "made-up")
    deliver(spark, root, "v_spjg", steps + [{"LSH": None, "SPSJ": "20220110080000"}, {"LSH": "case 1", "SPSJ": None}])
    deliver(spark, root, "v_sjxx", [{"ID": "case 0", "GXSJ": "20220110080000", "BLZT": "0"}])
    store = TableStore(spark, fresh_folder(spark, "alerts"))
    run_silent_cases(spark, f"{root}/v_spjg", f"{root}/v_sjxx", spark.createDataFrame([], TAGS), store, f"{store.root}/_checkpoints/alerts", CTX)
    alerts = store.read(ALERTS)
    assert alerts.count() == 200 and len(alerts.inputFiles()) == 1
