"""Running aggregates over chunked orderings, and consumer lag with out-of-order arrivals."""

import datetime as dt
import random

import pytest

import pandas as pd
from telemetra.operators.ordered import prior_running

UTC = dt.timezone.utc


def test_running_max_and_sum_cross_chunks_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", "d"])
        rows.append((key, i, rnd.randint(-1000, 1000)))
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    got_max = {(r.k, r.pos): r.m for r in
               prior_running(df, ["k"], ["pos"], "v", "m", "max", chunks=7).collect()}
    got_sum = {(r.k, r.pos): r.s for r in
               prior_running(df, ["k"], ["pos"], "v", "s", "sum", chunks=7).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "pos", "v"]).sort_values(["k", "pos"])
    for key, grp in pdf.groupby("k"):
        best, total = None, 0
        for pos, v in zip(grp.pos, grp.v):
            assert got_max[(key, pos)] == best
            assert got_sum[(key, pos)] == total
            best = v if best is None else max(best, v)
            total += v


def test_rolling_mean_across_chunks_matches_brute_force(spark):
    from telemetra.operators.ordered import rolling_mean
    rnd = random.Random(3)
    rows = []
    for i in range(2500):
        key = "hot" if i % 4 else rnd.choice(["a", "b", "c"])
        value = float("nan") if i % 97 == 0 else round(rnd.uniform(0, 20), 2)
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k string, pos long, v double")
    got = {(r.k, r.pos): r.m for r in rolling_mean(df, ["k"], ["pos"], "v", "m", 10, chunks=9).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "pos", "v"]).sort_values(["k", "pos"])
    for key, grp in pdf.groupby("k"):
        vals = grp.v.tolist()
        for i, pos in enumerate(grp.pos):
            window = vals[max(0, i - 9): i + 1]
            want = float("nan") if any(x != x for x in window) else sum(window) / len(window)
            m = got[(key, pos)]
            assert (m != m and want != want) or abs(m - want) < 1e-9, (key, pos, m, want)


def test_rolling_mean_holds_one_batch_at_a_time():
    from telemetra.operators.ordered import _rolling_chunk
    values = [float(i * i % 11) for i in range(20)]
    keys = ["a"] * 13 + ["b"] * 7
    read = []

    def batches():
        for i in range(0, 20, 3):
            read.append(i)
            yield pd.DataFrame({"k": keys[i:i + 3], "v": values[i:i + 3], "_chunk": 4})

    got = []
    for n, done in enumerate(_rolling_chunk(["k"], "v", 5, {4: (("a",), [7.0, 8.0])})(batches()), 1):
        assert len(read) == n
        got += done["_rolling"].tolist()
    a, b = [7.0, 8.0, *values[:13]], values[13:]
    want = [sum(x[max(0, i - 4):i + 1]) / len(x[max(0, i - 4):i + 1]) for x, start in ((a, 2), (b, 0)) for i in range(start, len(x))]
    assert got == pytest.approx(want)


def test_more_redelivered_records_get_more_tasks(spark):
    from telemetra.operators.dedupe import drop_redelivered_records
    rows = spark.range(4000).selectExpr("string(id div 5000) AS topic", "id div 5000 AS partition", "id % 2000 AS offset", "cast('x' AS binary) AS value")
    kept = drop_redelivered_records(rows, rows_per_task=100)
    assert kept.rdd.getNumPartitions() == 40 and kept.count() == 2000


@pytest.mark.parametrize("coalesce", ["true", "false"])  # one chunk, and many for the busy group
def test_exact_percentiles_match_brute_force(spark, coalesce):
    import math
    from telemetra.operators import ordered
    rnd = random.Random(5)
    rows = [("hot" if i % 3 else rnd.choice(["a", "b"]), rnd.random() * 100) for i in range(3000)]
    rows += [("hot", 50.0)] * 40
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    want = {}
    for key in {k for k, _ in rows}:
        vals = sorted(v for k, v in rows if k == key)
        want[key] = tuple(vals[math.ceil(p * len(vals)) - 1] for p in probs.values())
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = {r.k: (r.p50, r.p95, r.p99) for r in ordered.exact_percentiles(df, ["k"], "v", probs).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == want
