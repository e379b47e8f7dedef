"""Bucketed per-key steps against a plain per-key walk, with one hot key and
bucket widths small enough that most steps cross a bucket boundary."""

import random
from collections import defaultdict

import pytest

from roadfeed.operators import sequences
from tests.compare import rows_of, same_rows


def make_rows(seed):
    rnd = random.Random(seed)
    rows = set()
    for _ in range(600):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}"
        rows.add((key, rnd.randint(-500, 5000)))
    return sorted(rows)


@pytest.mark.parametrize("width", [1, 7, 100, 10_000])
def test_previous_value_and_runs(spark, width):
    rows = make_rows(width)
    df = spark.createDataFrame(rows, "k string, t long")
    prev = sequences.previous_value(df, "k", "t", width)
    by_key = defaultdict(list)
    for k, t in rows:
        by_key[k].append(t)
    want_prev, want_runs = [], []
    for k, ts in by_key.items():
        run = 0
        for i, t in enumerate(sorted(ts)):
            p = sorted(ts)[i - 1] if i else None
            want_prev.append((k, t, p))
            if p is None or t - p > 50:
                run += 1
            want_runs.append((k, t, run))
    ok, why = same_rows(rows_of(prev.select("k", "t", "prev")), want_prev)
    assert ok, why
    from pyspark.sql import functions as F
    starts = F.when(F.col("prev").isNull() | (F.col("t") - F.col("prev") > 50), 1).otherwise(0)
    runs = sequences.running_sum(prev, "k", "t", starts, width, "run")
    ok, why = same_rows(rows_of(runs.select("k", "t", "run")), want_runs)
    assert ok, why


@pytest.mark.parametrize("width", [1, 13, 1000])
def test_max_before(spark, width):
    rnd = random.Random(width)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}", off, part, rnd.randint(0, 1000))
            for off in range(300) for part in range(2) if rnd.random() < 0.7]
    df = spark.createDataFrame(rows, "k string, off long, part int, v long")
    got = sequences.max_before(df, "k", ["off", "part"], "off", "v", width, "m")
    best, want = {}, []
    for k, off, part, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want.append((k, off, part, v, best.get(k)))
        best[k] = v if k not in best else max(best[k], v)
    ok, why = same_rows(rows_of(got.select("k", "off", "part", "v", "m")), want)
    assert ok, why
