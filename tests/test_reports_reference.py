"""Quality reports, clustering, sketches and the delay model, checked against
plain-Python statements or stated bounds."""

import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from roadfeed.plans import current, history, spatial
from tests import feed_model as fm
from tests.compare import rows_of, same_rows

FOLDERS = ["sf0.01", "odd"]


def _dedup_log(root, table):
    seen = {}
    for r in fm.load(root, table):
        seen.setdefault(r["offset"], r)
    return list(seen.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_city_name_variants(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = Counter()
    for table in ("incident_log", "jam_log"):
        for r in _dedup_log(root, table):
            if r["city"] is not None:
                counts[r["city"]] += 1
    keyed = defaultdict(list)
    for city, n in counts.items():
        k = unicodedata.normalize("NFC", city).strip().lower()
        if k:
            keyed[k].append((city, n))
    want = [(k, len(v), sum(n for _, n in v),
             sorted(v, key=lambda cn: (-cn[1], cn[0].encode()))[0][0]) for k, v in keyed.items()]
    ok, why = same_rows(rows_of(history.city_name_variants(spark, root)), want)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_incident_hotspots(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cells = defaultdict(lambda: [0, set()])
    for r in _dedup_log(root, "incident_log"):
        loc = r["location"]
        if loc is None or loc["longitude"] is None or loc["latitude"] is None:
            continue
        c = cells[(math.floor(loc["longitude"] / 0.01), math.floor(loc["latitude"] / 0.01))]
        c[0] += 1
        if r["id"]:
            c[1].add(r["id"])
    values = sorted(v[0] for v in cells.values())
    t = values[math.ceil(0.9 * len(values)) - 1]
    dense = {c for c, v in cells.items() if v[0] >= t}
    seen, want = set(), []
    for c in sorted(dense):
        if c in seen:
            continue
        comp, stack = [], [c]
        seen.add(c)
        while stack:
            x, y = stack.pop()
            comp.append((x, y))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    n = (x + dx, y + dy)
                    if n in dense and n not in seen:
                        seen.add(n)
                        stack.append(n)
        ids = set().union(*(cells[k][1] for k in comp))
        want.append((*min(comp), len(comp), sum(cells[k][0] for k in comp), len(ids)))
    ok, why = same_rows(rows_of(spatial.incident_hotspots(spark, root)), want)
    assert ok, why


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_delay_estimate_beats_median_on_held_out_jams(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cur = {r["id"]: r for r in rows_as_dicts(current.current_jams_log(spark, root))}
    pred = {r[0]: r[1] for r in current.jam_delay_estimate(spark, root).collect()}
    usable = {i for i, r in cur.items()
              if all(r[f] is not None for f in ("severity", "length", "speedKMH", "roadType"))}
    assert set(pred) == usable
    assert all(v is not None and v >= 0 for v in pred.values())
    train = sorted(r["delay"] for i, r in cur.items()
                   if i in usable and not i.endswith("7") and r["delay"] is not None and r["delay"] >= 0)
    median = (train[(len(train) - 1) // 2] + train[len(train) // 2]) / 2
    held = [i for i in usable if i.endswith("7") and cur[i]["delay"] is not None and cur[i]["delay"] >= 0]
    if held:
        mae = sum(abs(pred[i] - cur[i]["delay"]) for i in held) / len(held)
        base = sum(abs(median - cur[i]["delay"]) for i in held) / len(held)
        assert mae <= 0.7 * base


def rows_as_dicts(df):
    return [r.asDict() for r in df.collect()]
