"""Kaplan-Meier curves, censor marks and at-risk tables against plain-Python versions."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staysight.operators import survival
from staysight.plans import outcomes

Z = 1.959964


def python_curves(rows):
    by_site = defaultdict(list)
    for site, time, event in rows:
        if site is not None and time is not None and time >= 0:
            by_site[site].append((time, event))
    out = {}
    for site, items in by_site.items():
        s, g, dead = 1.0, 0.0, False
        for t in sorted({t for t, _ in items}):
            n = sum(1 for u, _ in items if u >= t)
            d = sum(1 for u, e in items if u == t and e == 1)
            c = sum(1 for u, e in items if u == t and e == 0)
            s *= 1 - d / n
            if n > d:
                g += d / (n * (n - d))
            if s <= 0 or dead:
                dead = True
                s, lo, hi = 0.0, 0.0, 0.0
            elif s == 1:
                lo = hi = 1.0
            else:
                w = Z * math.sqrt(g) / abs(math.log(s))
                lo, hi = s ** math.exp(w), s ** math.exp(-w)
            out[(site, t)] = (n, d, c, s, lo, hi)
    return out


def _close(a, b):
    return abs(a - b) <= 1e-9 + 1e-7 * abs(b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curves_match_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    tte = outcomes.time_to_event(spark, root)
    rows = [(r.lib_hop, r.time, r.event) for r in tte.collect()]
    want = python_curves(rows)
    got = {(r.lib_hop, r.time): r for r in survival.kaplan_meier(tte).collect()}
    assert set(got) == set(want)
    for key, (n, d, c, s, lo, hi) in want.items():
        r = got[key]
        assert (r.n_at_risk, r.n_events, r.n_censored) == (n, d, c), key
        assert _close(r.survival, s) and _close(r.lower, lo) and _close(r.upper, hi), key
        assert r.lower <= r.survival + 1e-12 <= r.upper + 2e-12
        assert _close(r.time_years, key[1] / 365.25)
    marks = {(r.lib_hop, r.time): (r.n_censored, r.survival) for r in survival.censor_marks(survival.kaplan_meier(tte)).collect()}
    assert set(marks) == {k for k, v in want.items() if v[2] > 0}
    for key, (c, s) in marks.items():
        assert c == want[key][2] and _close(s, want[key][3])


def test_survival_reaching_zero_stays_zero(spark):
    tte = spark.createDataFrame(
        [(1, "A", 1.0, 1), (2, "A", 2.0, 1), (3, "A", 2.0, 1), (4, "B", 5.0, 0)],
        "person_id long, lib_hop string, time double, event int",
    )
    got = {(r.lib_hop, r.time): (r.survival, r.lower, r.upper) for r in survival.kaplan_meier(tte).collect()}
    assert got[("A", 1.0)][0] == pytest.approx(2 / 3)
    assert got[("A", 2.0)] == (0.0, 0.0, 0.0)
    assert got[("B", 5.0)] == (1.0, 1.0, 1.0)


def test_at_risk_example(spark):
    # Times in years with events: (1,1), (2,1), (2,0), (3,0), (4,1), (5,0).
    rows = [(i, "S", t * 365.25, e) for i, (t, e) in enumerate([(1, 1), (2, 1), (2, 0), (3, 0), (4, 1), (5, 0)])]
    tte = spark.createDataFrame(rows, "person_id long, lib_hop string, time double, event int")
    tte = tte.withColumn("time_years", F.col("time") / 365.25)
    got = sorted(
        (r.tick, r.at_risk, r.remaining, r.events, r.censored)
        for r in survival.at_risk_table(tte, None, [0.0, 2.0, 4.0, 6.0]).collect()
    )
    assert [(t, a, r) for t, a, r, _, _ in got] == [(0.0, 6, 6), (2.0, 5, 3), (4.0, 2, 1), (6.0, 0, 0)]
    assert [(e, c) for _, _, _, e, c in got] == [(0, 0), (2, 1), (3, 2), (3, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_at_risk_matches_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    tte = outcomes.time_to_event(spark, root)
    kept = [
        (r.lib_hop, r.time_years, r.event)
        for r in tte.collect()
        if r.lib_hop is not None and r.time is not None and r.time >= 0
    ]
    got = {(r.lib_hop, r.tick): (r.at_risk, r.remaining, r.events, r.censored) for r in outcomes.at_risk_table(spark, root).collect()}
    for site in {s for s, _, _ in kept}:
        mine = [(y, e) for s, y, e in kept if s == site]
        for tick in (0.0, 1.0, 2.0, 3.0, 4.0, 5.0):
            want = (
                sum(y >= tick for y, _ in mine),
                sum(y > tick for y, _ in mine),
                sum(y <= tick and e == 1 for y, e in mine),
                sum(y <= tick and e == 0 for y, e in mine),
            )
            assert got[(site, tick)] == want, (site, tick)
