"""Proportional-hazards regression against the likelihood written out in plain Python."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from staysight.operators import hazards
from staysight.operators.hazards import hazard_ratios, survival_profiles
from staysight.plans import outcomes

PROFILE = "time double, event int, age int, male int, site string"


def slope_and_information(rows, names, beta):
    """Gradient and observed information at ``beta``, event by event, each among all that are still at risk."""
    x = np.array([[r["age"], r["male"], *(float(f"site {r['site']}" == n) for n in names[2:])] for r in rows], float)
    time, event = (np.array([r[c] for r in rows], float) for c in ("time", "event"))
    w = np.exp((x - x.mean(0)) @ beta)
    slope, information = np.zeros(len(beta)), np.zeros((len(beta), len(beta)))
    for t in np.unique(time[event == 1]):
        dying = (time == t) & (event == 1)
        d = int(dying.sum())
        slope += x[dying].sum(0)
        for j in range(d):
            share = w * (time >= t) * np.where(dying, 1 - j / d, 1)
            share /= share.sum()
            slope -= share @ x
            information += x.T @ (share[:, None] * x) - np.outer(share @ x, share @ x)
    return slope, information


def check(found, rows):
    """``found`` is a maximum over ``rows``, and its bounds and p-values follow from the information there."""
    names, beta = [r.covariate for r in found], np.array([r.coefficient for r in found])
    slope, information = slope_and_information(rows, names, beta)
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert np.abs(slope * errors).max() < 1e-5
    for r, error in zip(found, errors):
        assert (r.n_patients, r.n_events) == (len(rows), sum(x["event"] for x in rows))
        assert r.hazard_ratio == pytest.approx(math.exp(r.coefficient))
        assert r.lower == pytest.approx(math.exp(r.coefficient - 1.959964 * error))
        assert r.upper == pytest.approx(math.exp(r.coefficient + 1.959964 * error))
        assert r.p_value == pytest.approx(math.erfc(abs(r.coefficient / error) / math.sqrt(2)), abs=1e-9)


def profiles(spark, rows):
    return spark.createDataFrame(rows, PROFILE).groupBy("time", "event", "age", "male", "site").agg({"*": "count"}).withColumnRenamed(
        "count(1)", "n")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_tables(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    found = outcomes.survival_risk_factors(spark, root).collect()
    people = {r.person_id: r for r in outcomes.read_table(spark, root, "person").collect()}
    start = {r.person_id: r.t0 for r in outcomes.patient_follow_up(spark, root).collect()}
    rows = []
    for r in outcomes.time_to_event(spark, root).collect():
        person, t0 = people.get(r.person_id), start.get(r.person_id)
        if person and t0 and person.gender_source_value in ("M", "F") and r.lib_hop is not None and r.time is not None and 0 <= r.time < math.inf:
            rows.append({"time": r.time, "event": r.event, "age": t0.year - person.year_of_birth,
                         "male": int(person.gender_source_value == "M"), "site": r.lib_hop})
    alive = {r["site"] for r in rows} - {r["site"] for r in rows if r["event"]}
    rows = [r for r in rows if r["site"] not in alive]
    sizes = {s: -sum(r["site"] == s for r in rows) for s in {r["site"] for r in rows}}
    reference = min(sizes, key=lambda s: (sizes[s], s))
    assert [r.covariate for r in found] == ["age", "male", *sorted(f"site {s}" for s in sizes if s != reference)]
    if found[0].coefficient is not None:
        check(found, rows)


def made_up(n):
    """Patients with many tied times, made up for the test."""
    draw = random.Random(3)
    return [{"time": float(draw.randint(0, 12)), "event": int(draw.random() < 0.6), "age": draw.randint(20, 90),
             "male": draw.randint(0, 1), "site": draw.choice("AAB")} for _ in range(n)]


def test_ties_and_the_unit_of_time(spark):
    rows = made_up(300)
    found = hazard_ratios(profiles(spark, rows)).collect()
    check(found, rows)
    years = hazard_ratios(profiles(spark, [r | {"time": r["time"] / 365.25} for r in rows])).collect()
    for a, b in zip(found, years):
        assert list(a[1:]) == pytest.approx(list(b[1:]), rel=1e-7)


def test_no_finite_or_no_unique_maximum(spark):
    rows = made_up(60)
    for change in (
        lambda r: r | {"event": r["event"] * r["male"]},  # no woman has an event
        lambda r: r | {"male": 1},  # nothing to compare
        lambda r: r | {"male": int(r["site"] == "B")},  # two names for one thing
    ):
        found = hazard_ratios(profiles(spark, [change(r) for r in rows])).collect()
        assert [r.covariate for r in found] == ["age", "male", "site B"]
        assert all(r.n_patients == 60 and list(r[3:]) == [None] * 5 for r in found)


def test_who_takes_part(spark):
    survived = spark.createDataFrame(
        [(1, "A", 5.0, 1), (2, "A", float("nan"), 0), (3, "A", float("inf"), 0), (4, "A", -1.0, 1), (5, None, 3.0, 1),
         (6, "A", 3.0, 1), (7, "B", 3.0, 0), (8, "A", 2.0, 0), (9, "A", None, 0)],
        "person_id long, lib_hop string, time double, event int")
    people = [(i, "U" if i == 6 else "F", 1950) for i in range(1, 10)]
    persons = spark.createDataFrame(people, "person_id long, gender_source_value string, year_of_birth int")
    followup = spark.sql("SELECT id AS person_id, IF(id = 8, NULL, TIMESTAMP_NTZ'2020-12-31 10:00:00') AS t0 FROM range(1, 10)")
    found = survival_profiles(survived, persons, followup)
    assert [(r.time, r.event, r.age, r.male, r.site, r.n) for r in found.collect()] == [(5.0, 1, 70, 0, "A", 1)]
    nobody = hazards.hazard_ratios(found.limit(0)).collect()
    assert [tuple(r) for r in nobody] == [(name, 0, 0) + (None,) * 5 for name in ("age", "male")]
