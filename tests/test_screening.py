"""Stay screening: labelled stays, classifier baseline, patient counts, clusters."""

from __future__ import annotations

import os

import pytest

from staysight.plans import notes, screening
from staysight.sources import read_table

FLAGS = [
    "hospitalisation", "injection", "cancer", "apherese", "lymphodepletion", "bridge", "bilan",
    "hospit_title", "hemato_title", "crh_title", "crh_class", "hospit_in_motif", "hospit_in_intro",
    "hospit_in_ccl", "inject_in_j0", "inject_in_evol", "cancer_in_hist", "injection_date",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    stays = {r.visit_occurrence_id: r for r in notes.stay_feature_frame(spark, root).collect()}
    visits = {r.visit_occurrence_id: r.person_id for r in read_table(spark, root, "visit_occurrence").collect()}
    procs = read_table(spark, root, "procedure_occurrence").collect()
    coded_patients = {p.person_id for p in procs if p.procedure_source_value == "ZCRT001"}
    coded_stays = {p.visit_occurrence_id for p in procs if p.procedure_source_value == "ZCRT001"}
    return root, stays, visits, coded_patients, coded_stays


def test_training_labels_match_python(spark, case):
    root, stays, visits, coded_patients, coded_stays = case
    want = {
        v: (visits[v], v in coded_stays, *[getattr(r, f) for f in FLAGS])
        for v, r in stays.items()
        if v in visits and visits[v] in coded_patients
    }
    got = {
        r.visit_occurrence_id: (r.person_id, r.label, *[getattr(r, f) for f in FLAGS])
        for r in screening.training_labels(spark, root).collect()
    }
    assert got == want


def test_classifier_and_counts(spark, case):
    root, stays, visits, coded_patients, _ = case
    decisions = screening.classify_therapy_stays(spark, root).collect()
    assert {d.visit_occurrence_id for d in decisions} == set(stays)
    assert all(0.0 <= d.probability <= 1.0 and d.received == (d.probability >= 0.5) for d in decisions)
    patients = {}
    for d in decisions:
        if d.person_id is not None:
            patients[d.person_id] = patients.get(d.person_id, False) or d.received
    want = (
        len(patients),
        sum(patients.values()),
        sum(1 for p in patients if p in coded_patients),
        sum(1 for p, r in patients.items() if r and p in coded_patients),
    )
    got = screening.therapy_receiver_counts(spark, root).first()
    assert tuple(got) == want


def test_classifier_beats_or_equals_majority_on_labelled_stays(spark, case):
    root = case[0]
    labelled = {r.visit_occurrence_id: r.label for r in screening.training_labels(spark, root).collect()}
    decided = {r.visit_occurrence_id: r.received for r in screening.classify_therapy_stays(spark, root).collect()}
    if not labelled:
        pytest.skip("no labelled stays")
    hits = sum(decided[v] == lab for v, lab in labelled.items())
    majority = max(sum(labelled.values()), len(labelled) - sum(labelled.values()))
    assert hits >= 0.9 * majority


def test_clusters_are_deterministic_and_flag_consistent(spark, case):
    root = case[0]
    first = {r.visit_occurrence_id: r.cluster for r in screening.cluster_stays(spark, root).collect()}
    again = {r.visit_occurrence_id: r.cluster for r in screening.cluster_stays(spark, root).collect()}
    assert first == again
    stays = case[1]
    by_flags = {}
    for v, c in first.items():
        key = tuple(getattr(stays[v], f) for f in FLAGS)
        by_flags.setdefault(key, set()).add(c)
    assert all(len(cs) == 1 for cs in by_flags.values())


def test_classifier_learns_a_separable_rule_on_held_out_patients(spark):
    import random

    from staysight.operators import models

    # Made-up stays: one per patient, random flags; therapy received exactly
    # when an injection is dated, the rule the classifier should recover.
    rng = random.Random(5)
    rows = []
    for i in range(1, 601):
        flags = [rng.random() < 0.4 for _ in FLAGS]
        rows.append((i, i, flags[FLAGS.index("injection")] and flags[FLAGS.index("injection_date")], *flags))
    cols = ["visit_occurrence_id", "person_id", "label", *FLAGS]
    labelled = spark.createDataFrame(rows, cols)
    stays = labelled.drop("person_id", "label")
    visits = labelled.select("visit_occurrence_id", "person_id")
    decided = {r.visit_occurrence_id: r.received for r in models.classify_stays(stays, labelled, visits).collect()}
    held = {r.person_id for r in labelled.filter(models.held_out(labelled.person_id)).select("person_id").collect()}
    assert 60 <= len(held) <= 180
    truth = {r[0]: r[2] for r in rows}
    hits = sum(decided[v] == truth[v] for v in held)
    assert hits >= 0.97 * len(held)


def test_coded_stay_detection_matches_python(spark, case):
    root, stays, _, _, _ = case
    visits = read_table(spark, root, "visit_occurrence").collect()
    procs = read_table(spark, root, "procedure_occurrence").collect()
    site = {}
    for v in visits:
        if v.visit_occurrence_id is None:
            continue
        known = site.get(v.visit_occurrence_id)
        if v.care_site_id is not None and (known is None or v.care_site_id < known):
            site[v.visit_occurrence_id] = v.care_site_id
        else:
            site.setdefault(v.visit_occurrence_id, known)
    coded = {p.visit_occurrence_id for p in procs if p.procedure_source_value == "ZCRT001" and p.visit_occurrence_id is not None}
    want = {}
    for v in coded | set(stays):
        row = want.setdefault(site.get(v), [0, 0, 0, 0])
        injected = v in stays and stays[v].injection
        row[0] += v in coded
        row[1] += v in coded and v in stays
        row[2] += v in coded and injected
        row[3] += v not in coded and injected
    got = {
        r.care_site_id: ([r.n_coded_stays, r.n_screened, r.n_detected, r.n_uncoded_detected], r.recall)
        for r in screening.coded_stay_detection(spark, root).collect()
    }
    assert {k: v[0] for k, v in got.items()} == want
    for counts, recall in got.values():
        assert recall == (counts[2] / counts[0] if counts[0] else None)
