"""Infusion stays and survival tests: phenotypes, log-rank test, claims survival, what notes affirm, own concepts."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from itertools import combinations

import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector

from staysight import lexicon
from staysight.operators import claims as claim_ops
from staysight.operators import features, labs, survival
from staysight.plans import corpus, notes, screening
from staysight.sources import bind_notes, read_table

THERAPY_PATTERNS = lexicon.concept_patterns(None)


def _notes(spark, texts):
    """Made-up notes, one per text, each of a patient of its own."""
    rows = [(i, i, 100 + i, text, dt.date(2021, 4, 1)) for i, text in enumerate(texts)]
    return pd.DataFrame(rows, columns=["note_id", "person_id", "visit_occurrence_id", "note_text", "note_date"])


def test_every_stay_lies_in_its_nearest_phenotype(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    profiles = screening.infusion_lab_profiles(spark, root).toPandas()
    wide = profiles.pivot(index="visit_occurrence_id", columns="lab", values="median_value")
    spread = wide.std(ddof=0)
    scores = ((wide - wide.mean()) / spread.where(spread > 0)).fillna(0.0)
    found = screening.phenotype_infusion_stays(spark, root).toPandas().set_index("visit_occurrence_id")
    assert set(found.index) == set(scores.index) and set(found.cluster) == {0, 1, 2, 3}
    assert (found.n_labs == wide.notna().sum(axis=1).reindex(found.index)).all()
    centres = scores.groupby(found.cluster).mean()
    for stay, row in scores.iterrows():
        away = ((centres - row) ** 2).sum(axis=1)
        assert away[found.cluster[stay]] <= away.min() + 1e-6
    again = screening.phenotype_infusion_stays(spark, root).toPandas().set_index("visit_occurrence_id")
    assert (again.cluster == found.cluster.reindex(again.index)).all()


def test_phenotypes_of_few_or_no_stays(spark):
    schema = "visit_occurrence_id long, lab string, median_value double"
    assert labs.phenotypes(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "K", 4.0), (2, "K", 4.0), (3, "K", 5.0)]
    found = {r[0]: r[2] for r in labs.phenotypes(spark.createDataFrame(rows, schema)).collect()}
    assert found[1] == found[2] != found[3]


def test_empty_clusters_are_filled(spark):
    points = [0.0, 0.0, 1.0, 10.0, 11.0, 30.0]
    rows = spark.createDataFrame([(i, [x, 0.0]) for i, x in enumerate(points)], "id long, row array<double>")
    vectors = rows.withColumn("features", array_to_vector("row"))
    for wanted in range(1, 6):
        start = [[5.0, 0.0], *[[1000.0, 0.0]] * (wanted - 1)]  # all but the first centre are far from every row
        found = {r.id: r.cluster for r in labs.settle_clusters(vectors, start, wanted).collect()}
        assert set(found.values()) == set(range(wanted)) and found[0] == found[1]
        groups = {c: [points[i] for i in found if found[i] == c] for c in range(wanted)}
        means = {c: sum(xs) / len(xs) for c, xs in groups.items()}
        assert all(abs(x - means[c]) <= min(abs(x - m) for m in means.values()) + 1e-9 for c, xs in groups.items() for x in xs)


def _log_rank(a, b):
    expected = variance = 0.0
    for t in {t for t, e in a + b if e}:
        d = sum(e for u, e in a + b if u == t)
        n, m = sum(u >= t for u, _ in a + b), sum(u >= t for u, _ in a)
        expected += d * m / n
        variance += d * (m / n) * (1 - m / n) * (n - d) / (n - 1) if n > 1 else 0
    chi2 = (sum(e for _, e in a) - expected) ** 2 / variance if variance else None
    return expected, chi2, None if chi2 is None else math.erfc(math.sqrt(chi2 / 2))


def test_log_rank_of_each_pair_of_sites(spark):
    draw = random.Random(3)
    sites = {s: [(float(draw.randint(0, 9)), draw.randint(0, 1)) for _ in range(n)] for s, n in (("A", 30), ("B", 20), ("a", 9))}
    sites["quiet"] = [(3.0, 0)]
    sites["still"] = [(5.0, 0)]
    rows = [(s, t, e) for s, xs in sites.items() for t, e in xs] + [(None, 1.0, 1), ("A", -1.0, 1), ("A", None, 0)]
    got = {(r.site_a, r.site_b): r for r in survival.log_rank(spark.createDataFrame(rows, "lib_hop string, time double, event int")).collect()}
    assert set(got) == set(combinations(sorted(sites), 2))
    for (a, b), row in got.items():
        assert (row.n_a, row.n_b) == (len(sites[a]), len(sites[b]))
        assert (row.events_a, row.events_b) == tuple(sum(e for _, e in sites[s]) for s in (a, b))
        for value, want in zip((row.expected_a, row.chi2, row.p_value), _log_rank(sites[a], sites[b])):
            assert value == (None if want is None else pytest.approx(want, abs=1e-9))


def test_claims_survival_counts_each_patient_once(spark):
    day = dt.date
    cohort = [("p1", "lymphome", day(2024, 1, 1)), ("p2", "lymphome", day(2024, 12, 1)), ("p3", None, day(2024, 1, 1)),
              ("p4", "myelome", None), ("p5", "myelome", day(2024, 1, 1)), ("p6 ", "myelome", day(2024, 1, 1))]
    registry = [("p1", day(2024, 3, 1)), ("p1", day(2024, 2, 1)), ("p1", None), ("p2", day(2025, 1, 1)), ("p3", None),
                ("p4", None), ("p6", None)]
    out = claim_ops.survival_from_first_claim(
        spark.createDataFrame(cohort, "nir_ano_17 string, cancer string, care_date date"),
        spark.createDataFrame(registry, "ben_idt_ano string, ben_dcd_dte date"),
    )
    assert sorted(tuple(r) for r in out.collect()) == [("lymphome", 30, 0), ("lymphome", 31, 1)]


def test_denied_injections_prove_nothing(spark):
    texts = [
        "Pas d'injection de CAR-T cells.",
        "Injection non réalisée de CAR-T cells.",
        "Injection de CAR-T cells le 12/03/2021.",
        "Administration de CAR-T cells le 12/03/2021, sans incident.",
    ]
    frame = notes.bind_notes(spark, _notes(spark, texts))
    found = notes.screening_mentions(frame.union(frame), THERAPY_PATTERNS)
    codes = spark.createDataFrame(
        [(3, "ZCRT001", dt.datetime(2021, 3, 12, 9)), (9, "ZCRT001", None), (8, "zcrt001", None)],
        "person_id long, procedure_source_value string, procedure_datetime timestamp_ntz",
    )
    told = dt.date(2021, 3, 12)
    assert sorted(tuple(r) for r in features.infusion_evidence(found, codes).collect()) == [
        (0, 1, 0, None, False, None), (1, 1, 0, None, False, None), (2, 1, 1, told, False, None),
        (3, 1, 1, told, True, told), (9, 0, 0, None, True, None),
    ]
    stays = lambda **options: {r.visit_occurrence_id for r in features.stay_features(found, **options).collect() if r.injection}
    assert stays() == {100, 101, 102, 103}
    assert stays(leave_out_denied=True) == {102, 103}


def test_own_concepts_and_sections_from_spark_or_pandas_notes(spark):
    text = "Motif\nNeutropénie\nÉVOLUTION :\nICANS puis neutropénie\nSuites\nfièvre"
    frame = _notes(spark, [text, "", None])
    concepts = {**lexicon.TOXICITIES, "fever": "fievre"}
    sections = (*lexicon.TOXICITY_SECTIONS, ("suites", "after"))
    rows = [sorted(map(tuple, notes.own_mentions(spark, data, concepts, sections).collect()))
            for data in (frame, notes.bind_notes(spark, frame))]
    assert rows[0] == rows[1]
    assert [(r[5], r[6], r[7]) for r in rows[0]] == [
        ("cytopenia", "Neutropénie", None), ("neurotoxicity", "ICANS", "course"), ("cytopenia", "neutropénie", "course"),
        ("fever", "fièvre", "after"),
    ]


def test_saved_tagger_tags_notes_without_training(spark, data_root, scratch, monkeypatch):
    root = os.path.join(data_root, "sf0.01")
    path = corpus.train_tagger(spark, root, f"{scratch}/tagger", steps=[20])[20]
    monkeypatch.setattr(corpus, "train_tagger", None)
    spans = corpus.tag_clinical_notes(spark, root, path, scratch).toPandas()
    texts = read_table(spark, root, "note").select("note_id", "note_text").toPandas().drop_duplicates("note_id")
    texts = texts.set_index("note_id").note_text.dropna()
    assert all(texts[r.note_id][r.start : r.end] == r.lexical_variant for r in spans.itertuples())
    depletion = spans[spans.label == "lymphodepletion"].lexical_variant.str.lower()
    said = texts.str.lower().str.count("fludarabine").sum()
    assert depletion.str.count("fludarabine").sum() >= 0.8 * said > 0
    assert depletion.str.contains("fludarabine|cyclophosphamide").mean() >= 0.5


def test_reports_tell_received_therapy_on_held_out_patients(spark, data_root):
    from staysight.operators.models import held_out

    root = os.path.join(data_root, "sf0.1")
    decided = screening.classify_reported_stays(spark, root)
    codes = read_table(spark, root, "procedure_occurrence").where("procedure_source_value = 'ZCRT001'")
    patients = codes.select("person_id").distinct()
    judged = decided.where(held_out(decided.person_id)).join(patients, "person_id", "left_semi").toPandas()
    coded = {r[0] for r in codes.select("visit_occurrence_id").collect()}
    truth = judged.visit_occurrence_id.isin(coded)
    accuracy = (judged.received == truth).mean()
    print(f"accuracy {accuracy:.3f}, majority {max(truth.mean(), 1 - truth.mean()):.3f}, {len(truth)} stays")
    assert accuracy > max(truth.mean(), 1 - truth.mean())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_treatment_courses(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    found = {r.person_id: tuple(r)[1:] for r in notes.treatment_courses(spark, root).collect()}
    procedures, visits, persons = (read_table(spark, root, t).collect() for t in ("procedure_occurrence", "visit_occurrence", "person"))
    told = notes.extract_screening_mentions(spark, root).collect()
    site, stay = {r.person_id: r.lib_hop for r in persons}, {r.visit_occurrence_id: r for r in visits}
    coded = {}
    for r in procedures:
        if r.procedure_source_value == "ZCRT001" and r.procedure_datetime is not None:
            coded.setdefault(r.person_id, []).append((r.procedure_datetime, r.procedure_occurrence_id, r.visit_occurrence_id))
    assert set(found) == set(coded)
    for person, rows in coded.items():
        time, _, visit = min(rows, key=lambda x: x[:2])
        sure = [m for m in told if m.person_id == person and not (m.negation or m.hypothesis or m.family)]
        last = lambda label: max((m.ent_date for m in sure if m.label == label and m.ent_date and m.ent_date <= time.date()), default=None)
        v = stay.get(visit)
        days = (v.visit_end_datetime.date() - v.visit_start_datetime.date()).days if v and v.visit_end_datetime else None
        drawn = last("apherese")
        assert found[person] == (
            site.get(person), time.date(), visit, days, drawn, last("lymphodepletion"), (time.date() - drawn).days if drawn else None,
            any(m.label == "bridge" for m in sure))


def test_courses_of_single_sentences(spark):
    said = {1: "Sans complication, aphérèse le 12/03/2021.", 2: "Bridge par radiothérapie.", 3: "Pas d'aphérèse le 12/03/2021.",
            4: "Possible bridge par radiothérapie."}  # made up for this test
    table = bind_notes(spark, pd.DataFrame([(i, i, t, dt.date(2021, 4, 1)) for i, t in said.items()],
                                           columns=["note_id", "person_id", "note_text", "note_date"]))
    rows = notes.screening_mentions(table, THERAPY_PATTERNS).where(features.affirmed()).collect()
    assert {(r.person_id, r.label, r.ent_date) for r in rows} == {(1, "apherese", dt.date(2021, 3, 12)), (2, "bridge", None)}
