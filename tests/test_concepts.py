"""Concept matching against a plain-Python version of its rule.

The rule: per label, leftmost non-overlapping greedy matches on the
normalised text, trimmed of white space and widened to whole tokens; among
overlapping candidates the longest, then the earliest, then the first label
wins. The hospitalisation pattern is written with a bounded line repeat,
which gives the same matches as two optional line steps and stays linear on
very long lines.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from staysight.operators import concepts
from staysight.plans import notes as plans
from staysight.sources import read_table
from tests.test_text import BUILT, normalize, tokens

LABELS = ["hospitalisation", "injection", "cancer", "apherese", "lymphodepletion", "bridge", "bilan"]

MORE = [
    (10, "Hospitalisation en hématologie\npour injection de CAR T cells le 2/3/2021"),
    (11, "ecart entre deux car-t. Lymphome B; bilan de suivi post Kyralto à J+28"),
    (12, "Pas d'aphérèse. Conditionnement par fludarabine puis bridge, LAL B.\n lal  "),
    (13, "Patient venu pour injection d’AXO-CEL et bilan expansion ribo-cel (lot+t)"),
    # A token longer than the widening window, with matches inside it.
    (14, "x" * 70 + "lymphome" + "y" * 70 + " et bridge" + "z" * 80 + "\n" + "9" * 65 + "car-t cells"),
]


def python_patterns(drugs: list[str | None]) -> dict[str, str]:
    names = {normalize(d).strip() for d in drugs if d is not None}
    names = sorted((n for n in names if n), key=lambda n: (-len(n), n))
    therapy = "(?:car[-\\s]?t[-\\s]?[c\\s]" + "".join("|" + re.escape(n) for n in names) + ")"
    return {
        "hospitalisation": r"hospit(?:.*\n){0,2}.*" + therapy,
        "injection": r"(?:inject|administr|infusion|j0).*" + therapy,
        "cancer": r"lymphome|ldgcb|dlbcl|lcm|mcl|myelome|leucemie|\slal\s",
        "apherese": r"aph[ée]r[èe]se",
        "lymphodepletion": r"lymphod[ée]pl[ée]tion|conditionnement|fludarabine|endoxan|cyclophosphamide",
        "bridge": r"bridg",
        "bilan": r"(?:suivi|bilan|dosage|expansion|persistance|absence|ph[eé]notypage|population|d[eé]tection|recherche).*"
        + therapy,
    }


def python_matches(text: str, patterns: dict[str, str], keep_overlaps: bool = False) -> set[tuple]:
    norm = normalize(text)
    toks = tokens(text)
    candidates = set()
    for rank, label in enumerate(LABELS):
        for m in re.finditer(patterns[label], norm):
            s, e = m.start(), m.end()
            while s < e and norm[s].isspace():
                s += 1
            while e > s and norm[e - 1].isspace():
                e -= 1
            if s == e:
                continue
            for ts, te, _ in toks:
                if ts <= s < te:
                    s = ts
                if ts < e <= te:
                    e = te
            candidates.add((s, e, rank))
    if keep_overlaps:
        kept = sorted(candidates)
    else:
        kept = []
        for s, e, rank in sorted(candidates, key=lambda c: (-(c[1] - c[0]), c[0], c[2])):
            if all(e <= ks or s >= ke for ks, ke, _ in kept):
                kept.append((s, e, rank))
    return {(s, e, LABELS[r], text[s:e]) for s, e, r in kept}


@pytest.fixture(scope="module")
def drug_rows(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "drugs")


def _frames(spark, data_root):
    schema = read_table(spark, os.path.join(data_root, "sf0.001"), "note").schema
    built = spark.createDataFrame(
        [(i, i, None, t, None, None, None, None, None, None, None) for i, t in BUILT + MORE], schema
    )
    return {
        "built": built,
        "sf0.01": read_table(spark, os.path.join(data_root, "sf0.01"), "note"),
        "odd": read_table(spark, os.path.join(data_root, "odd"), "note"),
    }


@pytest.mark.parametrize("overlap", ["resolve", "keep"])
@pytest.mark.parametrize("folder", ["built", "sf0.01", "odd"])
def test_concepts_follow_the_rule(spark, data_root, drug_rows, folder, overlap):
    df = _frames(spark, data_root)[folder]
    lexicon = [r.drug for r in drug_rows.collect()]
    want_patterns = python_patterns(lexicon)
    got = {}
    for r in plans.concept_matches(df, concepts.patterns_from_drugs(drug_rows), overlap).collect():
        got.setdefault(r.note_id, set()).add((r.start, r.end, r.label, r.lexical_variant))
    texts = {r.note_id: r.note_text for r in df.select("note_id", "note_text").collect() if r.note_text}
    for note_id, text in texts.items():
        want = python_matches(text, want_patterns, keep_overlaps=overlap == "keep")
        assert got.get(note_id, set()) == want, note_id


def test_drug_pattern_matches_names_literally(spark, drug_rows):
    row = concepts.drug_alternation(drug_rows).first()
    assert row.n_drugs == len(row.drugs) == len(set(row.drugs))
    assert row.drugs == sorted(row.drugs)
    assert "" not in row.drugs
    java = spark.createDataFrame([(n,) for n in row.drugs + ["lumecta (lotxt)", "x"]], "s string")
    hits = {
        r.s: r.hit
        for r in java.select("s", F.col("s").rlike("^" + row.pattern + "$").alias("hit")).collect()
    }
    assert all(hits[n] for n in row.drugs)
    assert not hits["lumecta (lotxt)"] and not hits["x"]
