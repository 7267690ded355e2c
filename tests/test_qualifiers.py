"""Mention qualifiers against a plain-Python version of their rule.

The rule: a mention's scope is its sentence; the text before the mention,
cut after the last terminator, is searched for negation, history, hypothesis
and family cues; the text after it, cut at the first terminator, for
hypothesis and family cues. For negation and hypothesis these texts are also
cut at commas, unless "ou" or "ni" before the mention in its clause, or within
three words after it, makes a list. A cue or terminator is a whole word or word
sequence (no letter directly before or after it inside the scope). A mention
under an "antecedents" header is history as well. Its own second word, one of
the three words after it or the verb of its clause may also deny the mention.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from staysight import lexicon
from staysight.operators import concepts
from staysight.plans import notes as plans
from staysight.sources import bind_notes, read_table
from tests.test_concepts import BUILT as CONCEPT_NOTES
from tests.test_concepts import MORE, python_matches, python_patterns
from tests.test_text import normalize, sections, sentences

# Short made-up clinical sentences, one cue situation each.
CUES = [
    (30, "Pas d'injection de CAR-T cells prévue. Pas de fièvre mais injection de CAR-T cells le 3/4/2021."),
    (31, "Injection de CAR T cells à discuter; lymphome possible. Bridge éventuellement, sauf refus."),
    (32, "Sa mère a eu un lymphome. Le père : myélome. Aphérèse du frère;aphérèse du patient."),
    (33, "Antécédents :\nLymphome B en 2019, bridge.\nMotif\nATCD de myélome. Nonlymphome. Sans\nLymphome"),
    (34, "Lymphome déjà traité, peut-être un LCM. Dans les suites du conditionnement, fludarabine."),
    (35, "Hospitalisation pour\nBilan. Injection de CAR-T cells, cependant pas de bridge ni d'aphérèse"),
]


def _has_word(scope: str, words) -> bool:
    for word in words:
        at = scope.find(word)
        while at >= 0:
            end = at + len(word)
            before_ok = at == 0 or not scope[at - 1].isalpha()
            after_ok = end == len(scope) or not scope[end].isalpha()
            if before_ok and after_ok:
                return True
            at = scope.find(word, at + 1)
    return False


def _terminators(scope: str) -> list[tuple[int, int]]:
    found = [(i, i + 1) for i, ch in enumerate(scope) if ch == ";"]
    for word in lexicon.TERMINATOR_WORDS:
        at = scope.find(word)
        while at >= 0:
            end = at + len(word)
            if (at == 0 or not scope[at - 1].isalpha()) and (end == len(scope) or not scope[end].isalpha()):
                found.append((at, end))
            at = scope.find(word, at + 1)
    return sorted(found)


def _clause(pre: str, post: str) -> tuple[str, str]:
    """The scopes of negation and hypothesis."""
    commas = [m.start() for m in re.finditer(r",(?!\d)", pre)]
    own = pre[commas[-1] + 1 :] if commas else pre
    words = re.split(r"[\W\d_]+", re.split(",", post)[0])[1:4] if re.match(r"[\W\d_]", post) else []
    listed = _has_word(own, ("ou", "ni")) or {"ou", "ni"} & set(words)
    return pre if listed else own, re.split(r",(?!\d)", post)[0]


def _verb_denies(clause: str) -> bool:
    found = re.search(r"(?<![^\W\d_])n(?:e\s+|')[^\W\d_]+\s+(?:pas|plus|jamais)\s+(?:pu\s+)?(?:etre\s+|ete\s+)?(.*)", clause, re.S)
    ends = ("", "e", "s", "es")
    return bool(found) and any(re.match(verb + end + r"(?![^\W\d_])", found[1]) for verb in lexicon.DENIED_VERBS for end in ends)


def _denied(pre: str, wording: str, post: str) -> bool:
    pre, wording = (re.sub(r"non\s+hodgkin", "nonhodgkin", x) for x in (pre, wording))
    words = re.findall(r"[^\W\d_]+", wording)
    second = len(words) > 1 and re.match(r"[^\W\d_]+\s", wording) and words[1] in lexicon.INNER_NEGATION_WORDS
    near = re.match(r"(?:[\W\d_]+[^\W\d_]+){0,2}[\W\d_]+(?:" + "|".join(lexicon.DENIAL_WORDS) + r")(?![^\W\d_])", post)
    return _has_word(pre, lexicon.NEGATION_WORDS) or bool(second) or bool(near)


def python_qualified(text: str, patterns: dict[str, str]) -> set[tuple]:
    norm = normalize(text)
    sents = sentences(text)
    secs = sections(text)
    out = set()
    for start, end, label, variant in python_matches(text, patterns):
        sent = next(((a, b, t) for a, b, t in sents if a <= start < b), None)
        section = None
        for name, s0, _, _ in secs:
            if s0 <= start:
                section = name
        in_history_section = section in lexicon.HISTORY_SECTIONS
        if sent is None:
            out.add((start, end, label, variant, None, _denied("", norm[start:end], ""), in_history_section, False, False))
            continue
        a, b, sentence_text = sent
        before = norm[a:start]
        cuts = _terminators(before)
        pre = before[cuts[-1][1]:] if cuts else before
        after = norm[end:b] if end <= b else ""
        cuts = _terminators(after)
        post = after[: cuts[0][0]] if cuts else after
        near_pre, near_post = _clause(pre, post)
        out.add(
            (
                start,
                end,
                label,
                variant,
                sentence_text,
                _denied(near_pre, norm[start:end], post) or _verb_denies(near_post),
                _has_word(pre, lexicon.HISTORY_WORDS) or in_history_section,
                _has_word(near_pre, lexicon.HYPOTHESIS_WORDS) or _has_word(near_post, lexicon.HYPOTHESIS_WORDS),
                _has_word(pre, lexicon.FAMILY_WORDS) or _has_word(post, lexicon.FAMILY_WORDS),
            )
        )
    return out


@pytest.fixture(scope="module")
def drug_rows(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "drugs")


def _frames(spark, data_root):
    schema = read_table(spark, os.path.join(data_root, "sf0.001"), "note").schema
    built = spark.createDataFrame(
        [(i, i, None, t, None, None, None, None, None, None, None) for i, t in CONCEPT_NOTES + MORE + CUES],
        schema,
    )
    return {
        "built": built,
        "sf0.01": read_table(spark, os.path.join(data_root, "sf0.01"), "note"),
        "odd": read_table(spark, os.path.join(data_root, "odd"), "note"),
    }


@pytest.mark.parametrize("folder", ["built", "sf0.01", "odd"])
def test_qualifiers_follow_the_rule(spark, data_root, drug_rows, folder):
    df = _frames(spark, data_root)[folder]
    want_patterns = python_patterns([r.drug for r in drug_rows.collect()])
    got = {}
    for r in plans.qualified_mentions(df, concepts.patterns_from_drugs(drug_rows)).collect():
        got.setdefault(r.note_id, set()).add(
            (r.start, r.end, r.label, r.lexical_variant, r.sentence, r.negation, r.history, r.hypothesis, r.family)
        )
    texts = {r.note_id: r.note_text for r in df.select("note_id", "note_text").collect() if r.note_text}
    for note_id, text in texts.items():
        assert got.get(note_id, set()) == python_qualified(text, want_patterns), note_id


# Made-up sentences with the mentions that they deny and those that they affirm.
DENIALS = [
    ("Lymphome exclu.", "cancer", ""),
    ("Bridge refusé par le patient.", "bridge", ""),
    ("Injection non réalisée de CAR-T cells.", "injection", ""),
    ("Lymphome non hodgkinien, bridge en cours.", "", "cancer bridge"),
    ("Injection de CAR-T cells sans incident.", "", "injection"),
    ("Sans complication, injection de CAR-T cells le 12/03/2021.", "", "injection"),
    ("Pas de fièvre, injection de CAR-T cells faite.", "", "injection"),
    ("Le lymphome n'est pas retrouvé.", "cancer", ""),
    ("L'aphérèse n'a pas pu être réalisée, le lymphome progresse.", "apherese", "cancer"),
    ("Le bridge n'a pas posé de problème.", "", "bridge"),
    ("Pas de lymphome, de bridge ni d'aphérèse.", "cancer bridge apherese", ""),
    ("Pas de toux, ni lymphome, aphérèse le 3 mars.", "cancer", "apherese"),
    ("Aucun bridge, lymphome stable à 3,5 cm.", "bridge", "cancer"),
]


def test_denials_end_with_their_clause(spark, drug_rows):
    rows = [(i, text, dt.date(2021, 3, 1)) for i, (text, _, _) in enumerate(DENIALS)]
    table = bind_notes(spark, pd.DataFrame(rows, columns=["note_id", "note_text", "note_date"]))
    found = {(r.note_id, r.label): r.negation for r in plans.qualified_mentions(table, concepts.patterns_from_drugs(drug_rows)).collect()}
    want = {(i, x): denied for i, (_, *sides) in enumerate(DENIALS) for denied, side in zip((True, False), sides) for x in side.split()}
    assert found == want


def test_hypotheses_end_with_their_clause(spark, drug_rows):
    notes = ["Possible bridge, aphérèse faite.", "Aphérèse faite, bridge à discuter."]  # made up for this test
    table = bind_notes(spark, pd.DataFrame([(i, t, dt.date(2021, 3, 1)) for i, t in enumerate(notes)], columns=["note_id", "note_text", "note_date"]))
    rows = plans.qualified_mentions(table, concepts.patterns_from_drugs(drug_rows)).collect()
    assert len(rows) == 4 and all(r.hypothesis == (r.label == "bridge") for r in rows)


def test_built_cues_are_seen(spark, data_root, drug_rows):
    df = _frames(spark, data_root)["built"].filter("note_id >= 30")
    rows = plans.qualified_mentions(df, concepts.patterns_from_drugs(drug_rows)).collect()
    flags = {(r.note_id, r.start): (r.negation, r.history, r.hypothesis, r.family) for r in rows}
    assert flags[(30, 6)] == (True, False, False, False)  # "Pas d'injection ..."
    assert flags[(31, 37)] == (False, False, True, False)  # "lymphome possible"
    assert flags[(32, 16)] == (False, False, False, True)  # "Sa mere a eu un lymphome"
    assert flags[(32, 63)] == (False, False, False, False)  # after ";", the patient's own
    assert flags[(33, 14)] == (False, True, False, False)  # under the history header
    assert flags[(33, 65)] == (False, False, False, False)  # "Nonlymphome" holds no cue word
    assert flags[(33, 83)] == (False, False, False, False)  # "Sans" ends the sentence before it
    assert flags[(35, 71)] == (True, False, False, False)  # "cependant pas de bridge"
