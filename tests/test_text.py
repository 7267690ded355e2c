"""Text operators against plain-Python versions of their rules.

Runs over every note of the small and odd tables and over a few built notes
with the awkward cases: CRLF, no-break spaces, curly quotes, a dotted capital
I, an all-upper-case note, padding, an empty text.
"""

from __future__ import annotations

import os
import unicodedata

import pytest
import regex

from staysight.plans import notes as plans
from staysight.sources import read_table

BUILT = [
    (1, "Motif :\r\nINJECTION DE CAR-T CELLS le 03/04/2021.\r\nConclusion\nBon état."),
    (2, "  İnjection  d’Axi-cel  prévue. Pas de rechute!  \n\nÉvolution : favorable  "),
    (3, ""),
    (4, "« Hospitalisation pour CAR-T » ? oui. Biologie le 4 avril : rien\nbiologie\n  x"),
]


def normalize(text: str) -> str:
    out = []
    for ch in text:
        if ch == "İ":
            ch = "i"
        elif ch in "‘’":
            ch = "'"
        elif ch in "“”":
            ch = '"'
        elif unicodedata.category(ch) == "Zs":
            ch = " "
        low = ch.lower()
        ch = low if len(low) == 1 else ch
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and parts[0].isascii() and parts[0].isalpha() and all(
            unicodedata.category(m) == "Mn" for m in parts[1:]
        ):
            ch = parts[0]
        out.append(ch)
    return "".join(out)


def tokens(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), m.group()) for m in regex.finditer(r"\p{L}+|\p{Nd}+|[^\p{L}\p{Nd}\s]", text)]


def sentences(text: str) -> list[tuple[int, int, str]]:
    cuts = [0]
    for i, ch in enumerate(text):
        if ch in ".!?" and i + 1 < len(text) and text[i + 1].isspace():
            cuts.append(i + 1)
        if ch == "\n" and i + 1 < len(text) and text[i + 1].isupper():
            cuts.append(i)
    cuts.append(len(text))
    out = []
    for a, b in zip(cuts, cuts[1:]):
        piece = text[a:b]
        lead = len(piece) - len(piece.lstrip())
        trail = len(piece) - len(piece.rstrip())
        if piece.strip():
            out.append((a + lead, b - trail, piece.strip()))
    return out


HEADERS = [
    "motif", "introduction", "histoire de la maladie", "antecedents", "evolution", "conclusion",
    "j0 cart", "examen clinique", "biologie", "traitement de sortie", "mode de vie",
]


def sections(text: str) -> list[tuple[str, int, int, str]]:
    norm = normalize(text)
    found = []
    pos = 0
    for line in norm.split("\n"):
        name = line.strip()
        if name.endswith(":"):
            name = name[:-1].rstrip()
        if name in HEADERS:
            start = pos + (len(line) - len(line.lstrip()))
            end = pos + len(line.rstrip())
            found.append((name, start, text[start:end].strip()))
        pos += len(line) + 1
    out = []
    for i, (name, start, header) in enumerate(found):
        end = found[i + 1][1] if i + 1 < len(found) else len(text)
        out.append(("J0 CART" if name == "j0 cart" else name, start, end, header))
    return out


def _note_frames(spark, data_root):
    frames = {}
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        frames[folder] = read_table(spark, root, "note")
    built = spark.createDataFrame(
        [(i, i, None, t, None, None, None, None, None, None, None) for i, t in BUILT],
        read_table(spark, os.path.join(data_root, "sf0.001"), "note").schema,
    )
    frames["built"] = built
    return frames


@pytest.fixture(scope="module")
def note_frames(spark, data_root):
    return _note_frames(spark, data_root)


def _texts(df) -> dict[int, str]:
    return {r.note_id: r.note_text for r in df.select("note_id", "note_text").collect() if r.note_text is not None}


@pytest.mark.parametrize("folder", ["built", "sf0.01", "odd"])
def test_normalized_text_is_the_rule_and_same_length(note_frames, folder):
    df = note_frames[folder]
    texts = _texts(df)
    got = {r.note_id: r.norm_text for r in plans.normalized_notes(df).collect()}
    assert set(got) == set(texts)
    for note_id, text in texts.items():
        assert got[note_id] == normalize(text), note_id
        assert len(got[note_id]) == len(text)
        assert normalize(got[note_id]) == got[note_id]


@pytest.mark.parametrize("folder", ["built", "sf0.01", "odd"])
def test_tokens_follow_the_rule(note_frames, folder):
    df = note_frames[folder]
    texts = _texts(df)
    got = {}
    for r in plans.note_tokens(df).collect():
        got.setdefault(r.note_id, []).append((r.token_index, r.start, r.end, r.token))
    for note_id, text in texts.items():
        want = [(i, s, e, t) for i, (s, e, t) in enumerate(tokens(text))]
        assert sorted(got.get(note_id, [])) == want, note_id


@pytest.mark.parametrize("folder", ["built", "sf0.01", "odd"])
def test_sentences_follow_the_rule(note_frames, folder):
    df = note_frames[folder]
    texts = _texts(df)
    got = {}
    for r in plans.note_sentences(df).collect():
        got.setdefault(r.note_id, []).append((r.sentence_index, r.start, r.end, r.text))
    for note_id, text in texts.items():
        want = [(i, s, e, t) for i, (s, e, t) in enumerate(sentences(text))]
        assert sorted(got.get(note_id, [])) == want, note_id


@pytest.mark.parametrize("folder", ["built", "sf0.01", "odd"])
def test_sections_follow_the_rule(note_frames, folder):
    df = note_frames[folder]
    texts = _texts(df)
    got = {}
    for r in plans.note_sections(df).collect():
        got.setdefault(r.note_id, []).append((r.section, r.start, r.end, r.header))
    for note_id, text in texts.items():
        assert sorted(got.get(note_id, []), key=lambda s: s[1]) == sections(text), note_id
