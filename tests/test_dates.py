"""Date expressions against a token-by-token Python reading of the rule.

At each token the longest expression starting there wins; expressions are
sequences of whole tokens, so they begin and end on token boundaries.
"""

from __future__ import annotations

import calendar
import datetime as dt
import os

import pytest

from staysight.plans import notes as plans
from staysight.sources import read_table
from tests.test_text import normalize, tokens

MONTHS = ["janvier", "fevrier", "mars", "avril", "mai", "juin", "juillet", "aout", "septembre", "octobre",
          "novembre", "decembre"]
UNITS = {"jours", "semaines", "mois", "ans"}

BUILT = [
    (20, "Injection le 03/04/2021, bilan le 2021-05-06 10:00 et le 31/02/2023.", "2021-06-01"),
    (21, "Vu le 3 mars 2021 puis le 12 avril, rechute en mars 2022; hier et avant-hier, aujourd’hui.", "2022-08-10"),
    (22, "Greffe il y a 4 jours, puis dans 2 semaines, il y a 3 mois et dans 1 ans. 123/04/2021 12/03/20210", "2024-03-31"),
    (23, "Le 3\nmars. 30 fevrier 2020. Fevrier 2020. 5 MAI 2019", "2020-01-20"),
]


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _shift_months(ref, n):
    total = ref.year * 12 + ref.month - 1 + n
    y, m = divmod(total, 12)
    if not 1 <= y <= 9999:
        return None
    return dt.date(y, m + 1, min(ref.day, calendar.monthrange(y, m + 1)[1]))


def _shift_days(ref, n):
    try:
        return ref + dt.timedelta(days=n)
    except OverflowError:
        return None


def python_dates(text: str, ref: dt.date) -> set[tuple]:
    norm = normalize(text)
    toks = tokens(norm)
    n = len(toks)

    def tok(i):
        return toks[i][2] if i < n else None

    def tight(i):  # token i+1 follows token i with nothing between
        return i + 1 < n and toks[i][1] == toks[i + 1][0]

    def spaced(i):  # only white space, at least one character, between token i and i+1
        return i + 1 < n and toks[i][1] < toks[i + 1][0] and norm[toks[i][1]:toks[i + 1][0]].isspace()

    def digits(i, lo, hi):
        t = tok(i)
        return t is not None and t.isdigit() and t.isascii() and lo <= len(t) <= hi

    out = set()
    i = 0
    while i < n:
        found = []  # (last token index, value)
        if digits(i, 1, 2) and tok(i + 1) == "/" and digits(i + 2, 1, 2) and tok(i + 3) == "/" and digits(i + 4, 4, 4) \
                and all(tight(k) for k in range(i, i + 4)):
            found.append((i + 4, _date(int(tok(i + 4)), int(tok(i + 2)), int(tok(i)))))
        if digits(i, 4, 4) and tok(i + 1) == "-" and digits(i + 2, 2, 2) and tok(i + 3) == "-" and digits(i + 4, 2, 2) \
                and all(tight(k) for k in range(i, i + 4)):
            found.append((i + 4, _date(int(tok(i)), int(tok(i + 2)), int(tok(i + 4)))))
        if digits(i, 1, 2) and tok(i + 1) in MONTHS and spaced(i):
            month = MONTHS.index(tok(i + 1)) + 1
            found.append((i + 1, _date(ref.year, month, int(tok(i)))))
            if digits(i + 2, 4, 4) and spaced(i + 1):
                found.append((i + 2, _date(int(tok(i + 2)), month, int(tok(i)))))
        if tok(i) in MONTHS and digits(i + 1, 4, 4) and spaced(i):
            found.append((i + 1, _date(int(tok(i + 1)), MONTHS.index(tok(i)) + 1, 15)))
        if tok(i) == "hier":
            found.append((i, _shift_days(ref, -1)))
        if tok(i) == "avant" and tok(i + 1) == "-" and tok(i + 2) == "hier" and tight(i) and tight(i + 1):
            found.append((i + 2, _shift_days(ref, -2)))
        if tok(i) == "aujourd" and tok(i + 1) == "'" and tok(i + 2) == "hui" and tight(i) and tight(i + 1):
            found.append((i + 2, ref))
        for words, sign in ((["il", "y", "a"], -1), (["dans"], 1)):
            k = len(words)
            if [tok(i + j) for j in range(k)] == words and digits(i + k, 1, 99) and tok(i + k + 1) in UNITS \
                    and all(spaced(i + j) for j in range(k + 1)):
                count, unit = int(tok(i + k)), tok(i + k + 1)
                value = {
                    "jours": lambda: _shift_days(ref, sign * count),
                    "semaines": lambda: _shift_days(ref, sign * count * 7),
                    "mois": lambda: _shift_months(ref, sign * count),
                    "ans": lambda: _shift_months(ref, sign * count * 12),
                }[unit]()
                found.append((i + k + 1, value))
        if found:
            last, value = max(found, key=lambda f: f[0])
            s, e = toks[i][0], toks[last][1]
            out.add((s, e, text[s:e], value, "ok" if value else "error"))
            i = last + 1
        else:
            i += 1
    return out


def _frames(spark, data_root):
    schema = read_table(spark, os.path.join(data_root, "sf0.001"), "note").schema
    built = spark.createDataFrame(
        [(i, i, None, t, None, None, dt.date.fromisoformat(d), None, None, None, None) for i, t, d in BUILT], schema
    )
    return {
        "built": built,
        "sf0.01": read_table(spark, os.path.join(data_root, "sf0.01"), "note"),
        "odd": read_table(spark, os.path.join(data_root, "odd"), "note"),
    }


@pytest.mark.parametrize("folder", ["built", "sf0.01", "odd"])
def test_dates_follow_the_rule(spark, data_root, folder):
    df = _frames(spark, data_root)[folder]
    got = {}
    for r in plans.note_dates(df).collect():
        got.setdefault(r.note_id, set()).add((r.start, r.end, r.date_text, r.date_value, r.date_status))
    for r in df.select("note_id", "note_text", "note_date").dropDuplicates(["note_id"]).collect():
        if r.note_text:
            assert got.get(r.note_id, set()) == python_dates(r.note_text, r.note_date), r.note_id
