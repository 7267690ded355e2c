"""Standoff corpus preparation against plain-Python versions of its rules."""

from __future__ import annotations

import os
import posixpath

import pytest
import regex

from staysight.operators import ordering
from staysight.plans import corpus as plans
from staysight.sources import read_table

TOKEN = regex.compile(r"\p{L}+|\p{Nd}+|[^\p{L}\p{Nd}\s]")


def python_corpus(files):
    txt, ann = {}, {}
    for path, content in files:
        stem, ext = posixpath.splitext(path)
        key = (posixpath.basename(posixpath.dirname(path)), posixpath.basename(stem))
        if ext == ".txt":
            txt[key] = content
        elif ext == ".ann":
            ann[key] = content
    docs = {}
    for (split, doc_id), text in txt.items():
        spans = set()
        for line in ann.get((split, doc_id), "").split("\n"):
            line = line[:-1] if line.endswith("\r") else line
            if not line.startswith("T"):
                continue
            parts = line.split("\t")
            if len(parts) < 2:
                continue
            label, _, frags = parts[1].partition(" ")
            for frag in frags.split(";"):
                try:
                    start, end = (int(x) for x in frag.split())
                except ValueError:
                    continue
                if 0 <= start < end <= len(text):
                    spans.add((parts[0], label, start, end))
        docs[doc_id] = (split, text, sorted(spans, key=lambda s: (s[2], s[3], s[1])))
    return docs


def python_fragments(docs):
    out = {}
    for doc_id, (split, text, spans) in docs.items():
        if split != "train":
            continue
        pieces, pos = [], 0
        while True:
            cut = text.find("\n\n", pos)
            end = len(text) if cut < 0 else cut
            if end > pos:
                pieces.append((pos, text[pos:end]))
            if cut < 0:
                break
            pos = cut + 2
        for i, (offset, piece) in enumerate(pieces):
            inside = [
                (sid, label, s - offset, e - offset)
                for sid, label, s, e in spans
                if s >= offset and e <= offset + len(piece)
            ]
            out[(doc_id, i)] = (offset, piece, inside)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus_case(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    files = [(r.path, r.content) for r in read_table(spark, root, "brat_files").collect()]
    docs = python_corpus(files)
    return root, docs, python_fragments(docs)


def test_documents_match_python(spark, corpus_case):
    root, docs, _ = corpus_case
    got = {
        r.doc_id: (r.split, r.text, [(s.span_id, s.label, s.start, s.end) for s in r.spans])
        for r in plans.read_corpus(spark, root).documents.collect()
    }
    assert got == docs


def test_fragments_match_python(spark, corpus_case):
    root, _, frags = corpus_case
    got = {
        (r.doc_id, r.fragment_index): (r.offset, r.text, [(s.span_id, s.label, s.start, s.end) for s in r.spans])
        for r in plans.split_paragraphs(spark, root).collect()
    }
    assert got == frags
    kept = {k for k, v in frags.items() if v[2]}
    assert {(r.doc_id, r.fragment_index) for r in plans.drop_unannotated(spark, root).collect()} == kept


def test_windows_and_batches_match_python(spark, corpus_case):
    root, _, frags = corpus_case
    counts = {k: len(TOKEN.findall(v[1])) for k, v in frags.items() if v[2]}
    want_windows = set()
    for (doc_id, i), n in counts.items():
        s, w = 0, 0
        while n > 0:
            want_windows.add((doc_id, i, w, s, min(128, n - s)))
            if s + 128 >= n:
                break
            s, w = s + 96, w + 1
    got_windows = {
        (r.doc_id, r.fragment_index, r.window_index, r.first_token, r.n_tokens)
        for r in plans.token_windows(spark, root).collect()
    }
    assert got_windows == want_windows

    want_batches, batch, total = {}, 0, None
    members = []
    for key in sorted(counts):
        n = counts[key]
        if total is not None and total + n <= 4096:
            total += n
        else:
            if total is not None:
                batch += 1
            total = n
        members.append((key, batch))
    totals = {}
    for key, b in members:
        totals[b] = totals.get(b, 0) + counts[key]
    want_batches = {(k[0], k[1], counts[k], b, totals[b]) for k, b in members}
    got_batches = {
        (r.doc_id, r.fragment_index, r.n_tokens, r.batch_index, r.batch_tokens)
        for r in plans.token_batches(spark, root).collect()
    }
    assert got_batches == want_batches


def test_greedy_batches_example(spark):
    df = spark.createDataFrame([(0, 3), (1, 3), (2, 5), (3, 9)], "k int, n int")
    got = sorted((r.k, r.batch_index, r.batch_tokens) for r in ordering.greedy_batches(df, [], ["k"], "n", 8).collect())
    assert got == [(0, 0, 6), (1, 0, 6), (2, 1, 5), (3, 2, 9)]


def test_epochs_are_seeded_permutations(spark, corpus_case):
    root, _, frags = corpus_case
    n = sum(1 for v in frags.values() if v[2])
    first = sorted(tuple(r) for r in plans.shuffled_epochs(spark, root, 3, 5).collect())
    again = sorted(tuple(r) for r in plans.shuffled_epochs(spark, root, 3, 5).collect())
    assert first == again
    for epoch in (1, 2, 3):
        assert sorted(r[1] for r in first if r[0] == epoch) == list(range(n))
    other = sorted(tuple(r) for r in plans.shuffled_epochs(spark, root, 3, 6).collect())
    assert n < 3 or other != first


def test_training_batches_laws(spark, corpus_case):
    root, _, frags = corpus_case
    rows = plans.ner_training_batches(spark, root).collect()
    order = {(r.epoch, r.doc_id, r.fragment_index) for r in rows}
    assert len(order) == len(rows) == 2 * sum(1 for v in frags.values() if v[2])
    for epoch in (1, 2):
        batches = {}
        for r in rows:
            if r.epoch == epoch:
                batches.setdefault(r.batch_index, []).append(r.n_tokens)
        ids = sorted(batches)
        assert ids == list(range(len(ids)))
        for b in ids:
            if len(batches[b]) > 1:
                assert sum(batches[b]) <= 4096
    assert sorted(map(tuple, rows)) == sorted(map(tuple, plans.ner_training_batches(spark, root).collect()))


def test_scores_match_python(spark, corpus_case):
    root, docs, _ = corpus_case
    gold = {(d, s, e, label) for d, (split, _, spans) in docs.items() if split == "test" for _, label, s, e in spans}
    preds = {
        (r.doc_id, r.step, r.start, r.end, r.label)
        for r in read_table(spark, root, "ner_predictions").collect()
    }
    got = {(r.step, r.label): r for r in plans.evaluate_ner_predictions(spark, root).collect()}
    for step in {p[1] for p in preds}:
        mine = {(d, s, e, label) for d, st, s, e, label in preds if st == step}
        labels = {g[3] for g in gold} | {p[3] for p in mine}
        for label in list(labels) + [None]:
            g = {x for x in gold if label is None or x[3] == label}
            p = {x for x in mine if label is None or x[3] == label}
            tp = len(g & p)
            r = got[(step, label)]
            assert (r.tp, r.n_pred, r.n_gold) == (tp, len(p), len(g)), (step, label)
            f1 = 2 * tp / (len(p) + len(g)) if p or g else None
            assert r.f1 == pytest.approx(f1) if f1 is not None else r.f1 is None
    assert len(got) == sum(len({g[3] for g in gold} | {p[4] for p in preds if p[1] == s}) + 1 for s in {p[1] for p in preds})


def test_label_vocabulary_and_bio_tags_match_python(spark, corpus_case):
    root, _, frags = corpus_case
    kept = {k: v for k, v in frags.items() if v[2]}
    want_vocab = {}
    for (doc_id, i), (_, _, spans) in kept.items():
        for _, label, _, _ in spans:
            n, fr, docs = want_vocab.get(label, (0, set(), set()))
            want_vocab[label] = (n + 1, fr | {(doc_id, i)}, docs | {doc_id})
    got_vocab = {r.label: (r.n_spans, r.n_fragments, r.n_docs) for r in plans.label_vocabulary(spark, root).collect()}
    assert got_vocab == {k: (n, len(f), len(d)) for k, (n, f, d) in want_vocab.items()}

    want_tags = set()
    for (doc_id, i), (_, text, spans) in kept.items():
        ordered = sorted(spans, key=lambda s: (s[2], -(s[3] - s[2])))
        seen = set()
        for t, m in enumerate(TOKEN.finditer(text)):
            owner = next((s for s in ordered if s[2] < m.end() and m.start() < s[3]), None)
            if owner is None:
                tag = "O"
            else:
                tag = ("I-" if owner in seen else "B-") + owner[1]
                seen.add(owner)
            want_tags.add((doc_id, i, t, m.start(), m.end(), m.group(), tag))
    got_tags = {tuple(r) for r in plans.token_bio_labels(spark, root).collect()}
    assert got_tags == want_tags
