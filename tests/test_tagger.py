"""The token tagger, trained on the training documents only, scored on the held-out test documents."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from staysight.operators import evaluation, tagger
from staysight.plans import corpus as plans

# Exact-match micro F1 measured at 0.90 on the sf0.01 test documents (45 gold spans).
F1_FLOOR = 0.85


def test_tagger_f1_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs = plans.read_corpus(spark, root).documents
    splits = {r.split: set(r.ids) for r in docs.groupBy("split").agg(F.collect_set("doc_id").alias("ids")).collect()}
    assert splits["train"] and splits["test"] and not splits["train"] & splits["test"]
    spans = plans.tag_spans(spark, root).withColumn("step", F.lit(0))
    assert {r.doc_id for r in spans.select("doc_id").distinct().collect()} <= splits["test"]
    metrics = evaluation.span_exact_metrics(evaluation.gold_spans(docs), spans)
    overall = metrics.filter(F.col("label").isNull()).first()
    assert overall.n_gold > 0
    assert overall.f1 >= F1_FLOOR, overall


def test_best_tags_equal_a_search_over_all_sequences():
    random = np.random.default_rng(0)
    model = tagger.Tagger.new(["x", "y"], bits=4)
    for n in (1, 2, 4):
        scores, pairs = random.normal(size=(n, 5)), random.normal(size=(6, 5)) + model.allowed()
        value = lambda way: sum(scores[i, t] + pairs[way[i - 1] + 1 if i else 0, t] for i, t in enumerate(way))
        assert tuple(tagger.best_tags(scores, pairs)) == max(product(range(5), repeat=n), key=value)


def test_an_inner_tag_continues_its_own_label():
    model = tagger.Tagger.new(["x", "y"], bits=4)
    allowed = {(b, a) for i, b in enumerate(["start", *model.tags]) for a, s in zip(model.tags, model.allowed()[i]) if s == 0}
    assert {b for b, a in allowed if a == "I-x"} == {"B-x", "I-x"}
    assert {b for b, a in allowed if a == "B-y"} == {"start", *model.tags}


def test_tags_merge_into_spans():
    tags = ["I-x", "I-x", "B-x", "O", "B-y", "I-y", "I-x"]
    spans = tagger.merge_tags(tags, range(0, 70, 10), range(5, 75, 10))
    assert [(s["start"], s["end"], s["label"]) for s in spans] == [(0, 15, "x"), (20, 25, "x"), (40, 55, "y"), (60, 65, "x")]


def test_training_goes_on_from_a_saved_step(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    whole = plans.train_tagger(spark, root, f"{scratch}/whole", (2, 4))
    rest = plans.train_tagger(spark, root, f"{scratch}/rest", (4,), start=whole[2])
    early, late, again = (tagger.load(spark, p) for p in (whole[2], whole[4], rest[4]))
    assert (early.steps, late.steps, again.steps) == (2, 4, 4)
    assert np.allclose(late.weights, again.weights) and np.allclose(late.pair_sum, again.pair_sum)
    assert not np.array_equal(early.weight_sum, late.weight_sum)


def test_steps_hold_whole_batches_in_order(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = plans.training_steps(spark, root, 5, batches=2, budget=500).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault((r.step, r.batch), []).append(len(r.tokens))
    assert sorted({b for _, b in sizes}) == list(range(10)) and all(step == batch // 2 + 1 for step, batch in sizes)
    assert all(sum(x) <= 500 or len(x) == 1 for x in sizes.values())
