"""Held-out accuracy of the two classifiers on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from marketlens.llm import toxicity
from marketlens.llm.quality import quality_scores
from marketlens.llm.toxicity import severity_grades, toxicity_scores


def made_up_texts(n=700):
    """Invented texts: some spoilt by marks or repetition, some with invented insults."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 6)))
    documents, labels = [], []
    for i in range(n):
        line, poor, toxic = [word() for _ in range(rng.randint(20, 80))], rng.random() < 0.3, rng.random() < 0.3
        if poor:
            line = [w + rng.choice(["%%", "!!", "##"]) for w in line] if rng.random() < 0.5 else [word()] * 50
        for _ in range(rng.choice((2, 4, 9)) if toxic else 0):
            line.insert(rng.randrange(len(line)), rng.choice(["Zork", "gnurf", "blaxxing", "blaxxed", "blaxxer"]))
        documents.append((i, " ".join(line), "x"))
        labels.append((i, int(not poor), int(toxic)))
    return documents, labels


def frames(spark):
    documents, labels = made_up_texts()
    documents += [(9000, None, "x"), (9001, "", "x"), (None, "no id", "x"), documents[4]]
    extra = [(None, 1, 1), (3, None, None), labels[5]]
    return (spark.createDataFrame(documents, "doc_id long, text string, label string"),
            spark.createDataFrame([x for x in labels if x[0] % 5] + extra, "doc_id long, quality int, toxic int"), labels, len(documents))


def test_quality_on_held_out_texts(spark):
    documents, labels, truth, n = frames(spark)
    got = quality_scores(documents, labels).collect()
    by = {r.doc_id: r.score for r in got}
    assert len(got) == n and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(by[i] >= 0.5) == good for i, good, _ in truth if i % 5 == 0]) > 0.95
    assert {r.score for r in quality_scores(documents, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(documents.limit(0), labels).count() == 0


def test_toxicity_on_held_out_texts(spark):
    documents, labels, truth, n = frames(spark)
    got = toxicity_scores(documents, labels).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == n
    assert np.mean([by[i].toxic == bool(bad) for i, _, bad in truth if i % 5 == 0]) > 0.95
    assert not by[9000].toxic and not by[9001].toxic
    assert toxicity_scores(documents, labels.limit(0)).filter("toxic").count() == 0


def test_grades_count_giveaways(spark):
    rows = [(1, " ".join(["zork"] * k)) for k in range(1, 11)] + [(0, f"fine text {i}") for i in range(10)]
    got = severity_grades(spark.createDataFrame(rows, "label int, text string")).collect()
    assert sorted(r.label for r in got) == [0] * 10 + [1] * 2 + [2] * 5 + [3] * 3
    copied = severity_grades(spark.createDataFrame(rows + rows[:1] * 5, "label int, text string")).collect()
    assert sorted(r.label for r in copied) == [0] * 10 + [1] * 7 + [2] * 5 + [3] * 3


def test_grades_share_weights_and_thresholds_are_ordered():
    grades = np.repeat([0, 1, 2], 40)
    bounds = np.arange(121)
    model = toxicity.fit(grades, bounds, np.repeat([1, 2, 3], 40).astype(np.int32))
    reach = model.reach(bounds, np.repeat([1, 2, 3], 40))
    assert (np.diff(model.offsets) <= 0).all() and (np.diff(reach, axis=1) <= 0).all()
    assert reach.sum(axis=1)[0] < reach.sum(axis=1)[50] < reach.sum(axis=1)[100]
