"""The cleaning pipeline over a small made-up corpus with nulls, copies and clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline


def made_up_corpus(spark, folder: str):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))
    text = lambda *extra: " ".join([*(word() for _ in range(60)), *extra])
    passage = " ".join(f"benchmark{i}" for i in range(12))
    rows = [(i, text(*["vilex", "grotz", "snarf"][: 3 * (i % 4 == 0)])) for i in range(400)]
    rows += [(500, rows[1][1]), (501, rows[1][1]), (502, text(passage)), (503, text("zed@mail.example")), (504, None), (505, ""), (506, None), (None, text()), (503, rows[2][1])]
    rows += [rows[3], (507, text("7" * 50_000, " " * 50_000, "x"))]
    spark.createDataFrame([(i, t, i, f"row {t and t[:3]}", 1.5, ["a"]) for i, t in rows],
                          "doc_id long, text string, row long, document string, severity double, spans array<string>").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (504, None)]
    spark.createDataFrame([(*r, "x") for r in labels], "doc_id long, toxic int, text string").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", passage), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return dict(rows)


def test_every_stage_takes_effect(spark, scratch):
    texts = made_up_corpus(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
    assert {i for i in range(400) if i not in left["toxicity"]} == set(range(0, 400, 4))
    kept = left["near_duplicates"]
    assert 1 in kept and not {500, 501, 505, 506} & set(kept) and 504 in kept and None in kept
    assert set(kept) - set(left["decontamination"]) == {502}
    assert left["personal_data"][1].text == texts[1] and left["personal_data"][1].row == 1
    assert set(left["packing"]) == set(left["personal_data"])


def test_empty_tables(spark, scratch):
    made_up_corpus(spark, f"{scratch}/full")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch}/full/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
