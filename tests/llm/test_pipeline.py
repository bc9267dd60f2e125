"""The whole pipeline over a small table. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

STARTS = {"en": "the house of a man with that thing", "de": "das haus eines mannes mit dem ding"}


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)

    def text(lang, n=90):
        words = STARTS[lang].split()
        return " ".join(rng.choice(words) + rng.choice(["", "s", "en", "ly"]) for _ in range(n))

    item = " ".join(f"question{i}" for i in range(12)) + " answer " + " ".join(f"fact{i}" for i in range(12))
    rows = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de", "ab"[i % 3 == 0]) for i in range(120)]
    one = rows[1][1]
    rows += [(200, one, "en", "a"), (201, one + " end", "en", "a"), (202, one.replace(" ", "\n"), None, None),
             (203, text("en", 60) + " " + item + " " + text("en", 60), "en", "b"),
             (204, None, "en", "a"), (205, "", None, "b"), (206, "12 — 34", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("taken", F.lit("x"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == docs.columns
    kept = {r.doc_id: r for r in got.collect()}
    assert not {200, 201, 202, 203, 204, 205, 206} & set(kept)
    assert len(kept) > 60 and all(r.taken > 0 and r.text == rows[i][1] for i, r in kept.items())
