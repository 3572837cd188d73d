"""Language identification: held-out accuracy and defined results for odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import language_id as li


def test_held_out_accuracy(spark, small_dir):
    found = li.document_languages(spark, small_dir)
    truth = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    held = found.filter("held_out").join(truth, "doc_id")
    rows, right = held.agg(F.count(F.lit(1)), F.sum((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert rows > 150 and right / rows > 0.97
    assert found.filter("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts(spark):
    rows = [(i, "der und die Straße " * 3, "de") for i in range(5)]
    rows += [(i, "the cat and that hat " * 3, "en") for i in range(5, 10)]
    rows += [(10, None, "en"), (11, "", None), (12, "12 + 3 !", "en"), (13, "that hat " * 200_000, None),
             (None, "die Straße", None), (5, "the cat and that hat " * 3, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit(7))
    got = li.identify_languages(docs, li.fit_language_model(docs), ["doc_id"]).collect()
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert len(got) == len(rows)
    assert [by_id[i] for i in (10, 11, 12, 13, None, 0, 5)] == ["und", "und", "und", "en", "de", "de", "en"]
    nothing = li.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in li.identify_languages(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_weights_equal_the_kernel_computed_text_by_text():
    texts = ["the cat sat", "a hat and a cat", "die katze saß", "der hut und die katze"]
    rows, _ = li.presence(texts)
    model = li._fit(["en", "en", "de", "de"], [np.packbits(r).tobytes() for r in rows], 4)
    grams = lambda t: {" ".join(f" {t} ".split(" "))[i:i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
    kernel = np.array([[len(grams(a) & grams(b)) / np.sqrt(len(grams(a)) * len(grams(b)))
                        for b in texts] for a in texts])
    truth = np.array([[0, 1], [0, 1], [1, 0], [1, 0]])
    expected = kernel @ np.linalg.solve(kernel + li.RIDGE * np.eye(4), truth)
    fit = rows.astype(np.float32) @ model.weights / np.sqrt(rows.sum(1))[:, None]
    assert np.allclose(fit, expected, atol=0.02)
