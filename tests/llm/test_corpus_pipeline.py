"""All stages of the corpus pipeline on a small corpus. Texts, addresses and labels are made up for the test."""

import hashlib
import random

import numpy as np

import corpus_pipeline as cp
from roadpulse.llm import byte_bpe


def corpus():
    rng = random.Random(6)
    words = {"en": "the of and to in that was for it with".split(), "de": "der die und das nicht ist ein mit sich auf".split()}
    rows = []
    for i in range(300):
        lang = ["en", "de"][i % 2]
        text = " ".join(w + str(rng.choice("abcdefgh")) for w in rng.choices(words[lang], k=120))
        rows.append((i, text, lang if i % 5 else None, f"s{i % 3}", len(text)))
    rows += [(300 + i, rows[0][1], "en", "s0", 0) for i in range(40)]        # a group of copies
    rows += [(400, "12 34 !!", "en", "s0", 8), (401, None, "en", None, None), (402, "", None, "s1", 0),
             (403, rows[3][1] + " me@mail.example.com", "de", "s1", 0), (None, rows[4][1] + " of my own", None, None, None),
             (7, rows[7][1], "de", "s1", 5)]
    return rows


def test_stages(spark, tmp_path):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in cp.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = docs.collect()
        assert name == "token_ids" or docs.columns == cp.COLUMNS
    assert {r.doc_id for r in kept["language"]} == {r[0] for r in rows} - {400, 401, 402}
    assert all(r.lang == ["en", "de"][r.doc_id % 2] for r in kept["language"] if r.doc_id is not None and r.doc_id < 300)
    ids = [r.doc_id for r in kept["near_duplicates"]]
    assert len(ids) == len(set(ids)) and set(range(300)) | {None} >= set(ids) - {403} and not set(range(300, 340)) & set(ids)
    assert len(ids) > 250
    assert not [r for r in kept["personal_data"] if "@" in r.text] and len(kept["personal_data"]) == len(ids)
    assert {r.doc_id for r in kept["mixing"]} >= {i for i in ids if i is not None and i < 300}
    texts = {r.doc_id: r.text for r in kept["mixing"]}
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks())
    assert all(codec.decode([bytes(r.ids)])[0].decode() == texts[r.doc_id] for r in kept["token_ids"])
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in kept["token_ids"])
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in kept["token_ids"])
    assert cp.run(spark, str(tmp_path)).count() == len(kept["token_ids"])


def test_unique_text_under_a_repeated_id_stays(spark):
    rows = corpus()[:9]
    docs = spark.createDataFrame([*rows, (8, rows[2][1], "en", "s0", 1), rows[5]], "doc_id long, text string, lang string, source string, n_chars long")
    kept = cp.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [r[:2] for r in rows]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert cp.run(spark, str(tmp_path)).count() == 0
