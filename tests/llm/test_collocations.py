"""Mined phrases against a count of all phrases."""

import random
import re
from collections import Counter

import pytest

from roadpulse.llm import collocations


def plain_collocations(rows, support, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= support and len(p[1]) > 1}
    inside = lambda s, t: any(t[i:i + len(s)] == s for i in range(len(t) - len(s) + 1))
    found = {}
    for (lang, words), a in frequent.items():
        if any(la == lang and len(t) > len(words) and b >= a and inside(words, t) for (la, t), b in frequent.items()):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k], total[lang]))
    return [(lang, rank, phrase.decode(), -a, left, right, n, -score) for lang, of_lang in found.items()
            for rank, (score, a, phrase, left, right, n) in enumerate(sorted(of_lang)[:top], 1)]


@pytest.mark.parametrize("shard_bytes, block", [(8 << 20, 4_000_000), (300, 4_000_000), (1, 40)])
def test_equals_count_of_all_phrases(spark, monkeypatch, shard_bytes, block):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(collocations, "BLOCK_PHRASES", block)
    monkeypatch.setattr(collocations, "MERGED_PHRASES", block // 2)
    rng = random.Random(4)
    some = lambda n: "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in rng.choices(
        ["new York", "of the", "A", "b", "Ñu", "ñu", "in the middle of it", "x\x00y", " "], k=n))
    rows = [(rng.choice(["en", "en", "es", None, "und"]), some(rng.choice([0, 1, 5, 30]))) for _ in range(120)]
    rows += [("en", None), ("xx", None), ("yy", "a b"), ("en", " .,. "), ("en", some(2500)), ("en", "w" * 9000)] + rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(3)
    got = collocations.collocations(docs, support=12, top=40).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, 12, 40))
    assert len(got) > 40


def test_words_of_a_shard():
    shard = collocations.Shard()
    for lang, text in [("en", "A b\tb;B"), ("es", "b\u00a0b \u0085 x\0y"), ("en", " b b"), ("xx", " .,. ")]:
        shard.add(lang, text.encode())
    every = lambda counts, numbers, length: (counts > 0, counts > 0)
    found = {(*shard.name(p, length), n) for length, places, _, counts in shard.phrases(every, 2) for p, n in zip(places, counts)}
    assert found == {("en", "a", 1), ("en", "b", 5), ("en", "a b", 1), ("en", "b b", 2), ("es", "b\u00a0b", 1), ("es", "\u0085", 1),
                     ("es", "x\0y", 1), ("es", "b\u00a0b \u0085", 1), ("es", "\u0085 x\0y", 1)}
    assert shard.n_words == {"en": 6, "es": 3, "xx": 0}


def test_no_rows(spark):
    docs = spark.createDataFrame([("en", None)], "lang string, text string")
    assert collocations.collocations(docs).collect() == collocations.collocations(docs.limit(0)).collect() == []


def test_scores_beyond_64_bits(spark):
    rng = random.Random(1)
    rows = [(a := rng.randrange(1, 10**14), rng.randrange(a, 10**15), a * rng.randint(1, 99), a * rng.randint(1, 99)) for _ in range(200)]
    got = spark.createDataFrame(rows, "a long, n long, l long, r long").select("a", "n", "l", "r", collocations.cut_score())
    assert all(score == 1000 * a * n // (left * right) for a, n, left, right, score in got.collect())
