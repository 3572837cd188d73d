"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from roadpulse.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts):
    runs = [r.lower() if r.isascii() else "".join(c.lower() if c.isascii() else c for c in r)
            for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


def test_equals_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = {"letter": 700, "lettter": 130, "lettttter": 5, "letttter": 26, "lettes": 140, "letteß": 140, "LETTER": 9, "Àbcdef": 40,
             "àbcdef": 8, "aaaaaa": 60, "aaaaaaa": 12, "short": 99, "seldom": 4, "x" * 4000: 6, "x" * 4001: 30, "x" * 1999 + "y" + "x" * 2000: 5}
    for _ in range(150):
        words["".join(rng.choices("abé", k=rng.choice([5, 6, 7, 8])))] = rng.choice([1, 5, 6, 30, 200])
    runs = [w for w, n in words.items() for _ in range(n)]
    rng.shuffle(runs)
    texts = [" 1-".join(runs[i:i + 50]) + "!" for i in range(0, len(runs), 50)] + [None, "", "123", "中letter中"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = spelling.spelling_variants(spelling.count_words(docs)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_variants(texts), key=repr)
    assert next(r for r in got if r.word == "lettttter").root == "letter"


def test_no_words(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    assert spelling.spelling_variants(spelling.count_words(docs)).collect() == []
