"""Benchmark passages in documents against a word-by-word search."""

import random
import re

import pytest

from roadpulse.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_contamination(text, items):
    words, hit, ids = plain_words(text), set(), set()
    for item_id, item in items:
        of_item = plain_words(item)
        size = min(10, len(of_item))
        windows = {tuple(of_item[i:i + size]) for i in range(len(of_item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("block_rows", [decontamination.BLOCK_ROWS, 7])
def test_equals_word_by_word_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(decontamination, "BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choices(["a", "B", "c", "Ñu", "ñu", "x1"], k=n))
    items = [(i, some(rng.choice([10, 11, 14]))) for i in range(12)]
    items += [(20, "A b"), (21, "Zebra!"), (22, None), (23, " ,. "), (24, items[0][1]), (24, items[0][1]), (10, "q r s t u")]
    texts = [some(rng.choice([0, 1, 5, 40])) for _ in range(25)]
    texts += [f"{some(6)}, {items[i][1]}; {some(3)}" for i in range(12)]
    texts += [items[1][1], f"...{items[2][1]}\n{items[3][1]}...", "zebra", "the ZEBRA a-b", "q r s t", "q r s t u", "A", "b a",
              None, "", "--", some(3000) + " " + items[4][1], "w" * 5000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(26, texts[26], "x", 1), (None, items[5][1], "x", 1), (None, "c", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, size int")
    got = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = [(i, *plain_contamination(t, [x for x in items if x[0] is not None])) for i, t, *_ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert sum(r.n_hit > 0 for r in got) > 15


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert decontamination.find_contamination(docs.limit(0), items).collect() == []
