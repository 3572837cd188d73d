"""Pseudo-likelihood scores: gradients, sums of probabilities, better than word frequencies, odd texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from roadpulse.llm import language_model as lm


def test_probabilities_sum_to_one_and_gradients_lower_the_loss():
    network = lm.WindowNetwork()
    around = np.array([[5, 6, 7, 8]])
    every = np.arange(lm.SIDE ** 2)
    assert np.exp(network.score(every, np.repeat(around, len(every), 0))).sum() == pytest.approx(1, abs=1e-4)
    before = network.score(np.array([9]), around)[0]
    for _ in range(20):
        network.learn(np.array([9, 9]), np.repeat(around, 2, 0))
    assert network.score(np.array([9]), around)[0] > before + 1


def test_order_and_neighbours_matter(spark):
    rng = random.Random(4)
    topics = [[f"{t}{i}" for i in range(12)] for t in "abcd"]
    texts = [" ".join(rng.choices(topics[i % 4], k=300)) for i in range(400)]
    rows = list(enumerate(texts)) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "a1"), (1003, "a1"),
                                     (1004, "unseen words only"), (1005, "a1 " * 200_000), (None, "a1 a2")]
    mixed = texts[0].split() + texts[1].split() + texts[2].split()
    rng.shuffle(mixed)
    rows.append((1006, " ".join(mixed)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int").repartition(3)
    numbered = lm.number_words(docs, lm.frequent_words(docs), ["doc_id"]).cache()
    learned = numbered.filter("doc_id < 1000")
    got = lm.score_texts(numbered, lm.train(learned), ["doc_id"]).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].n_words for i in (0, 1000, 1001, 1002, 1003, 1005, None)] == [300, 0, 0, 0, 1, 200_000, 2]
    assert by_id[1000].log_likelihood == 0 and by_id[1000].mean_log_likelihood is None
    counts = Counter(w for t in texts for w in t.split())
    by_frequency = sum(n * math.log(n / counts.total()) for n in counts.values()) / counts.total()
    mean = sum(by_id[i].log_likelihood for i in range(400)) / counts.total()
    assert mean > by_frequency + 0.5                      # the neighbours tell the topic
    assert by_id[1006].mean_log_likelihood < mean - 0.5   # which a mixed text lacks


def test_random_strings_score_below_ordinary_text(spark):
    rng = random.Random(6)
    vocabulary = [f"word{i}" for i in range(20_000)]
    weights = [1 / (i + 10) for i in range(len(vocabulary))]
    rows = [(i, " ".join(rng.choices(vocabulary, weights, k=200))) for i in range(600)]
    garbled = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9))      # made up for the test
    rows += [(1000 + i, " ".join(garbled() for _ in range(200))) for i in range(20)] + [(None, None), (0, rows[0][1])]
    got = lm.text_likelihoods(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == len(rows)
    means = {r.doc_id: r.mean_log_likelihood for r in got}
    assert means[None] is None
    assert max(means[1000 + i] for i in range(20)) < min(means[i] for i in range(600))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    numbered = lm.number_words(docs, lm.frequent_words(docs), ["doc_id"])
    assert lm.score_texts(numbered, lm.train(numbered), ["doc_id"]).count() == 0
    assert lm.text_likelihoods(docs).count() == 0


def test_average_of_many_weights(spark):
    size = len(lm.WindowNetwork().flat)
    rows = [(i, float(1 + i % 2), np.full(size, i, np.float32).tobytes()) for i in range(70)]
    packed = lm.average(spark.createDataFrame(rows, "worker long, learned double, weights binary"))
    expected = sum(i * (1 + i % 2) for i in range(70)) / 105
    assert np.allclose(np.frombuffer(packed, np.float32), expected, rtol=1e-5)
