"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

import random

import pytest
import xxhash

from roadpulse.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").lower().replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42)
              for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in ids}


def test_odd_texts_and_repeats(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    texts = {i: " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 9, 400]))) for i in range(60)}
    long = texts[5] + " " + " ".join(rng.choices(words, k=9000))
    texts |= {60: None, 61: "", 62: " \n\t", 63: texts[7], 64: long, 65: long + " end", 66: "A b\tC", 67: "a B\nc"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "no id", "x"), (7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = simhash.near_duplicates(docs).collect()
    expected = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fp & (2**64 - 1) for r in got} == expected
    assert {r.doc_id: r.component_id for r in got} == brute_components(expected, 2)
    assert len(got) == len(texts) + 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(max_bits)
    prints = []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            prints.append(value)
            for _ in range(rng.randint(1, max_bits + 1)):
                value ^= 1 << rng.randrange(64)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    roots = {r.node: r.root for r in simhash.component_roots(
        simhash.fingerprint_links(table, max_bits)).collect()}
    brute = brute_components({p: p & (2**64 - 1) for p in prints}, max_bits)
    groups = lambda of: {frozenset(p for p in prints if of(p) == of(q)) for q in prints}
    assert groups(lambda p: roots.get(p, p)) == groups(lambda p: brute[p])
