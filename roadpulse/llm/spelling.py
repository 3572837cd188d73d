"""Words that differ by one letter, and the spelling that each most likely stands for.

All beginnings of words form a trie, and all endings another.  Their nodes have
numbers that follow from the path, so every word can name its own.  With one
letter skipped, a word is a pair of numbers: the node before the letter and the
node after it.  Another word with the same pair differs in that letter alone; a
word that is such a pair without a skipped letter lacks it.  Words are joined on
these pairs, and the few that meet are compared in full.

A pair is shared by no more words than there are letters, so no group grows with
the corpus, and a word has as many pairs as letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import materialize

LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES_AS_FREQUENT = 5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"
PAIR_ROWS = 1 << 20


def count_words(texts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words in the column text that are long and frequent enough.

    Words are runs of Latin letters, lower-cased in A-Z.  Null texts have none.
    """
    # The outer form keeps the optimizer from splitting texts again for a filter on the array's size.
    words = texts.select(F.explode_outer(F.split(F.translate("text", UPPER, UPPER.lower()), NO_LETTERS)).alias("word"))
    return words.filter(F.length("word") >= least_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def _mix(values: np.ndarray) -> np.ndarray:
    """A well spread 64-bit number for each."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def trie_nodes(letters: np.ndarray) -> np.ndarray:
    """Numbers of the nodes on a word's path, from the root: 0, then a sum over all letters and their places."""
    places = np.arange(1, len(letters) + 1, dtype=np.uint64) << np.uint64(32)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(letters + places), dtype=np.uint64)])


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, before, after, skips) for each letter that a word can skip and each place between its letters."""
    for batch in batches:
        rows: list[tuple] = []
        size = 0
        for number, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            before, after = trie_nodes(letters), trie_nodes(letters[::-1])[::-1]
            rows.append((number, np.concatenate([before[:-1], before]), np.concatenate([after[1:], after]), len(letters)))
            size += 2 * len(letters) + 1
            if size > PAIR_ROWS:
                yield _pair_batch(rows)
                rows, size = [], 0
        yield _pair_batch(rows)


def _pair_batch(rows: list[tuple]) -> pa.RecordBatch:
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind, copy=False)
    return pa.RecordBatch.from_pydict({
        "id": join([np.full(2 * n + 1, i, np.int64) for i, _, _, n in rows], np.int64),
        "before": join([b for _, b, _, _ in rows], np.uint64).view(np.int64),
        "after": join([a for _, _, a, _ in rows], np.uint64).view(np.int64),
        "skips": join([np.arange(2 * n + 1) < n for *_, n in rows], np.bool_)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): distinct ``words`` (word, n) that differ by one inserted, deleted or replaced letter.

    Each two of them come in both orders.
    """
    numbered = materialize(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    pairs = numbered.select("id", "word").mapInArrow(_node_pairs, "id long, before long, after long, skips boolean")
    members = F.collect_list(F.struct("skips", "id"))            # one for each letter, and one without
    groups = pairs.groupBy("before", "after").agg(members.alias("members")).filter(F.size("members") > 1)
    skipping = groups.select("members", F.explode(F.filter("members", lambda m: m["skips"])).alias("a"))
    met = skipping.select("a", F.explode("members").alias("b")).filter("a.id <> b.id and (a.id < b.id or not b.skips)")
    links = met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    side = lambda name: numbered.select(F.col("id").alias(name), F.struct("word", "n").alias(f"{name}_word"))
    named = links.join(side("a"), "a").join(side("b"), "b").filter(F.levenshtein("a_word.word", "b_word.word", 1) == 1)
    both = named.select(F.explode(F.array(F.struct("a_word", "b_word"), F.struct(
        F.col("b_word").alias("a_word"), F.col("a_word").alias("b_word")))).alias("p"))
    return both.select("p.a_word.*", F.col("p.b_word.word").alias("near"), F.col("p.b_word.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of ``forms`` (word, form) that starts at each word ends.

    Each step is a join that doubles the length of what has been followed.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = materialize(roots.join(further, "root", "left").select("word", "root", "further"))
        if followed.filter("further is not null").isEmpty():
            return roots
        roots = followed.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``words`` (word, n; each word once).

    ``n_near`` words differ by one letter.  The most frequent of them (of equal
    ones the first in code-point order) is the word's ``form`` if it is at least
    ``times`` as frequent, else there is none.  ``root`` is the end of the chain of
    forms, or the word itself.
    """
    words = materialize(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left")
    enough = -F.col("best.less") >= times * F.col("n")
    formed = materialize(judged.select("word", F.when(enough, F.col("best.form")).alias("form"), "n",
                                       F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                       F.when(enough, -F.col("best.less")).alias("form_n")))
    roots = last_forms(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
