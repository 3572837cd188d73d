"""Pseudo-likelihood of documents under a bidirectional window network.

The network predicts every word from the two words before and the two after it
and never sees the word itself; the sum of the log-probabilities of all words is
a document's masked pseudo-likelihood.  Low values per word mark garbled or
foreign text.

Words are numbered by their frequency over the whole corpus.  The most frequent
ones have numbers of their own, the others share the last ones by a hash.  A
number is predicted in two steps, its row and then its column in a square table,
so a word costs two small softmaxes and the probabilities still sum to one.  A
rare word gets only its share of its number's probability, by how often it stands
in the corpus.

Training is spread over the tasks that hold the documents: in each round every
task starts from the same weights, learns from its own documents, and the
weights are averaged in groups until few are left.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import map_text, materialize, read_table

SIDE = 64                # rows and columns of the table of word numbers
RARE = 128               # numbers shared by rare words
EDGE = SIDE * SIDE - 1   # stands before and after each text
HIDDEN = 24
SHIFTS = (-2, -1, 1, 2)
ROUNDS = 2
EVERY = 2                # in each round, one word of so many is learned from; over all rounds, every word
BATCH = 256
RATE = 0.2
MERGED = 32
AT_ONCE = 1 << 15


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts of ``docs``; words end at white space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").split())
                if len(counts) > 500_000:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, size: int = EDGE - RARE) -> list[str]:
    """The ``size`` most frequent words of the corpus, ties in order of the word."""
    return most_frequent(word_counts(docs), size)


def most_frequent(counts: DataFrame, size: int = EDGE - RARE) -> list[str]:
    """The ``size`` most frequent words of ``counts`` (word, n), ties in order of the word."""
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


class WordNumbers(dict):
    """The number of every word; rare words are added as they appear, up to a bound."""

    def __init__(self, frequent: list[str]):
        self.frequent = {w: i for i, w in enumerate(frequent)}
        super().__init__(self.frequent)

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
            self.update(self.frequent)
        self[word] = number = EDGE - 1 - zlib.crc32(word.encode()) % RARE
        return number


def number_words(docs: DataFrame, frequent: list[str], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs``, the word numbers of the text (binary ``ids``, 16 bits each) and its ``rare`` words."""
    def per_task():
        numbers = WordNumbers(frequent)

        def number(texts):
            words = [(t or "").split() for t in texts]
            return {"ids": [np.array([numbers[w] for w in ws], "<u2").tobytes() for ws in words],
                    "rare": pa.array([[w for w in ws if w not in numbers.frequent] for ws in words], pa.list_(pa.string()))}
        return number

    return map_text(docs, "ids binary, rare array<string>", per_task, keep, as_bytes=False)


def rare_shares(numbered: DataFrame, counts: DataFrame, frequent: list[str]) -> DataFrame:
    """(row, log_share): for each row with rare words, the sum of the logs of their shares of their numbers.

    ``numbered`` holds row and rare, ``counts`` word and n of the whole corpus.
    """
    known = counts.sparkSession.createDataFrame([(w,) for w in frequent], "word string")
    rare = counts.join(F.broadcast(known), "word", "left_anti").withColumn("number", F.crc32(F.encode("word", "UTF-8")) % RARE)
    totals = rare.groupBy("number").agg(F.sum("n").alias("total"))
    shares = rare.join(F.broadcast(totals), "number").select("word", F.log(F.col("n") / F.col("total")).alias("log_share"))
    words = numbered.select("row", F.explode("rare").alias("word"))
    return words.join(shares, "word").groupBy("row").agg(F.sum("log_share").alias("log_share"))


class WindowNetwork:
    """Weights of the network, its loss on chosen words and its scores."""

    SHAPES = {"words": (SIDE * SIDE, HIDDEN), "shift": (len(SHIFTS), HIDDEN), "bias": (HIDDEN,),
              "row": (HIDDEN, SIDE), "row_bias": (SIDE,), "column": (HIDDEN, SIDE), "column_bias": (SIDE, SIDE)}

    def __init__(self, packed: bytes | None = None):
        sizes = [int(np.prod(s)) for s in self.SHAPES.values()]
        if packed is None:
            flat = np.random.default_rng(7).normal(0, 0.1, sum(sizes)).astype(np.float32)
        else:
            flat = np.frombuffer(packed, np.float32).copy()
        self.flat = flat
        parts = np.split(flat, np.cumsum(sizes)[:-1])
        self.weights = {k: p.reshape(s) for (k, s), p in zip(self.SHAPES.items(), parts)}
        self.squares = {k: np.full_like(p, 1e-3) for k, p in self.weights.items()}

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """The hidden layer for words with these neighbours (one column for each shift)."""
        w = self.weights
        total = np.tile(w["bias"], (len(around), 1))
        for i in range(len(SHIFTS)):
            total += w["words"][around[:, i]] * w["shift"][i]
        return np.tanh(total, out=total)

    def log_shares(self, hidden: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of every row, and of every column given the row."""
        w = self.weights
        out = []
        for logits in (hidden @ w["row"] + w["row_bias"], hidden @ w["column"] + w["column_bias"][rows]):
            logits -= logits.max(1, keepdims=True)
            out.append(logits - np.log(np.exp(logits).sum(1, keepdims=True)))
        return out[0], out[1]

    def learn(self, words: np.ndarray, around: np.ndarray) -> None:
        """One step of adaptive gradient descent on a batch of words and their neighbours."""
        w, n = self.weights, len(words)
        rows, columns = np.divmod(words, SIDE)
        hidden = self.hidden(around)
        row, column = map(np.exp, self.log_shares(hidden, rows))
        row[np.arange(n), rows] -= 1
        column[np.arange(n), columns] -= 1
        back = (row @ w["row"].T + column @ w["column"].T) * (1 - hidden * hidden)
        column_bias = np.zeros_like(w["column_bias"])
        np.add.at(column_bias, rows, column)
        near = w["words"][around]
        steps = {"bias": back.sum(0), "row": hidden.T @ row, "row_bias": row.sum(0), "column": hidden.T @ column,
                 "column_bias": column_bias, "shift": np.einsum("nh,nsh->sh", back, near)}
        for name, step in steps.items():
            self._move(name, slice(None), step / n)
        used, place = np.unique(around.ravel(), return_inverse=True)
        order = np.argsort(place, kind="stable")
        starts = np.searchsorted(place[order], np.arange(len(used)))
        pushed = (back[:, None, :] * w["shift"]).reshape(-1, HIDDEN)[order]
        self._move("words", used, np.add.reduceat(pushed, starts) / n)

    def _move(self, name: str, where, step: np.ndarray) -> None:
        self.squares[name][where] += step * step
        self.weights[name][where] -= RATE * step / np.sqrt(self.squares[name][where])

    def score(self, words: np.ndarray, around: np.ndarray) -> np.ndarray:
        """The log-probability of each word given its neighbours."""
        rows, columns = np.divmod(words, SIDE)
        row, column = self.log_shares(self.hidden(around), rows)
        at = np.arange(len(words))
        return row[at, rows] + column[at, columns]


def _lined_up(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with edges between them, the places of their words, and their sizes."""
    edge = np.full(max(SHIFTS), EDGE, "<u2").tobytes()
    line = np.frombuffer(edge + b"".join(t + edge for t in texts), "<u2").astype(np.int64)
    sizes = np.array([len(t) // 2 for t in texts], np.int64)
    gaps = np.repeat(np.arange(1, len(texts) + 1) * max(SHIFTS), sizes)
    return line, np.arange(sizes.sum()) + gaps, sizes


def train(numbered: DataFrame, rounds: int = ROUNDS, every: int = EVERY) -> bytes:
    """Weights learned from the texts of ``numbered`` (binary ids), one word of ``every`` in each round."""
    packed = WindowNetwork().flat.tobytes()
    for turn in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], start: bytes = packed, turn: int = turn) -> Iterator[pa.RecordBatch]:
            network, learned = WindowNetwork(start), 0
            for batch in batches:
                line, places, _ = _lined_up(batch.column(0).to_pylist())
                chosen = np.random.default_rng(turn).permutation(places[turn % every::every])
                for at in range(0, len(chosen), BATCH):
                    part = chosen[at:at + BATCH]
                    network.learn(line[part], line[part[:, None] + SHIFTS])
                learned += len(chosen)
            if learned:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()]), pa.array([float(learned)]),
                     pa.array([network.flat.tobytes()], pa.binary())], ["worker", "learned", "weights"])

        packed = average(numbered.select("ids").mapInArrow(run, "worker bigint, learned double, weights binary")) or packed
    return packed


def average(trained: DataFrame) -> bytes | None:
    """The mean of all rows' weights, each counted by how much it learned; None without rows."""
    def merge(table: pa.Table) -> pa.Table:
        learned = table["learned"].to_numpy()
        total = np.zeros(len(WindowNetwork().flat))
        for share, weights in zip(learned / learned.sum(), table["weights"]):
            total += share * np.frombuffer(weights.as_py(), np.float32)
        return pa.table({"worker": table["worker"][:1], "learned": [learned.sum()],
                         "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    left, turn = materialize(trained), 0
    while (n := left.count()) > MERGED:
        group = F.pmod(F.xxhash64("worker", F.lit(turn)), F.lit(-(-n // MERGED)))
        left, turn = materialize(left.groupBy(group).applyInArrow(merge, left.schema)), turn + 1
    rows = left.toArrow()
    return merge(rows)["weights"][0].as_py() if len(rows) else None


def score_texts(numbered: DataFrame, packed: bytes, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with n_words, log_likelihood (their sum) and mean_log_likelihood.

    A null, empty or blank text has no words, a sum of 0 and no mean.
    """
    def per_task():
        network = WindowNetwork(packed)

        def score(texts):
            line, places, sizes = _lined_up(texts)
            found = [np.zeros(1)] + [network.score(line[p], line[p[:, None] + SHIFTS]).astype(np.float64)
                                     for p in (places[i:i + AT_ONCE] for i in range(0, len(places), AT_ONCE))]
            sums = np.cumsum(np.concatenate(found))
            ends = np.cumsum(sizes)
            return {"n_words": sizes, "log_likelihood": sums[ends] - sums[ends - sizes]}
        return score

    found = map_text(numbered, "n_words bigint, log_likelihood double", per_task, keep, column="ids")
    return found.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def text_likelihoods(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) of ``docs``, under a network trained on all of them."""
    counts = materialize(word_counts(docs))
    frequent = most_frequent(counts)
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    numbered = materialize(number_words(rows, frequent, ["doc_id", "row"]))
    scored = score_texts(numbered, train(numbered), ["doc_id", "row"])
    total = F.col("log_likelihood") + F.coalesce("log_share", F.lit(0.0))
    return scored.join(rare_shares(numbered, counts, frequent), "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.try_divide(total, "n_words").alias("mean_log_likelihood"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Words and masked pseudo-likelihood of every document, under a network trained on all of them."""
    return text_likelihoods(read_table(spark, base, "documents").select("doc_id", "text"))
