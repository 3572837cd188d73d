"""Mixing documents to target weights of domains they belong to only in part.

A classifier learned from a labelled table gives every document the probability
of each domain.  A document of n tokens then brings n times that probability to
each domain, and a rate says how often it is to be read.  The rates are the
nonnegative ones nearest to one whose expected tokens per domain meet the
targets, in least squares.  They are found by projected gradients: a step moves
every document's rate along its own probabilities and cuts it off at zero, so
all that a step needs from the corpus are sums per domain and pair of domains;
the latter scale the gradient, which makes a few steps enough.  Rates are never
stored between steps; a task repeats the few numbers of all steps so far.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import map_text, materialize, read_table

TARGETS = {"good": 0.9, "poor": 0.07, "toxic": 0.03}
TRAIN_ROWS = 4000
LEAST_DOCS = 5           # a feature in fewer training texts is not learned from
WIDTH = 1 << 18
VARIETY = 16             # of them, features for the share of distinct tokens
RIDGE = 1e-5
FIT_STEPS = 250
RATE_STEPS = 40
ROOM = 1.2
CLOSE = 1e-3
_TOKEN = re.compile(r"\w+|[^\w\s]")


class _Places(dict):
    """The hashed feature of every token, kept up to a bound."""

    def __missing__(self, token: str) -> int:
        if len(self) > 250_000:
            self.clear()
        self[token] = place = VARIETY + zlib.crc32(token.encode()) % (WIDTH - VARIETY)
        return place


def features(text: str | None, places: dict) -> tuple[list[int], int]:
    """The features of a text, which are its distinct tokens and how varied they are; and its number of tokens."""
    tokens = _TOKEN.findall(text.lower()) if text else []
    distinct = set(tokens)
    found = set(map(places.__getitem__, distinct))
    if tokens:
        found.add((VARIETY - 1) * len(distinct) // len(tokens))
    return sorted(found), len(tokens)


@dataclass
class DomainModel:
    """Domains, the weight of every feature for each of them, and their usual weight."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, rows: list[list[int]]) -> np.ndarray:
        """The probability of each domain for each list of features."""
        sums = [self.weights[r].sum(0) / np.sqrt(max(1, len(r))) for r in rows]
        return softmax(np.array(sums, float).reshape(len(rows), -1) + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(1, keepdims=True))
    return shares / shares.sum(1, keepdims=True)


def fit_domain_model(labelled: DataFrame, domains: list[str], train_rows: int = TRAIN_ROWS) -> DomainModel:
    """Logistic regression on ``labelled`` (doc_id, text, domain).

    At most about ``train_rows`` rows are used, chosen by a hash of their id;
    rows of other or no domains are ignored.  Without any, all domains are
    equally likely.
    """
    usable = labelled.filter(F.col("domain").isin(domains)).select("doc_id", "domain", "text")
    share = min(1.0, train_rows / max(1, usable.select("doc_id").count()))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def per_task():
        places = _Places()
        return lambda texts: {"found": [np.array(features(t, places)[0], np.int32).tobytes() for t in texts]}

    rows = map_text(chosen, "found binary", per_task, ["doc_id", "domain"], as_bytes=False).collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.domain))
    weights, bias = np.zeros((WIDTH, len(domains)), np.float32), np.zeros(len(domains), np.float32)
    if rows:
        found = [np.frombuffer(r.found, np.int32) for r in rows]
        used = np.flatnonzero(np.bincount(np.concatenate(found), minlength=WIDTH) >= min(LEAST_DOCS, len(rows) / 20))
        column = np.full(WIDTH, -1)
        column[used] = np.arange(len(used))
        truth = np.array([[r.domain == d for d in domains] for r in rows], np.float32)
        fitted, usual = _regress(_SparseTexts(found, column, len(used)), truth)
        weights[used], bias = fitted, usual
    return DomainModel(domains, weights, bias)


class _SparseTexts:
    """Texts as rows of centred feature values, of which only those present are stored, and a constant column."""

    CONSTANT = 0.3

    def __init__(self, found: list[np.ndarray], column: np.ndarray, width: int):
        at = column[np.concatenate(found)]
        text = np.repeat(np.arange(len(found)), [len(f) for f in found])
        value = np.repeat([1 / np.sqrt(max(1, len(f))) for f in found], [len(f) for f in found])
        self.at, self.text, self.value = at[at >= 0], text[at >= 0], value[at >= 0]
        self.size, self.width = len(found), width
        self.middle = np.bincount(self.at, self.value, width) / self.size

    def times(self, weights: np.ndarray) -> np.ndarray:
        """A row for each text; the last row of ``weights`` belongs to the constant."""
        each = [np.bincount(self.text, self.value * w[self.at], self.size) for w in weights[:-1].T]
        return np.stack(each, 1) - self.middle @ weights[:-1] + self.CONSTANT * weights[-1]

    def back(self, sums: np.ndarray) -> np.ndarray:
        """A row for each feature, and one for the constant."""
        each = [np.bincount(self.at, self.value * s[self.text], self.width) - self.middle * s.sum() for s in sums.T]
        return np.vstack([np.stack(each, 1), self.CONSTANT * sums.sum(0)])


def _regress(texts: _SparseTexts, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a softmax regression, by accelerated gradient descent."""
    probe = np.ones((texts.width + 1, 1))
    for _ in range(20):
        probe = texts.back(texts.times(probe / np.linalg.norm(probe)))
    curve = float(np.linalg.norm(probe)) / texts.size / 2 + RIDGE
    weights = before = np.zeros((texts.width + 1, truth.shape[1]))
    for step in range(FIT_STEPS):
        ahead = weights + step / (step + 3) * (weights - before)
        slope = texts.back(softmax(texts.times(ahead)) - truth) / texts.size + RIDGE * ahead
        before, weights = weights, ahead - slope / curve
    return weights[:-1], texts.CONSTANT * weights[-1] - texts.middle @ weights[:-1]


def domain_posteriors(docs: DataFrame, model: DomainModel, keep: list[str],
                      moves: list[np.ndarray] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` with n_tokens and posteriors (one number per domain).

    With ``moves`` (see ``rates_after``) also the rate.  Null and empty texts have
    no tokens and the domains' usual probabilities.
    """
    def per_task():
        places = _Places()

        def judge(texts):
            found = [features(t, places) for t in texts]
            posteriors = model.posteriors([f for f, _ in found])
            rates = {} if moves is None else {"rate": rates_after(moves, posteriors)}
            return {"n_tokens": [n for _, n in found], "posteriors": list(posteriors)} | rates
        return judge

    outputs = "n_tokens bigint, posteriors array<double>" + ("" if moves is None else ", rate double")
    return map_text(docs, outputs, per_task, keep, as_bytes=False)


def rates_after(moves: list[np.ndarray], posteriors: np.ndarray) -> np.ndarray:
    """The rate of every row of ``posteriors`` after these moves, each a number per domain."""
    rates = np.ones(len(posteriors))
    for move in moves:
        rates = np.maximum(0, rates - posteriors @ move)
    return rates


def _totals(judged: DataFrame, amounts, size: int) -> np.ndarray:
    """Sums over all documents of ``amounts(tokens, posteriors)``, an array of ``size`` numbers per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            tokens, posteriors = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy()
            total += amounts(tokens, posteriors.reshape(len(tokens), -1)).reshape(-1, size).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "total"])

    parts = judged.select("n_tokens", "posteriors").mapInArrow(run, "place bigint, total double")
    found = {r.place: r.total for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect()}
    return np.array([found.get(i, 0.0) for i in range(size)])


def fit_rates(judged: DataFrame, targets: list[float], total_tokens: float | None = None,
              most_steps: int = RATE_STEPS) -> list[np.ndarray]:
    """Moves (see ``rates_after``) to rates whose expected tokens per domain are nearest to ``targets``.

    ``targets`` are shares of ``total_tokens``.  By default that is as many as let
    the first domain's tokens be read ROOM times, so that its documents all stay.
    ``judged`` is read once in every step, so it should be a written table.
    """
    n, shares = len(targets), np.array(targets) / sum(targets)
    moves: list[np.ndarray] = []
    aim, last = None, np.inf

    def sums(tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Expected tokens per domain, and per pair of domains among documents that are read at all."""
        rates = rates_after(moves, posteriors)
        pairs = posteriors[:, :, None] * posteriors[:, None, :] * (rates > 0)[:, None, None]
        return tokens[:, None] * np.hstack([rates[:, None] * posteriors, pairs.reshape(len(rates), n * n)])

    for _ in range(most_steps):
        found = _totals(judged, sums, n + n * n)
        now, pairs = found[:n], found[n:].reshape(n, n)
        if not now.any():
            break
        aim = shares * (total_tokens or ROOM * now[0] / shares[0]) if aim is None else aim
        off = float(np.abs(now - aim).max()) / aim.sum()
        if off < CLOSE or abs(last - off) < CLOSE / 100:
            break
        steepest = np.linalg.eigvalsh(pairs)[-1]
        scaled = np.linalg.solve(pairs + 1e-6 * steepest * np.eye(n), now - aim)
        moves.append(scaled if off < last else (now - aim) / steepest)   # a scaled step that overshot is made good
        last = off
    return moves


def with_rates(judged: DataFrame, moves: list[np.ndarray]) -> DataFrame:
    """``judged`` with the rate of every document."""
    place = judged.columns.index("posteriors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = batch.column(place).flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates_after(moves, posteriors))],
                                             [*batch.schema.names, "rate"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in judged.schema.fields)
    return judged.mapInArrow(run, f"{kinds}, rate double")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, domain) of the documents that ``labels`` (doc_id, quality, toxic) covers."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    named = labels.select("doc_id", domain.alias("domain")).filter("domain is not null")
    return docs.select("doc_id", "text").join(named, "doc_id")


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """(doc_id, n_tokens, posteriors, rate) of every document, rates meeting the ``targets`` per domain.

    Repeated rows count each; a document without tokens has a rate like any
    other but weighs nothing.
    """
    domains = list(targets)
    model = fit_domain_model(labelled_domains(docs, labels), domains)
    judged = materialize(domain_posteriors(docs, model, ["doc_id"]))
    return with_rates(judged, fit_rates(judged, list(targets.values())))


def copies(rate: str, *key: str):
    """How often a document is taken: its rate, rounded up or down by a hash of ``key`` so that the mean is kept."""
    chance = F.pmod(F.xxhash64(*key, F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return F.floor(F.col(rate) + chance).cast("int")


def document_rates(spark: SparkSession, base: str) -> DataFrame:
    """Tokens, domain probabilities and rate of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = mixing_rates(docs, read_table(spark, base, "labels"))
    names = F.array(*map(F.lit, TARGETS))
    return found.select("doc_id", "n_tokens", F.map_from_arrays(names, "posteriors").alias("domains"), "rate",
                        copies("rate", "doc_id").alias("copies"))
