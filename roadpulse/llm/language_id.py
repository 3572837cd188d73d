"""Language identification with string kernels.

Two texts are similar when they share character n-grams: the blended-spectrum
presence kernel counts the distinct n-grams of one to three characters that
both hold, over the geometric mean of their own counts.  A bounded set of
landmark texts gives every text its Nystrom features, and one-versus-rest
kernel ridge regression separates the languages.  The kernel against the
landmarks and the regression are both linear in n-gram presence, so a batch of
documents is scored by one matrix product.

N-grams run over lower-cased letters, with every stretch of other characters
as one word end, and are hashed into fixed tables; the whole text counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import map_text, read_table

UNKNOWN = "und"
TRAIN_ROWS = 2400
LANDMARKS = 200
RIDGE = 0.1
HASH_BITS = (10, 13, 16)  # table sizes of the 1-, 2- and 3-grams
WIDTH = sum(1 << b for b in HASH_BITS)
PIECE = 1 << 20
BATCH = 64


@lru_cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _mark_grams(text: str, row: np.ndarray) -> bool:
    """Set the hashed n-grams of ``text`` in ``row``; whether the text has a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return False
    letter, points = np.r_[False, letter, False], np.r_[np.uint32(32), points, np.uint32(32)]
    points = np.where(letter, points, np.uint32(32))[letter | np.r_[True, letter[:-1]]]
    for at in range(0, len(points), PIECE):
        part = points[at:at + PIECE + 2]
        code, offset = part, 0
        for size, bits in enumerate(HASH_BITS, 1):
            if size > 1:
                code = code[:-1] * np.uint32(0x01000193) + part[size - 1:]
            row[offset + ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits))] = True
            offset += 1 << bits
    return True


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Presence of every hashed n-gram per text, and whether each text has a letter."""
    rows = np.zeros((len(texts), WIDTH), bool)
    return rows, np.array([bool(t) and _mark_grams(t, row) for t, row in zip(texts, rows)], bool)


@dataclass
class LanguageModel:
    """Languages, and the weight of every hashed n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its share of the positive evidence."""
        names, scores = [], np.zeros(len(texts))
        for at in range(0, len(texts), BATCH):
            rows, known = presence(texts[at:at + BATCH])
            size = np.sqrt(np.maximum(rows.sum(1), 1))[:, None]
            fit = np.maximum(rows.astype(np.float32) @ self.weights / size, 1e-6)
            known &= bool(self.languages)
            best = fit.argmax(1) if self.languages else np.zeros(len(rows), int)
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            if self.languages:
                scores[at:at + BATCH] = np.where(known, fit.max(1) / fit.sum(1), 0)
        return names, scores


def fit_language_model(labelled: DataFrame, train_rows: int = TRAIN_ROWS,
                       landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang).

    About ``train_rows`` rows, spread evenly over the languages and chosen by
    a hash of their id, are used (20 per language if there are very many).
    Each comes to the driver as a bit set of fixed size, however long its text.
    Rows without a language, a text or a letter are ignored.
    """
    usable = labelled.filter("lang is not null and text is not null")
    languages = sorted(r.lang for r in usable.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    share = max(20, train_rows // len(languages))
    counts = usable.groupBy("lang").agg((share / F.count(F.lit(1))).alias("part"))        # one row for each language
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("part") * (1 << 30)
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(counts), "lang").filter(drawn)

    def per_task():
        def pack(texts):
            out = []
            for text in texts:
                rows, known = presence([text])
                out.append(np.packbits(rows[0]).tobytes() if known[0] else None)
            return {"grams": out}
        return pack

    rows = map_text(sample, "grams binary", per_task, ["doc_id", "lang"], as_bytes=False).filter(
        "grams is not null").collect()
    rows.sort(key=lambda r: (hash_order(r.doc_id), r.lang))
    return _fit([r.lang for r in rows], [r.grams for r in rows], landmarks)


def hash_order(doc_id) -> int:
    """A fixed shuffle of ids, so that landmarks are spread over all languages."""
    return (int(doc_id) * 0x9E3779B97F4A7C15) % (1 << 64)


def _fit(labels: list[str], packed: list[bytes], landmarks: int) -> LanguageModel:
    languages = sorted(set(labels))
    unpack = lambda some: np.unpackbits(np.frombuffer(b"".join(some), np.uint8).reshape(len(some), -1),
                                        axis=1, count=WIDTH).astype(np.float32)
    if not languages:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    marks = unpack(packed[:landmarks])
    marks /= np.sqrt(marks.sum(1, keepdims=True))
    kernel = np.vstack([(part := unpack(packed[i:i + BATCH])) @ marks.T / np.sqrt(part.sum(1, keepdims=True))
                        for i in range(0, len(packed), BATCH)]).astype(np.float64)
    values, vectors = np.linalg.eigh(marks.astype(np.float64) @ marks.T)
    sound = values > 1e-6 * values.max()
    nystrom = vectors[:, sound] / np.sqrt(values[sound])
    features = kernel @ nystrom
    truth = np.array([[label == lang for lang in languages] for label in labels], np.float64)
    ridge = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ truth)
    return LanguageModel(languages, (marks.T @ (nystrom @ ridge)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with lang_pred and score, predicted from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learned no language.
    """
    def per_task():
        def predict(texts):
            names, scores = model.predict(texts)
            return {"lang_pred": names, "score": scores}
        return predict

    return map_text(docs, "lang_pred string, score double", per_task, keep, as_bytes=False)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
