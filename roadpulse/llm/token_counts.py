"""Token counts of whole texts under a SentencePiece vocabulary.

SentencePiece turns spaces into part of the following word and, when no
vocabulary string holds a space after another character, never merges across
that boundary; the count of a text is then the sum over its words.  Before any
text is read, every vocabulary string is encoded alone: those that give one
token are counted as one wherever they occur as a word, and only the other
distinct words are merged.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import WordCache, map_text, read_table

SPACE = "▁"  # stands for a space in vocabulary strings
TOKEN_LIMIT = 4096
_SPACED_WORDS = re.compile(" +[^ ]+| +$")


class TokenCounter:
    """Counts tokens with one SentencePiece model file."""

    def __init__(self, model_file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("a vocabulary string spans two words; word counts would not add up")
        words = [p[1:].replace(SPACE, " ") for p in pieces if p.startswith(SPACE) and len(p) > 1]
        self.single = {w for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1}
        # a space that ends a text is a word of its own, which no text consists of alone
        self.last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))
        self.words = WordCache(self.merge_words)

    def merge_words(self, words: list[str]) -> list[int]:
        """Tokens of each word: one for proven vocabulary strings, else by merging."""
        rest = [w for w in words if w not in self.single]
        merged = dict(zip(rest, map(len, self.model.encode(rest, num_threads=1)))) | {"": self.last_space}
        return [merged.get(w, 1) for w in words]

    @staticmethod
    def split(text: str) -> list[str]:
        """Words without the one space that the model puts or finds before each."""
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        return words if "" not in words else [w[1:] for w in _SPACED_WORDS.findall(" " + text)] if text else []

    def count(self, texts: list[str | None]) -> list[int]:
        split = [self.split(t or "") for t in texts]
        self.words.fill(split)
        return [sum(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def counter(model_file: bytes) -> TokenCounter:
    """One counter per Python worker and model."""
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: bytes, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and n_tokens of the whole text; 0 for null or empty."""
    return map_text(docs, "n_tokens bigint", lambda: lambda texts: {"n_tokens": counter(model_file).count(texts)},
                    keep, as_bytes=False)


def document_token_counts(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = read_table(spark, base, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return count_tokens(docs, model, ["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
