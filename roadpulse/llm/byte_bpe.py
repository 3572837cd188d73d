"""Byte-level BPE as relational steps.

Encoding splits a text into words by the vocabulary's pattern and merges each
distinct word in DuckDB, inside the task that holds the text: every token is a
row with its position, adjacent rows join the merge table, and a recursive
query contracts each word's leftmost pair of minimum rank until no pair is
left.  Decoding joins token rows with the vocabulary and aggregates their bytes
in order.  Ids travel as little-endian unsigned 32-bit integers in one binary
value per document.

A word of n bytes takes up to n rounds of the recursion, so single words of
tens of thousands of letters without a break are slow; texts of any length in
ordinary words are not.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import WordCache, map_text, read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_PER_QUERY = 20_000
TOKENS_PER_QUERY = 200_000

# Each token row knows the position and id of the next one, so a merge touches only its neighbours.
MERGE_WORDS_SQL = """
WITH RECURSIVE steps(word, pos, id, next_pos, next_id, done) AS (
    SELECT word, pos, id, lead(pos) OVER w, lead(id) OVER w, false
    FROM symbols WINDOW w AS (PARTITION BY word ORDER BY pos)
    UNION ALL
    (WITH pairs AS (
        SELECT s.*, (m.merged::BIGINT << 32) | s.pos AS pair
        FROM steps s LEFT JOIN merges m ON m.first_id = s.id AND m.second_id = s.next_id
        WHERE NOT s.done),
    best AS (SELECT word, min(pair) AS pair, arg_min(next_pos, pair) AS gone FROM pairs GROUP BY word),
    beyond AS (SELECT p.word, p.next_pos, p.next_id FROM pairs p JOIN best b ON p.word = b.word AND p.pos = b.gone)
    SELECT p.word, p.pos,
           CASE WHEN p.pair = b.pair THEN (b.pair >> 32)::INT ELSE p.id END,
           CASE WHEN p.pair = b.pair THEN beyond.next_pos ELSE p.next_pos END,
           CASE WHEN p.pair = b.pair THEN beyond.next_id
                WHEN p.next_pos = (b.pair & 4294967295) THEN (b.pair >> 32)::INT
                ELSE p.next_id END,
           b.pair IS NULL
    FROM pairs p JOIN best b USING (word) LEFT JOIN beyond USING (word)
    WHERE b.pair IS NULL OR p.pos <> b.gone))
SELECT word, id FROM steps WHERE done ORDER BY word, pos
"""

DECODE_SQL = """
SELECT doc, string_agg(piece, '') AS bytes
FROM (SELECT doc, piece FROM tokens JOIN vocabulary USING (id) ORDER BY pos) GROUP BY doc
"""


@lru_cache(maxsize=1)
def vocabulary(rank_file: bytes) -> tuple[duckdb.DuckDBPyConnection, np.ndarray]:
    """A database with the merges and the vocabulary of a ``.tiktoken`` file, and the id of every byte.

    There is one per Python worker, as every new database would hold on to memory of its own.
    """
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_file.splitlines() if line)}
    merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
              for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    first, second, merged = (pa.array(c, pa.int32()) for c in zip(*merges))
    tables = {
        "merges": pa.table({"first_id": first, "second_id": second, "merged": merged}),
        # one character per byte, as text aggregates in order where binary values do not
        "vocabulary": pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": [t.decode("latin-1") for t in ranks]}),
    }
    db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
    for name, table in tables.items():
        db.register("arriving", table)
        db.execute(f"CREATE TABLE {name} AS FROM arriving")
        db.unregister("arriving")
    return db, np.array([ranks[bytes([i])] for i in range(256)], np.int32)


class BytePairCodec:
    """Merges words and decodes ids with the ranks of one ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes):
        self.db, self.byte_ids = vocabulary(rank_file)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.words = WordCache(self.merge_words, limit=600_000)

    def merge_words(self, words: list[str]):
        """The ids of each word, as binary."""
        for at in range(0, len(words), WORDS_PER_QUERY):
            part = [w.encode() for w in words[at:at + WORDS_PER_QUERY]]
            sizes = np.array([len(w) for w in part])
            starts = np.cumsum(sizes) - sizes
            symbols = {"word": np.repeat(np.arange(len(part), dtype=np.int32), sizes),
                       "pos": (np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
                       "id": self.byte_ids[np.frombuffer(b"".join(part), np.uint8)]}
            self.db.register("symbols", pa.table(symbols))
            merged = self.db.execute(MERGE_WORDS_SQL).fetchnumpy()
            self.db.unregister("symbols")
            ends = np.cumsum(np.bincount(merged["word"], minlength=len(part))).tolist()
            ids = np.asarray(merged["id"], "<u4").tobytes()
            yield from (ids[4 * a:4 * b] for a, b in zip([0, *ends], ends))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        split = [self.pattern.findall(t or "") for t in texts]
        self.words.fill(split)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, encoded: list[bytes | None]) -> list[bytes]:
        """The bytes that each document's ids stand for."""
        out = [[] for _ in encoded]
        ids = [np.frombuffer(e or b"", "<u4") for e in encoded]
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), [len(i) for i in ids])
        flat = np.concatenate([*ids, np.array([], np.uint32)]).astype(np.int32)
        for at in range(0, len(flat), TOKENS_PER_QUERY):
            part = slice(at, at + TOKENS_PER_QUERY)
            self.db.register("tokens", pa.table({"doc": docs[part], "pos": np.arange(len(flat[part])), "id": flat[part]}))
            for doc, text in self.db.execute(DECODE_SQL).fetchall():
                out[doc].append(text.encode("latin-1"))
            self.db.unregister("tokens")
        return [b"".join(parts) for parts in out]


def read_ranks(path: str | None = None) -> bytes:
    """Contents of a rank file; by default the multilingual one under TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, rank_file: bytes, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the token ids of the whole text (binary ``ids``).

    Null and empty texts have no ids.  Special-token strings in a text are text.
    """
    def per_task():
        codec = BytePairCodec(rank_file)
        return lambda texts: {"ids": codec.encode(texts)}

    return map_text(docs, "ids binary", per_task, keep, as_bytes=False)


def decode_documents(encoded: DataFrame, rank_file: bytes, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``encoded`` and the decoded bytes of its ``ids`` (binary ``decoded``)."""
    def per_task():
        codec = BytePairCodec(rank_file)
        return lambda ids: {"decoded": codec.decode(ids)}

    return map_text(encoded, "decoded binary", per_task, keep, column="ids")


def round_trip(docs: DataFrame, rank_file: bytes, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs``, the token ids of the whole text and the bytes that they decode to, in one pass."""
    def per_task():
        codec = BytePairCodec(rank_file)
        both = lambda ids: {"ids": ids, "decoded": codec.decode(ids)}
        return lambda texts: both(codec.encode(texts))

    return map_text(docs, "ids binary, decoded binary", per_task, keep, as_bytes=False)


def document_token_ids(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of their decoded bytes, of every document."""
    ranks = read_ranks(ranks_path)
    found = round_trip(read_table(spark, base, "documents"), ranks, ["doc_id"])
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
