"""Token-id files: bit-plane shuffled, compressed blocks with a chunk index.

Documents are laid out in ascending id order as one sequence of token ids, cut
into parts (one per range of document ids) and every part into blocks of a
fixed number of ids.  A block is transposed into byte planes, the first bytes
of all ids, then the second ones, and each plane is compressed with zstandard:
the high bytes of frequent tokens are nearly constant and shrink to almost
nothing.  Each block is one row of a Parquet folder, whose small columns are
the chunk index: part, block number, place in the part, number of ids, and the
documents that begin in the block with their lengths.  Reading only those
columns touches no token.  Spark's own writer commits the files, so they work
in any store and a lost executor leaves no half-written part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.tables import WordCache, read_table, slices
from roadpulse.session import scratch_path

BLOCK_IDS = 1 << 16
END_ID = 1
BETWEEN = "<|endoftext|>"
_STOP = re.compile(r"(?<=[a-z])([.,])(?= )")
BLOCK_SCHEMA = ("part int, block int, place bigint, n_ids int, doc_ids array<bigint>, "
                "doc_lengths array<bigint>, planes array<binary>")


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that drops white space and case.

    Such a tokenizer never joins characters across a space, nor a letter with a
    full stop or comma, so each distinct word is encoded once by the library and
    texts are put together from them.  New words go to the library many at a
    time, with the closing special token between them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        self.id_bytes = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.between = self.library.token_to_id(BETWEEN)
        self.words = WordCache(self._encode_words, limit=600_000)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        encode = lambda text: np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        for at in range(0, len(words), 2000):
            part = words[at:at + 2000]
            ids = encode(BETWEEN.join(part))
            ends = np.flatnonzero(ids == self.between)
            if len(ends) == len(part) - 1:
                yield from (ids[a:b].tobytes() for a, b in zip([0, *ends + 1], [*ends, len(ids)]))
            else:                                       # some word holds the special token itself
                yield from (encode(w).tobytes() for w in part)

    @staticmethod
    def split(text: str) -> list[str]:
        """Words of a text, with stops apart and ASCII letters in lower case."""
        text = text.replace("\n", " ").replace("\t", " ")
        if "<|" not in text:                            # special tokens heed case
            text = text.encode().lower().decode()
        return _STOP.sub(r" \1", text).split(" ")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.split(t or "") for t in texts]
        self.words.fill(split)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4") for words in split]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, as they share most words; its cache is bounded."""
    return WordTokenizer(definition)


def shuffle_planes(ids: np.ndarray, id_bytes: int) -> list[bytes]:
    """The compressed byte planes of a block, lowest byte first."""
    planes = np.ascontiguousarray(ids.astype(f"<u{id_bytes}").view(np.uint8).reshape(-1, id_bytes).T)
    return [zstandard.compress(p.tobytes(), 3) for p in planes]


def unshuffle_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block."""
    rows = [np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(rows, 1)).view(f"<u{len(rows)}").ravel().astype("<u4")


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each document closed by ``end_id``.

    Null texts count as empty; rows of one id stay together, ordered by text;
    rows without an id come first.
    """
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").select(F.spark_partition_id().alias("part"), "doc_id", "text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        part, block, place = 0, 0, 0
        waiting, held, names, lengths = [], 0, [], []

        def row(ids: np.ndarray) -> pa.RecordBatch:
            values = [[part], [block], [place], [len(ids)], [names], [lengths],
                      [shuffle_planes(ids, tokenizer.id_bytes)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, kinds)],
                names=["part", "block", "place", "n_ids", "doc_ids", "doc_lengths", "planes"])

        for batch in batches:
            for some in slices(batch, 2):
                part = some.column(0)[0].as_py()
                for name, ids in zip(some.column(1).to_pylist(), tokenizer.encode(some.column(2).to_pylist())):
                    ids = np.append(ids, np.uint32(end_id))
                    names.append(name)
                    lengths.append(len(ids))
                    waiting.append(ids)
                    held += len(ids)
                    if held >= block_ids:
                        flat = np.concatenate(waiting)
                        while len(flat) >= block_ids:
                            yield row(flat[:block_ids])
                            flat, block, place, names, lengths = flat[block_ids:], block + 1, place + block_ids, [], []
                        waiting, held = [flat], len(flat)
        if held:
            yield row(np.concatenate(waiting))

    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, in its place of the whole sequence.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the
    ids of all documents before it.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("size"))  # one row per part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list = []      # documents begun and not yet whole, in order
        lengths: list = []
        flat, start = np.array([], "<u4"), 0
        for batch in batches:
            for block in batch.to_pylist():
                if block["block"] == 0:
                    start = 0
                names += block["doc_ids"]
                lengths += block["doc_lengths"]
                flat = np.concatenate([flat, unshuffle_planes(block["planes"])])
                ends = np.cumsum(lengths)
                whole = int(np.searchsorted(ends, len(flat), "right"))
                if not whole:
                    continue
                begins = ends[:whole] - np.array(lengths[:whole])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * whole, pa.int32()), pa.array(names[:whole], pa.int64()),
                     pa.array(begins + start), pa.array(lengths[:whole], pa.int64()),
                     pa.array([flat[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    names=["part", "doc_id", "start", "n_tokens", "ids"])
                start += int(ends[whole - 1])
                flat, names, lengths = flat[ends[whole - 1]:], names[whole:], lengths[whole:]

    rows = (stored.repartition("part").sortWithinPartitions("part", "block")
            .mapInArrow(documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from its token files."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), definition, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
