"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A fingerprint is the bitwise majority of the XXH64 hashes of a document's word
shingles.  Two fingerprints at most ``r`` bits apart meet in the middle: one of
them changed in up to ceil(r/2) bits equals the other changed in up to
floor(r/2).  So every distinct fingerprint emits all variants of the wider ball
(65 for two bits), variants are shuffled, and fingerprints that meet on a
variant are linked to the smallest one there that lies in the narrower ball.
Such star links are all within ``r`` bits, connect exactly what all pairs would
connect, and are linear in the number of variants.  Identical documents share
one fingerprint row, so groups of copies of any size cost nothing here.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.components import component_roots
from roadpulse.llm.tables import map_text, materialize, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one UTF-8 text; 0 for null or a text without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words than a shingle is one shingle.  A bit is set when it is set
    in over half of the shingle hashes, repeats included.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    bits = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        flags = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += flags.sum(0, dtype=np.int64)
    packed = np.packbits(2 * bits > total, bitorder="little")
    return int(packed.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, *keep, fp) of every document."""
    def per_task():
        return lambda texts: {"fp": np.array([text_fingerprint(t, shingle_words) for t in texts], np.int64)}

    return map_text(docs, "fp bigint", per_task, keep=["doc_id", *keep])


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with up to ``radius`` bits set, fewest bits first, as signed numbers."""
    masks = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): star links between distinct fingerprints (column fp) at most ``max_bits`` apart."""
    near = len(_ball(max_bits // 2))
    masks = F.array(*[F.lit(m).cast("bigint") for m in _ball((max_bits + 1) // 2)])
    variants = distinct.select("fp", F.posexplode(masks).alias("flip", "mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), (F.col("flip") < near).alias("near"))
    hub = F.min(F.when(F.col("near"), F.col("fp"))).over(Window.partitionBy("variant"))
    met = variants.withColumn("hub", hub).filter("fp <> hub")
    pairs = met.select(F.least("fp", "hub").alias("a"), F.greatest("fp", "hub").alias("b")).distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, *keep, fp, component_id) per document of ``docs`` (doc_id, text, *keep).

    ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document itself included.  Null and wordless texts have fingerprint 0 and
    link like any other.  Repeated rows stay; rows without an id are left out,
    as no link could name them.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs.filter("doc_id is not null"), shingle_words, keep))
    classes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(fingerprint_links(classes.select("fp"), max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(smallest, "root").select("fp", "component_id"))
    return prints.join(named, "fp").select("doc_id", *keep, "fp", "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")
