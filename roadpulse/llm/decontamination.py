"""Passages of a benchmark that stand in documents, by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words.  A document holds a
window only if it holds each of the window's shingles, so one of them is enough
to look for: the one that is rarest in the documents, the necessary prefix when
shingles are ordered by rarity.  Documents are joined with these shingles alone.
Where one is found, its place in the window tells where the window must start
and end; if both lie in the document, the words there are compared one by one.

The benchmark side is sent to every executor in blocks of a fixed number of
rows, so that it may grow without limit and documents are never shuffled.  All
steps are Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import materialize, read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_ROWS = 500_000
STRETCH = 128
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Words of a text, lower-cased in A-Z; an empty one stands at an end that has a separator."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), SEPARATORS)


def count_words(words: Column) -> Column:
    """Number of words that ``split_words`` found."""
    empty_ends = (words[0] == "").cast("bigint") + (F.element_at(words, -1) == "").cast("bigint")
    return F.greatest(F.lit(0), F.size(words) - empty_ends)


def _shingles(words: Column, length: int) -> Column:
    """Hash of every ``length`` consecutive words, in order."""
    each = F.transform(F.sequence(F.lit(0), F.size(words) - length),
                       lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(length)]))
    return F.when(F.size(words) >= length, each).otherwise(F.array().cast("array<bigint>"))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, size): every window of an item, its words joined by spaces.

    An item with fewer words is one window.  Items without a word or an id have none.
    """
    words = items.filter("item_id is not null").select(
        "item_id", F.filter(split_words(F.col("text")), lambda w: w != "").alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window_words))
    starts = words.select("item_id", "words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
    return starts.select("item_id", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("window"), "size").distinct()


def _blocks(table: DataFrame, column: str) -> Iterator[DataFrame]:
    """Cut a table by a hash of a column that has few rows of each value; each part is small enough to broadcast."""
    parts = -(-table.count() // BLOCK_ROWS)
    for part in range(parts):
        yield F.broadcast(table.filter(F.pmod(F.hash(column), F.lit(parts)) == part))


def rarest_shingles(docs: DataFrame, windows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(window, size, length, shingle, place): of each distinct window the shingle that is rarest in ``docs``.

    A shingle has ``length`` words: ``shingle_words``, or all of a shorter window.
    """
    words = F.split("window", " ")
    by_length = [windows.filter(F.least("size", F.lit(shingle_words)) == length).select(
        "window", "size", F.lit(length).alias("length"), F.posexplode(_shingles(words, length)).alias("place", "shingle"))
        for length in range(1, shingle_words + 1)]
    shingles = materialize(reduce(DataFrame.union, by_length))
    wanted = materialize(shingles.select("length", "shingle").distinct())
    counts = [found.groupBy("length", "shingle").agg(F.count(F.lit(1)).alias("n"))
              for part in _blocks(wanted, "shingle") for found in _occurrences(docs, part, [])]
    if not counts:
        return shingles
    counted = shingles.join(reduce(DataFrame.union, counts), ["length", "shingle"], "left")
    rarest = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "place")
    return counted.withColumn("nth", F.row_number().over(rarest)).filter("nth = 1").drop("nth", "n")


def _occurrences(texts: DataFrame, shingles: DataFrame, keep: list[str]) -> Iterator[DataFrame]:
    """Per shingle length, rows of ``texts`` (words) for each place ``at`` that holds one of ``shingles``."""
    for row in shingles.select("length").distinct().collect():       # at most SHINGLE_WORDS lengths
        hashed = texts.select(*keep, _shingles(F.col("words"), row["length"]).alias("shingles"))
        # The outer form keeps the optimizer from splitting texts again for a filter on the array's size.
        each = hashed.select(*keep, F.posexplode_outer("shingles").alias("at", "shingle"))
        yield each.join(F.broadcast(shingles.filter(F.col("length") == row["length"])), "shingle")


def stretches(docs: DataFrame, overlap: int) -> DataFrame:
    """(doc, first, words): documents cut after every STRETCH words, each piece with the next ``overlap`` words.

    A row per place of a long document can then hold the words around it.
    """
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRETCH))
    pieces = F.transform(starts, lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, STRETCH + overlap).alias("words")))
    return docs.select("doc", pieces.alias("pieces")).select("doc", F.explode_outer("pieces").alias("piece")).select(
        "doc", "piece.first", "piece.words")


def contained_windows(docs: DataFrame, windows: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc, start, size, window): each place where a document (doc, words) holds a window.

    ``windows`` are distinct and have at most ``window_words`` words; places count words from 0.
    """
    prefixes = materialize(rarest_shingles(docs, windows))
    texts = stretches(docs, window_words - 1)
    start = F.col("at") - F.col("place")
    inside = start.between(0, STRETCH - 1) & (start + F.col("size") <= F.size("words"))
    same = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")), " ") == F.col("window")
    found = [places.filter(inside).filter(same).select("doc", (F.col("first") + start).alias("start"), "size", "window")
             for part in _blocks(prefixes, "window") for places in _occurrences(texts, part, ["doc", "first", "words"])]
    return reduce(DataFrame.union, found) if found else windows.select(
        F.lit(None).cast(docs.schema["doc"].dataType).alias("doc"), F.lit(0).alias("start"), "size", "window")


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) of every row of ``docs`` (doc_id, text).

    ``n_hit`` words stand inside a window of ``items`` (item_id, text), and
    ``item_ids`` are the items of these windows as sorted texts.  A null, empty
    or wordless text has no word and no hit; repeated rows and rows without an id
    each get their result.  Other columns are ignored.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")     # tells rows of one id apart
    split = docs.select(doc, split_words(F.col("text")).alias("words"))
    of_items = materialize(item_windows(items, window_words))
    found = materialize(contained_windows(split, of_items.select("window", "size").distinct(), window_words))

    before = Window.partitionBy("doc").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    reached = F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = found.select("doc", F.greatest(F.lit(0), end - reached).alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))
    ids = found.select("doc", "window").distinct().join(of_items, "window").groupBy("doc").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    counted = split.select("doc", count_words(F.col("words")).alias("n_words"))
    return counted.join(hits, "doc", "left").join(ids, "doc", "left").select(
        "doc.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
