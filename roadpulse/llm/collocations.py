"""Phrases whose words stand together more often than chance, mined shard by shard.

A task cuts its texts into shards of a fixed size.  A phrase that occurs
``support`` times in all must occur at least in proportion in some shard, so each
shard is mined completely at half its share of the support, longer phrases from
frequent shorter ones.  The union of what shards found holds every frequent
phrase.  A shard that doesn't name a phrase holds fewer of it than its own
threshold, which bounds the phrase's total from above; phrases whose bound is
under the support go, so that half of it is known of all that stay.  All others are then counted exactly in all texts.

With very many shards a share of the support is less than one, and every phrase
would be named.  So words and pairs are counted in full first, and only phrases
whose pairs are all frequent are mined.

Phrases travel as 64-bit numbers until the last count, which groups them by their
words, so equal numbers of different phrases can't change a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import materialize, read_table

SUPPORT = 100
MAX_WORDS = 5
TOP = 2000
SHARD_BYTES = 8 << 20           # a longer text is one shard
BATCH_ROWS = 1 << 17
BLOCK_PHRASES = 4_000_000       # 32 MB of phrase numbers for every task
MERGED_PHRASES = 1 << 20        # counted phrases that a task holds before it passes them on
COUNTS = pa.schema({"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "a": pa.int64()})
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NO_LANGUAGE = "und"
#: A to Z in lower case; tab as a blank; every mark that ends a piece as a full stop.
BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")


class Shard:
    """Texts as word numbers, and the phrases in them."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        """Let go of all texts, before the next shard is read."""
        self.flat = np.zeros(0, np.int32)
        self.names: list = [(b"", b"")]             # language and word of each number; 0 is the end of a piece
        self.n_words: dict[str, int] = {}           # of each language
        self.texts: dict[str, list[bytes]] = {}
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        self.texts.setdefault(lang, []).append(text.translate(BYTES))
        self.size += len(text)

    def _numbered(self) -> Iterator[np.ndarray]:
        """The word numbers of each language's texts, which are let go of."""
        while self.texts:
            lang, texts = self.texts.popitem()
            line = b".".join([*texts, b""]).replace(b".", b" . ").strip()
            words = pc.ascii_split_whitespace(pa.array([line], pa.large_binary()).view(pa.large_string())).flatten().dictionary_encode()
            distinct = words.dictionary.view(pa.large_binary()).to_pylist()
            numbers = np.arange(len(self.names), len(self.names) + len(distinct), dtype=np.int32)
            numbers[distinct.index(b".")] = 0
            self.names += [(lang.encode(), word) for word in distinct]
            found = numbers[words.indices.to_numpy()]
            self.n_words[lang] = np.count_nonzero(found)
            yield found

    def phrases(self, choose: Callable, max_words: int) -> Iterator[tuple]:
        """(length, place of one, number, count) of the chosen phrases, as arrays per length.

        ``choose`` takes counts, numbers and their length and says which phrases to
        return, and which ones a longer phrase may hold.
        """
        self.flat = flat = np.concatenate([*self._numbered(), np.zeros(max_words + 1, np.int32)])
        hashes = np.fromiter((xxhash.xxh64_intdigest(b"\0".join(name)) for name in self.names), np.uint64, len(self.names))
        at = np.flatnonzero(flat).astype(np.int32)
        local, number = flat[at].astype(np.int64), hashes[flat[at]]
        for length in range(1, max_words + 1):
            order = np.argsort(local)                   # brings equal phrases together
            local, at, number = local[order], at[order], number[order]
            del order
            first = np.flatnonzero(np.diff(local, prepend=-1))
            counts = np.diff(first, append=len(local))
            chosen, longer = choose(counts, number[first], length)
            yield length, at[first[chosen]], number[first[chosen]], counts[chosen]
            more = np.repeat(longer, counts)
            if length == 2:
                pairs = np.zeros(len(flat), bool)
                pairs[at[more]] = True
            more &= pairs[at + length - 1] if length > 1 else flat[at + length] > 0
            local = np.repeat(np.arange(len(first)), counts)[more]
            at, number = at[more], number[more]
            following = flat[at + length]
            local = local * len(self.names) + following
            number = number * FACTOR + hashes[following]

    def name(self, place: int, length: int) -> tuple[str, str]:
        """Language and text of the phrase at a place."""
        names = [self.names[i] for i in self.flat[place:place + length]]
        return names[0][0].decode(), b" ".join(word for _, word in names).decode()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Shards of the columns lang and text; also one for no rows."""
    shard = Shard()
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            data = text.as_buffer()
            if shard.size and shard.size + (data.size if data else 0) > SHARD_BYTES:
                yield shard
                shard = Shard()
            if data:
                shard.add(lang.as_py(), data.to_pybytes())
    yield shard


def _among(known: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which numbers are in the sorted array ``known``."""
    numbers = numbers.view(np.int64)
    return known[np.minimum(np.searchsorted(known, numbers), len(known) - 1)] == numbers if len(known) else numbers != numbers


def _sorted_numbers(phrases: DataFrame):
    """All numbers of a table that was checked to be small, for every task."""
    return phrases.sparkSession.sparkContext.broadcast(np.sort(phrases.toPandas()["number"].to_numpy(np.int64)))


def possible_phrases(texts: DataFrame, support: int, max_words: int) -> DataFrame:
    """(number) of every phrase of ``texts`` (lang, text) that may occur ``support`` times."""
    short = _mined(texts, support, 1, min(2, max_words), None)
    if max_words <= 2:
        return short
    known = _sorted_numbers(short) if short.count() <= BLOCK_PHRASES else None      # without it, shards name more
    return short.union(_mined(texts, support, 3, max_words, known))


def _mined(texts: DataFrame, support: int, least_words: int, max_words: int, known) -> DataFrame:
    """Possible phrases of a range of lengths; all shorter ones in them are among ``known``, if that is given."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            least = 1 if least_words == 1 else max(1, support * shard.size // (2 * total))
            yield pa.RecordBatch.from_pydict({"number": pa.array([None], pa.int64()), "surplus": pa.array([1 - least], pa.int64())})

            def frequent(counts: np.ndarray, numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
                enough = counts >= least
                if length >= least_words:
                    return enough, enough
                return np.zeros(len(counts), bool), enough if known is None else _among(known.value, numbers)

            for _, _, numbers, counts in shard.phrases(frequent, max_words):
                found = pa.RecordBatch.from_pydict({"number": numbers.view(np.int64), "surplus": counts + (1 - least)})
                yield from (found.slice(at, BATCH_ROWS) for at in range(0, len(found), BATCH_ROWS))
            shard.clear()

    found = texts.mapInArrow(mine, "number long, surplus long")
    sums = materialize(found.groupBy("number").agg(F.sum("surplus").alias("surplus")))
    missed = -(sums.filter("number is null").agg(F.sum("surplus")).first()[0] or 0)
    return materialize(sums.filter(F.col("number").isNotNull() & (F.col("surplus") + missed >= support)).select("number"))


def phrase_counts(docs: DataFrame, support: int = SUPPORT, max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, words, a): exact number ``a`` of each phrase of up to ``max_words`` words that occurs ``support`` times.

    The row with no words holds the number of all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    possible = possible_phrases(texts, support, max_words)
    blocks = -(-possible.count() // BLOCK_PHRASES)
    parts = []
    for block in range(blocks):
        wanted = _sorted_numbers(possible.filter(F.pmod(F.hash("number"), F.lit(blocks)) == block))
        parts.append(texts.mapInArrow(_counter(wanted, max_words, blocks == 1, block == 0), "lang string, phrase string, words int, a long"))
    if not parts:
        return texts.sparkSession.createDataFrame([], "lang string, phrase string, words int, a long")
    counted = reduce(DataFrame.union, parts).groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))
    return counted.filter((F.col("a") >= support) | (F.col("words") == 0))


def _counter(wanted, max_words: int, complete: bool, totals: bool) -> Callable:
    """Task that counts the phrases with these numbers; ``complete`` if they hold all beginnings of each phrase."""
    def choose(counts: np.ndarray, numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        chosen = _among(wanted.value, numbers)
        return chosen, chosen if complete else np.ones(len(counts), bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = COUNTS.empty_table()
        for shard in _shards(batches):
            rows = []
            for length, places, _, counts in shard.phrases(choose, max_words):
                rows += [(*shard.name(p, length), length, n) for p, n in zip(places.tolist(), counts.tolist())]
            if totals:
                rows += [(lang, "", 0, n) for lang, n in shard.n_words.items()]
            shard.clear()
            columns = list(zip(*rows)) or [[]] * len(COUNTS)
            both = pa.concat_tables([merged, pa.table([pa.array(c, t) for c, t in zip(columns, COUNTS.types)], schema=COUNTS)])
            sums = both.group_by(COUNTS.names[:3], use_threads=False).aggregate([("a", "sum")])
            merged = sums.select([*COUNTS.names[:3], "a_sum"]).rename_columns(COUNTS.names)
            if len(merged) > MERGED_PHRASES:
                yield from merged.to_batches(BATCH_ROWS)
                merged = COUNTS.empty_table()
        yield from merged.to_batches(BATCH_ROWS)

    return count


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def cut_score() -> Column:
    """floor(1000 a n / (l r)) of the columns of these names, in decimals, as products can pass 64 bits."""
    wide = {name: f"cast({name} as decimal({digits}, 0))" for name, digits in {"a": 18, "n": 15, "l": 18, "r": 18}.items()}
    return F.expr("cast((1000 * {a} * {n}) div ({l} * {r}) as bigint)".format(**wide))


def collocations(docs: DataFrame, support: int = SUPPORT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two words or more.

    ``docs`` has lang and text.  A phrase occurs ``a`` times in pieces between
    punctuation marks, its parts before and after its weakest cut ``l`` and ``r``
    times, and all words ``n`` times; the score is floor(1000 a n / (l r)).  A
    phrase inside a longer one that is as frequent is left out.  Rows without a
    language count as NO_LANGUAGE and null texts as empty; repeated rows count
    each time, and other columns are ignored.
    """
    counts = materialize(phrase_counts(docs, support, max_words))
    words = F.split("phrase", " ")
    phrases = counts.filter("words >= 2").withColumn("in_order", words)

    lengths = F.sequence(F.lit(2), F.col("words") - 1)
    inner = F.flatten(F.transform(lengths, lambda k: F.transform(
        F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: _part(F.col("in_order"), i, k))))
    covered = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("of_longer"))
    covered = covered.groupBy("lang", "phrase").agg(F.max("of_longer").alias("of_longer"))
    free = phrases.join(covered, ["lang", "phrase"], "left").filter("of_longer is null or of_longer < a")

    cut = free.select("lang", "phrase", "a", "in_order", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part(F.col("in_order"), 1, F.col("k")).alias("left"),
                     _part(F.col("in_order"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    total = counts.filter("words = 0").select("lang", F.col("a").alias("n"))
    scored = cut.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(total, "lang")
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(cut_score().alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of every language in all documents."""
    return collocations(read_table(spark, base, "documents"))
