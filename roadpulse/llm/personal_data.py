"""Personal data in texts: strict rules, and boosted trees over looser candidates.

Strict rules find e-mail addresses, IP addresses, payment card numbers and
telephone numbers.  Looser patterns propose more spans, such as a telephone
number that a rule lost because other digits follow it.  Every candidate is
described by a few small whole numbers: its format, what surrounds it, and
whether a telling word stands before it.  Candidates that the strict rules
confirm are the examples from which gradient-boosted trees learn what personal
data looks like, and for each kind a threshold is calibrated so that most of
what reaches it is confirmed.  Other candidates that reach it are found, too.

Everything is a Spark SQL function or runs in Spark's own machine-learning
library.  As a description has few possible values, the trees are fitted and
applied to a table of distinct descriptions with their counts, whatever the
size of the corpus, and a text is only read by the patterns.

Patterns use possessive repeats and look at the character before a match, so
that reading time stays in proportion to the text, however odd it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import materialize, read_table

KINDS = ("email", "ip", "card", "phone")
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++"
             r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+(])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-][0-9]{3,4}){2}(?![0-9])",
}
#: What a text must hold for the patterns of a kind to be tried; each strict pattern implies its sign.
STRICT_SIGNS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){11}", "phone": "\\+[0-9]"}
LOOSE_SIGNS = {"email": "@|[(\\[]at[)\\]]", "ip": "[0-9]\\.|\\[\\.\\]", "card": "[0-9]{4}", "phone": "[0-9]{3}"}
CUES = {"email": "mail|contact|write", "ip": "ip|address|host|server", "card": "card|visa|pay", "phone": "phone|tel|call|fax"}
BEFORE = 24
#: What describes a candidate, and how many values each number has.
FEATURES = {"kind": 4, "digits": 21, "parts": 8, "valid": 2, "plus": 2, "before": 4, "after": 4, "cue": 2}
CONFIRMED_SHARE = 0.9
TREES = 10
LEAST_SHARE = 0.005      # of all examples, in a leaf: few unconfirmed ones don't make a rule


def _located(text: Column, pattern: str) -> Column:
    """(start, end, found) of every match, in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("found")))
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + F.length(match["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), match["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    matches = F.filter(sizes, lambda m: m["found"].isNotNull())
    return F.aggregate(matches, start, add, lambda done: done["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    places = F.sequence(F.lit(1), F.length(digits))
    worth = lambda i: F.substring(digits, -i, 1).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    add = lambda total, i: total + worth(i) - F.when(worth(i) > 9, 9).otherwise(0)
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of a kind's pattern is formally right."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)"
        return F.regexp_replace(found, r"[\[\]]", "").rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = _digits(found)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15)


def _neighbour(text: Column, place: Column) -> Column:
    """Kind of the character at a place: none or white space, letter, digit, or other."""
    char = F.substring(text, place, 1)
    return F.when((place < 1) | (F.trim(char) == ""), 0).when(char.rlike(r"\p{L}"), 1).when(
        char.rlike("[0-9]"), 2).otherwise(3)


def _description(text: Column, kind: str, span: Column) -> Column:
    """All FEATURES of a span in one whole number."""
    found = span["found"]
    context = F.lower(F.substring(text, F.greatest(F.lit(1), span["start"] + 1 - BEFORE), F.least(F.lit(BEFORE), span["start"])))
    values = {
        "kind": F.lit(KINDS.index(kind)),
        "digits": F.least(F.lit(20), F.length(_digits(found))),
        "parts": F.least(F.lit(7), F.size(F.split(found, "[^A-Za-z0-9]+"))),
        "valid": _valid(kind, found).cast("int"),
        "plus": found.startswith("+").cast("int"),
        "before": _neighbour(text, span["start"]),
        "after": _neighbour(text, span["end"] + 1),
        "cue": context.rlike(CUES[kind]).cast("int"),
    }
    return reduce(lambda code, name: code * FEATURES[name] + values[name], FEATURES, F.lit(0))


def find_candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``strict`` and ``loose`` spans of the whole text.

    ``strict`` holds kind (a place in KINDS), start and end of what the rules
    find, in order; ``loose`` adds to these the description of each candidate
    and whether a strict span of its kind confirms it.  A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    spans = {}
    for kind, place in zip(KINDS, range(len(KINDS))):
        none = lambda kinds: F.lit([]).cast(f"array<struct<{kinds}>>")
        right = F.filter(_located(text, STRICT[kind]), lambda s: _valid(kind, s["found"]))
        named = F.transform(right, lambda s: F.struct(s["start"], F.lit(place).alias("kind"), s["end"]))
        spans[f"strict_{kind}"] = F.when(text.rlike(STRICT_SIGNS[kind]), named).otherwise(none("start:int,kind:int,end:int"))
        described = F.transform(_located(text, LOOSE[kind]), lambda s: F.struct(
            s["start"], F.lit(place).alias("kind"), s["end"], _description(text, kind, s).alias("code")))
        spans[f"loose_{kind}"] = F.when(text.rlike(LOOSE_SIGNS[kind]), described).otherwise(none("start:int,kind:int,end:int,code:int"))
    found = docs.select(*keep, *[c.alias(n) for n, c in spans.items()])
    joined = found.select(*keep, F.array_sort(F.concat(*[f"strict_{k}" for k in KINDS])).alias("strict"),
                          F.concat(*[f"loose_{k}" for k in KINDS]).alias("candidates"))
    touching = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    judged = F.transform("candidates", lambda c: F.struct(
        c["start"], c["kind"], c["end"], c["code"],
        F.exists("strict", lambda s: touching(s, c) & (s["kind"] == c["kind"])).alias("confirmed"),
        F.exists("strict", lambda s: touching(s, c)).alias("taken")))
    return joined.select(*keep, "strict", judged.alias("loose"))


def accepted_descriptions(found: DataFrame) -> list[int]:
    """Descriptions that the trees take for personal data, learned from all candidates of ``found``.

    Empty if the rules confirm all candidates or none, as nothing can be learned
    from those.  The result is no longer than the number of possible descriptions.
    """
    each = found.select(F.explode("loose").alias("c")).select("c.code", F.col("c.confirmed").cast("double").alias("label"))
    counts = materialize(each.groupBy("code", "label").agg(F.count(F.lit(1)).cast("double").alias("n")).coalesce(1))
    if counts.select("label").distinct().count() < 2:
        return []
    place, values = 1, []
    for name, size in reversed(FEATURES.items()):
        values.append(((F.col("code") / place).cast("int") % size).alias(name))
        place *= size
    weight = F.col("n") / F.sum("n").over(Window.partitionBy("kind"))   # a rare kind counts as much as another
    described = counts.select("*", *values).withColumn("weight", weight)
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)
    trees = GBTClassifier(weightCol="weight", minWeightFractionPerNode=LEAST_SHARE, maxIter=TREES, maxDepth=4,
                          maxBins=max(FEATURES.values()), seed=1)
    judged = trees.fit(examples).transform(examples).select(
        "kind", "code", "label", "n", vector_to_array("probability")[1].alias("score")).toPandas()
    accepted: list[int] = []
    for _, of_kind in judged.groupby("kind"):
        by_score = of_kind.assign(right=of_kind["n"] * of_kind["label"]).groupby("score")[["right", "n"]].sum()[::-1].cumsum()
        sound = by_score.index[by_score["right"] >= CONFIRMED_SHARE * by_score["n"]]
        if len(sound):
            accepted += of_kind["code"][of_kind["score"] >= sound.min()].unique().tolist()
    return sorted(accepted)


def personal_spans(accepted: list[int]) -> Column:
    """All spans of a row of ``find_candidates``: strict ones, and accepted ones that touch none of them."""
    more = F.filter("loose", lambda c: ~c["taken"] & F.array_contains(F.lit(accepted).cast("array<int>"), c["code"]))
    return F.array_sort(F.concat("strict", F.transform(more, lambda c: F.struct(c["start"], c["kind"], c["end"]))))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of spans that overlap, the first names them."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def put(done: Column, span: Column) -> Column:
        apart = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                         F.element_at(names, span["kind"] + 1))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], apart).otherwise(done["out"]).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, put, rest)).otherwise(text)


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Number of strict spans per kind, their digest, and all spans of every document."""
    found = materialize(find_candidates(read_table(spark, base, "documents"), ["doc_id"]))
    counts = [F.size(F.filter("strict", lambda s: s["kind"] == p)).cast("bigint").alias(f"n_{k}")
              for p, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("strict")), 256).alias("base_sha256"),
                        span_text(personal_spans(accepted_descriptions(found))).alias("spans"))
