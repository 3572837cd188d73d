"""Personal data spans against plain regular expressions. All addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from roadpulse.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or (kind == "ip" and max(map(int, m[0].split("."))) <= 255) or (
                    kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)) or (
                    kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((m.start(), pd.KINDS.index(kind), m.end()))
    return sorted(spans)


def test_strict_spans_equal_plain_expressions(spark):
    rng = random.Random(8)
    pieces = ["a@b.com", "x.y@", "@", ".", "-", " ", "+", "%", "é", "😀", "1", "12", "255", "256", "007", "4111111111111111",
              "4111-1111 1111 1111", "+1 (234) 567-8901", "1.2.3.4", "\n", "word", "(", ")", "_", "b-c.org", "　"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [None, "", "9" * 300_000, "a@" * 50_000, "a" * 300_000 + "@b", "1 " * 100_000, "+1" + " " * 100_000, "1." * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("strict", F.lit(1))
    got = {r.doc_id: [tuple(s) for s in r.strict] for r in pd.find_candidates(docs, ["doc_id"]).collect()}
    assert {i: got[i] for i in range(3002)} == {i: plain_spans(t or "") for i, t in enumerate(texts[:3002])}
    assert [len(got[i]) for i in range(3002, len(texts))] == [0, 0, 0, 0, 0, 25_000]


def test_numbers_in_short_groups_are_found_alone_in_a_text(spark):
    texts = ["+33 1 23 45 67 89", "378 282 246 310 005", "37 82 82 24 63 10 00 5", "3-7-8-2-8-2-2-4-6-3-1-0-0-0-5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.strict] for r in pd.find_candidates(docs, ["doc_id"]).collect()}
    phone, card = pd.KINDS.index("phone"), pd.KINDS.index("card")
    assert got == {0: [(0, phone, 17)], 1: [(0, card, 19)], 2: [(0, card, 22)], 3: [(0, card, 29)]}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_candidates_that_look_like_confirmed_ones_are_found(spark):
    rng = random.Random(2)
    number = lambda: f"+1 ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    rows = [(i, f"some words {number()} and more") for i in range(200)]
    rows += [(i, f"in {rng.randint(100, 999)} {rng.randint(100, 999)} {rng.randint(100, 999)} parts") for i in range(200, 400)]
    rows += [(400, "call +1 (234) 567-8901 188.54.39.104 now"), (401, None), (402, "clean text of 2020"), (None, "a@b.com"),
             (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pd.find_candidates(docs, ["doc_id", "text"]).cache()
    spans = pd.personal_spans(pd.accepted_descriptions(found))
    got = found.select("doc_id", pd.span_text(spans).alias("spans"), pd.redact(F.col("text"), spans).alias("text")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: (r.spans, r.text) for r in got}
    assert by_id[400] == ("phone:5:22,ip:23:36", "call [PHONE] [IP] now")
    assert by_id[401] == ("", None) and by_id[402] == ("", "clean text of 2020") and by_id[None] == ("email:0:7", "[EMAIL]")
    assert all(by_id[i][0] == "" for i in range(200, 400))
    assert by_id[0] == ("phone:11:28", "some words [PHONE] and more")


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a@b.com"), (2, "nothing")], "doc_id long, text string")
    assert pd.accepted_descriptions(pd.find_candidates(docs, ["doc_id"])) == []
    assert pd.accepted_descriptions(pd.find_candidates(docs.limit(0), ["doc_id"])) == []
