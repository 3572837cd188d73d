"""Prepare a text corpus for training: from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir), where
``docs`` has the columns of ``documents`` (doc_id, text, lang, source, n_chars)
and ``sf_dir`` is the folder of the corpus tables, and works on all documents
that the step before kept.  Every step but the last returns the columns of
``documents`` again.  Other columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import byte_bpe, language_id, personal_data, simhash, source_mixing
from roadpulse.llm.tables import materialize, read_table
from roadpulse.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name every document's language by its text; documents without a letter go.

    The model learns from the documents that name their language.  If none does,
    texts keep what they have.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.select(COLUMNS)
    named = language_id.identify_languages(docs, model, COLUMNS)
    return named.filter(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints are linked, the one with the smallest id stays.

    Rows of one id and text count as one; those of one id but other texts are
    judged apart.  Rows without an id all stay.
    """
    hashed = docs.select(*COLUMNS, F.xxhash64("text").alias("text_hash"))
    groups = simhash.near_duplicates(hashed, keep=("text_hash",))
    copies = materialize(groups.filter("doc_id <> component_id").select("doc_id", "text_hash").distinct())
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("row")
    left = hashed.select("*", row).join(copies, ["doc_id", "text_hash"], "left_anti")
    return left.dropDuplicates(["doc_id", "text_hash", "row"]).select(COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each e-mail or IP address, card or telephone number in its place.

    Null and empty texts stay as they are.
    """
    found = materialize(personal_data.find_candidates(docs, []).select("loose"))
    spans = personal_data.personal_spans(personal_data.accepted_descriptions(found))
    clean = personal_data.find_candidates(docs, COLUMNS).withColumn("spans", spans)
    text = personal_data.redact(F.col("text"), F.col("spans"))
    return clean.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the tokens of good, poor and toxic text meet their targets.

    How often a document stands in the result is its rate, rounded up or down by a hash of its id.
    Null and empty texts have no tokens, so they move no total.
    """
    targets = source_mixing.TARGETS
    model = source_mixing.fit_domain_model(
        source_mixing.labelled_domains(docs, read_table(spark, sf_dir, "labels")), list(targets))
    judged = materialize(source_mixing.domain_posteriors(docs, model, []))
    moves = source_mixing.fit_rates(judged, list(targets.values()))
    rated = source_mixing.domain_posteriors(docs, model, COLUMNS, moves)
    times = rated.select(*COLUMNS, source_mixing.copies("rate", "doc_id").alias("times")).filter("times > 0")
    return times.select(*COLUMNS, F.explode(F.sequence(F.lit(1), "times"))).select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, with their number.

    The ids are decoded again, and the digest of the resulting bytes stands beside
    them.  Null and empty texts have no ids.
    """
    encoded = byte_bpe.round_trip(docs, byte_bpe.read_ranks(), ["doc_id", "lang", "source"])
    return encoded.select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", keep_texts_in_a_language),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_targets),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
