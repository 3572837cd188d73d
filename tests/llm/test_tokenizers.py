"""Token ids, counts and files against the tokenizer libraries on odd texts."""

import base64
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import byte_bpe, token_counts, token_files

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words of several scripts, odd spaces, control characters, special strings."""
    rng = random.Random(5)
    alphabet = "abcdefgh ijklm ABC éüßñ   0123 .,'!\n\t\r ▁　\u0001漢字かな한글😀éİΣ<>|"
    found = [None, "", " ", "  ", "\n", " a", "a ", "it's we'll  done ", "<s> </s> <unk>", "x<|endoftext|>y",
             "<|startoftext|>", "the cat " * 50_000, "9" * 300]
    found += ["".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(300)]
    return found + found[:20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(3)


def test_byte_bpe_equals_the_library_and_decodes(docs, texts):
    ranks = byte_bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks, ["doc_id"])
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    back = byte_bpe.decode_documents(encoded, ranks, ["doc_id"]).collect()
    assert {r.doc_id: bytes(r.decoded) for r in back} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert byte_bpe.encode_documents(docs.limit(0), ranks, ["doc_id"]).count() == 0


def test_token_counts_equal_the_library(docs, texts):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        got = token_counts.count_tokens(docs, f.read(), ["doc_id"]).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


@pytest.mark.parametrize("block_ids", [7, 1 << 16])
def test_token_files_give_back_the_ids(spark, docs, texts, tmp_path, block_ids):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    small = docs.filter(F.coalesce(F.length("text"), F.lit(0)) < 1000)
    with open(path, encoding="utf-8") as f:
        token_files.write_token_files(small, f.read(), str(tmp_path / "ids"), block_ids=block_ids)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    start, expected = 0, []
    for i, text in enumerate(texts):
        if len(text or "") < 1000:
            ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
            expected.append((i, start, len(ids), ids.tobytes()))
            start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == expected


def test_token_files_of_an_empty_table_and_of_rows_without_id(spark, tmp_path):
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    rows = spark.createDataFrame([(None, "a b"), (4, "c"), (4, "c"), (2, None)], "doc_id long, text string")
    token_files.write_token_files(rows.limit(0), definition, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    token_files.write_token_files(rows, definition, str(tmp_path / "some"))
    got = token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 3), (2, 3, 1), (4, 4, 2), (4, 6, 2)]
    assert zlib.crc32(bytes(got[1].ids)) == zlib.crc32(b"\x01\0\0\0")
