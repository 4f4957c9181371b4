"""The recursive encoder against tiktoken, and round trips."""

import base64
import os

import numpy as np
import pytest
import tiktoken

from ledgerline.llm.byte_bpe import PATTERN, decode_ids, document_round_trip, encode_texts

# Made-up texts: white space of all kinds, contractions, several scripts, very long words.
TEXTS = [
    None, "", " ", "   ", "a  b", " a b ", "\n \n x", "x \n", "don't I'll 's 'S", "a\x1cb \x1c c\x85 d",
    "no break 　 wide", "é नमस्ते दुनिया", "中文字符" * 500, "a" * 20_001, "-" * 4_001 + " x",
    "ingingthethearesar" * 50, "<|endoftext|> \x00 \x00\x00", "\U0001f600 ퟿", "tail  ", "İNFO ǅ ² Ⅷ",
    "The same words, the same words.", "The same words, the same words.",
]


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_tiktoken(spark, reference):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    encoded = encode_texts(docs, decode=True).cache()
    rows = {r["doc_id"]: r for r in encoded.collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == reference.encode_ordinary(text or ""), text
        assert bytes(rows[i]["decoded"]) == (text or "").encode()
    decoded = {r["doc_id"]: bytes(r["decoded"]) for r in decode_ids(encoded).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_documents_survive_the_round_trip(spark, reference, tmp_path):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, "y")], "doc_id bigint, text string, ids string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r["n_tokens"] for r in document_round_trip(spark, str(tmp_path)).collect()}
    assert rows == {1: 2, None: 0}
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_round_trip(spark, f"{tmp_path}/none").count() == 0
