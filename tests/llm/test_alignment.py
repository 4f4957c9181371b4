"""Token alignment against links found byte by byte."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import alignment
from ledgerline.llm.alignment import Rows, document_alignment, row_products, token_links

# Made-up texts; the model changes none of them but the one with U+2581.
TEXTS = [
    None, "", " ", "a", "The quick brown fox. The quick brown fox.", "  two  spaces \n\t lines\n",
    "naïve Ünïcode 中文字符 нет \U0001f600", "<|endoftext|> <s> </s> <unk> <0x41>", "under▁score",
    "=" * 300, "supercalifragilistic " * 200, "\x00 \x01",
]


def spelled(piece):
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = alignment._byte_alphabet()
    docs, counts = [], Counter()
    for text in texts:
        tokens = [(i, bytes(alphabet[c] for c in a.id_to_token(i)))
                  for i in a.encode(f" {text or ''}", add_special_tokens=False).ids]
        pieces = [(i, spelled(b.id_to_piece(i))) for i in b.encode(text or "", num_threads=1)]
        if not text or any(b"".join(t for _, t in x) != f" {text}".encode() for x in (tokens, pieces)):
            docs.append(([], [], [], []))
            continue
        owners = [[n for n, (_, t) in enumerate(x) for _ in t] for x in (tokens, pieces)]
        links = Counter(zip(*owners))
        groups, one, two = [], [], []
        for at, (m, n) in enumerate(zip(*owners)):
            last = at + 1 == len(owners[0])
            ends = [last or o[at + 1] != x for o, x in zip(owners, (m, n))]
            one += [m] * ends[0]
            two += [n] * ends[1]
            if all(ends):
                groups.append((one, two))
                one, two = [], []
        docs.append((tokens, pieces, links, groups))
        counts.update((tokens[m][0], pieces[n][0]) for m, n in links)
    most = Counter()
    for (_, n), count in counts.items():
        most[n] = max(most[n], count)
    rows = []
    for tokens, pieces, links, groups in docs:
        found = [counts[tokens[m][0], pieces[n][0]] for m, n in links]
        best = sum(counts[tokens[m][0], pieces[n][0]] == most[pieces[n][0]] for m, n in links)
        text = ";".join(
            ",".join(str(tokens[m][0]) for m in one) + "|" + ",".join(str(pieces[n][0]) for n in two)
            for one, two in groups
        )
        sha = hashlib.sha256(text.encode()).hexdigest() if text else ""
        shared = sum(len(one) * len(two) for one, two in groups)
        rows.append((len(tokens), len(pieces), len(groups), len(links), best, sum(found), sha, shared))
    return rows, [d[2] for d in docs]


@pytest.mark.parametrize("chunk, block, expanded", [(4_000_000, 500_000, 2_000_000), (60, 20, 7)])
def test_alignment_matches_links_found_byte_by_byte(spark, tmp_path, monkeypatch, chunk, block, expanded):
    docs = spark.createDataFrame(
        [(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, chunk int"
    )
    docs.repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    rows, links = expected(TEXTS)
    got = {r[0]: tuple(r)[1:] for r in document_alignment(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(rows))
    # The same in one process, in blocks of the given size.
    for name, value in (("CHUNK_BYTES", chunk), ("BLOCK_BYTES", block), ("EXPANDED", expanded)):
        monkeypatch.setattr(alignment, name, value)
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json") as one, open(f"{folder}/piece_bpe_32k.model", "rb") as two:
        found = alignment.Aligner(one.read(), two.read()).align(TEXTS)
    a, b, shared = found.overlaps
    assert len(a) == sum(r[3] for r in rows) and len(found.grouped[0]) == sum(r[7] for r in rows)
    assert shared.sum() == sum(sum(x.values()) for x in links if x)


def test_large_batches_are_aligned_in_parts():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(40), "text": ["word " * 20_000] * 40})
    parts = list(alignment._chunks([batch]))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert max(part.num_rows for part in parts) * 100_000 <= 1_100_000


def test_token_links_hold_places_within_each_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")
    _, links = expected(TEXTS)
    for row in token_links(docs.coalesce(1)).collect():
        assert {(x["a"], x["b"]): x["bytes"] for x in row["overlaps"]} == dict(links[row["doc_id"]])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).collect() == []


def test_row_products_equal_dense_products(monkeypatch):
    monkeypatch.setattr(alignment, "EXPANDED", 5)
    rng = np.random.default_rng(1)
    a, b = (rng.random((9, 7)) < 0.4).astype(int), (rng.random((7, 8)) < 0.4).astype(int)
    rows = [Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (a, b)]
    dense = np.zeros((9, 8), int)
    row, column, value = row_products(*rows)
    dense[row, column] = value
    assert (dense == a @ b).all()
    turned = rows[1].transposed(8)
    assert [turned.columns[s:e].tolist() for s, e in zip(turned.starts, turned.starts[1:])] == [
        np.flatnonzero(c).tolist() for c in b.T
    ]
