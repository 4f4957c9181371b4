"""Merkle proofs against a plain recursive tree."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.merkle_manifest import document_proofs, folded, merkle_proofs

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The last digest, and per node the digests beside its way up."""
    ways, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for start in runs:
            run = nodes[start : start + 8]
            for i in range(len(run)):
                for owner in owners[start + i]:
                    ways[owner].append(("".join(run[:i]), "".join(run[i + 1 :])))
        owners = [sum(owners[s : s + 8], []) for s in runs]
        nodes = [sha("".join(nodes[s : s + 8])) for s in runs]
    return nodes[0], ways


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == x), key=lambda r: r[0]) for x in langs]
    trees = [tree([leaf(*r[:5]) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    out = {}
    for group, (subroot, ways), top in zip(groups, trees, tops):
        for row, way in zip(group, ways):
            at = leaf(*row[:5])
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            fold = leaf(*row[:4], text)
            for left, right in way + top:
                fold = sha(left + fold + right)
            proof = sha("".join(a + b for a, b in way + top))
            out[row[0]] = (at, subroot, root, proof, fold, fold == root)
    return out


def made_rows(sizes):
    """Made-up rows: null fields, non-ASCII text, and a column that clashes with a result."""
    langs = [None, "de", "en", "Ünd", "zz", "", "a", "b", "c", "d"]
    rows = []
    for lang, n in zip(langs, sizes):
        for _ in range(n):
            i = len(rows) * 7 % 1009
            text = None if i % 11 == 0 else "" if i % 13 == 0 else f"Text É {i} ABC"
            rows.append((i, None if i % 5 == 0 else "src", lang, i if i % 3 else None, text, "x"))
    return rows


@pytest.mark.parametrize("sizes", [[1], [8], [1, 1], [0, 9, 1, 70], [3, 1, 64, 65, 2, 8, 9, 1, 5, 530]])
def test_proofs_match_a_plain_tree(spark, tmp_path, sizes):
    rows = made_rows(sizes)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in document_proofs(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_proofs(spark, str(tmp_path)).collect() == []


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en")] * 20 + [(None, "b", "en"), (None, "b", None)]
    found = merkle_proofs(spark.createDataFrame(rows, "doc_id bigint, leaf string, lang string"))
    found = found.withColumn("end", folded(F.col("leaf"), F.col("steps"))).collect()
    assert len(found) == 22
    assert {r["end"] for r in found} == {found[0]["root"]}
