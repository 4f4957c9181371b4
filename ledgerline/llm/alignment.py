"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes. A token's bytes form a row of a sparse incidence matrix, kept
as compressed rows: where each row starts, and the columns that it holds. Row products after
Gustavson then give the links. The product of one tokenizer's token-byte matrix with the other's
transposed has an entry for every pair of tokens that overlap, with the bytes they share. Places
where tokens of both end cut a text into groups; the product of the token-group matrices links
all tokens of a group.

Links are also counted by token id over the whole corpus, which tells how a token of one
vocabulary is usually written in the other.
"""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokens import TextEncoder, load_vocabulary
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table, require_columns

#: Text bytes that are aligned, and whose links are counted, together. Each needs some 130 bytes of
#: memory meanwhile.
CHUNK_BYTES = 1_000_000
#: Bytes of text in one matrix, and entries that a product expands at once.
BLOCK_BYTES = 500_000
EXPANDED = 2_000_000


class Rows(NamedTuple):
    """A 0/1 matrix in compressed rows: row i holds ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_sizes(cls, sizes: np.ndarray) -> Rows:
        """Each row holds the next ``size`` columns, as tokens do with the bytes of a text."""
        return cls(np.concatenate([[0], np.cumsum(sizes)]), np.arange(sizes.sum()))

    @classmethod
    def of_columns(cls, columns: np.ndarray) -> Rows:
        """Each row holds one column."""
        return cls(np.arange(len(columns) + 1), columns)

    def transposed(self, width: int) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        if (np.diff(self.columns) < 0).any():
            rows = rows[np.argsort(self.columns, kind="stable")]
        counts = np.bincount(self.columns, minlength=width)
        return Rows(np.concatenate([[0], np.cumsum(counts)]), rows)


def row_products(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of ``a`` times ``b`` as rows, columns and values, in order.

    Every column k of a row of ``a`` adds row k of ``b`` to the result's row (Gustavson). Rows are
    taken in blocks whose expansion fits in memory.
    """
    sizes = np.diff(b.starts)[a.columns]  # what each entry of a adds
    work = np.concatenate([[0], np.cumsum(sizes)])[a.starts]
    cuts = np.unique(np.searchsorted(work, np.arange(0, work[-1], EXPANDED)))
    found = []
    for low, high in pairwise([*cuts.tolist(), len(a.starts) - 1]):
        own = slice(a.starts[low], a.starts[high])
        n, columns = sizes[own], a.columns[own]
        row = np.repeat(np.repeat(np.arange(low, high), np.diff(a.starts[low : high + 1])), n)
        first = b.starts[columns] - (np.cumsum(n) - n)
        column = b.columns[np.repeat(first, n) + np.arange(len(row))]
        key = row << 32 | column
        if (np.diff(key) < 0).any():
            key.sort()
        edges = np.flatnonzero(np.diff(key, prepend=-1))
        found.append((key[edges], np.diff(np.append(edges, len(key)))))
    key, value = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return key >> 32, key & 0xFFFFFFFF, value


class Alignment(NamedTuple):
    """The tokens of some texts by both tokenizers, one text after the other, and their links."""

    a: np.ndarray  # ids
    b: np.ndarray
    a_sizes: np.ndarray  # tokens of each text
    b_sizes: np.ndarray
    a_group: np.ndarray  # groups are numbered over all texts
    b_group: np.ndarray
    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]  # places in a and b, bytes shared
    grouped: tuple[np.ndarray, np.ndarray, np.ndarray]  # places in a and b that share a group


def _byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies spell bytes with: printable Latin-1 ones stand
    for themselves, the others follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [i for i in range(256) if i not in own]
    return {chr(i): i for i in own} | {chr(256 + n): i for n, i in enumerate(rest)}


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Encodes texts with a byte-level BPE (a) and a sentence-piece model (b), and links them."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece

        self.encoder = TextEncoder(vocabulary)
        self.encoder.tokenizer.encode_special_tokens = True  # in a text they are plain text
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = _byte_alphabet()
        names = self.encoder.tokenizer.get_vocab()
        a = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            a[i] = bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode()
        b = [_piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.bytes_a, self.bytes_b = (pa.array(x, pa.large_binary()) for x in (a, b))
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in x]) for x in (a, b))
        numbers = range(max(len(a), len(b)))
        #: Every id in decimal, followed by a comma, a bar or a semicolon.
        self.written = pa.array([f"{i}{end}" for end in ",|;" for i in numbers], pa.large_string())
        self.width = len(numbers)

    def _encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        ids, sizes = self.encoder.encode(pa.array([f" {t}" for t in texts], pa.string()))
        own = np.ones(len(ids), bool)
        own[np.cumsum(sizes) - 1] = False  # the end ids
        found = self.pieces.encode(texts, num_threads=1)
        sizes_b = np.fromiter(map(len, found), np.int64, len(found))
        return [
            (ids[own].astype(np.int64), sizes - 1),
            (np.concatenate([np.array(x, np.int64) for x in found]), sizes_b),
        ]

    def align(self, texts: list[str | None]) -> Alignment:
        """Texts that are null or empty, or that a tokenizer changes, have no tokens."""
        texts = [t or "" for t in texts]
        (a, a_sizes), (b, b_sizes) = self._encode(texts)
        same = np.array([t != "" for t in texts])
        for ids, sizes, table, lengths in (
            (a, a_sizes, self.bytes_a, self.lengths_a), (b, b_sizes, self.bytes_b, self.lengths_b)
        ):
            joined = table.take(pa.array(ids)).buffers()[2]
            joined = joined.to_pybytes() if joined else b""
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.cumsum([0, *sizes])]
            for i, (start, end) in enumerate(pairwise(ends.tolist())):
                same[i] = same[i] and joined[start:end] == f" {texts[i]}".encode()
        a, b = a[np.repeat(same, a_sizes)], b[np.repeat(same, b_sizes)]
        a_sizes, b_sizes = a_sizes * same, b_sizes * same
        a_ends, b_ends = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        overlaps, grouped = [], []
        cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0, append=-1)) if len(ends) else []
        for low, high in pairwise([0, *(c for c in cuts if c), len(ends)] if len(ends) else [0]):
            in_a, in_b = (slice(*np.searchsorted(g, [low, high])) for g in (a_group, b_group))
            own_a, own_b = self.lengths_a[a[in_a]], self.lengths_b[b[in_b]]
            parts = (
                (overlaps, Rows.of_sizes(own_a), Rows.of_sizes(own_b), int(own_a.sum())),
                (grouped, Rows.of_columns(a_group[in_a] - low), Rows.of_columns(b_group[in_b] - low),
                 high - low),
            )
            for out, left, right, width in parts:
                rows, columns, shared = row_products(left, right.transposed(width))
                out.append((rows + in_a.start, columns + in_b.start, shared))
        none = [(np.zeros(0, np.int64),) * 3]
        return Alignment(
            a, b, a_sizes, b_sizes, a_group, b_group,
            *(tuple(map(np.concatenate, zip(*(x or none)))) for x in (overlaps, grouped)),
        )

    def written_groups(self, found: Alignment) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        n = len(found.a) + len(found.b)
        if not n:
            return [b""] * len(found.a_sizes)
        # In a group, b's tokens follow a's.
        at_a = np.arange(len(found.a)) + np.searchsorted(found.b_group, found.a_group)
        at_b = np.arange(len(found.b)) + np.searchsorted(found.a_group, found.b_group, "right")
        spelled = np.empty(n, np.int64)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (found.a_group, found.b_group))
        spelled[at_a] = found.a + last_a * self.width
        spelled[at_b] = found.b + last_b * 2 * self.width
        written = self.written.take(pa.array(spelled))
        ends = np.frombuffer(written.buffers()[1], np.int64)[np.cumsum([0, *(found.a_sizes + found.b_sizes)])]
        data = written.buffers()[2].to_pybytes()
        return [data[start : max(end - 1, start)] for start, end in pairwise(ends.tolist())]


_aligners: dict[tuple, Aligner] = {}


def _aligner(vocabulary: Broadcast, model: Broadcast) -> Aligner:
    """This worker process's tokenizers, with the words cached in earlier tasks."""
    key = hash(vocabulary.value), hash(model.value)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(vocabulary.value, model.value)
    return _aligners[key]


def _load(spark: SparkSession, vocabulary: str | None, model: str | None) -> tuple:
    """The two tokenizer files as broadcasts (2 MB); by default those in TOKENIZER_DIR."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return load_vocabulary(spark, vocabulary), spark.sparkContext.broadcast(file.read())


def _chunks(batches):
    """Rows of about CHUNK_BYTES of text at a time, at least one."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def token_links(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the ids ``a`` and ``b``, and the links between them.

    ``overlaps`` and ``grouped`` list links as ``a`` and ``b`` (places in the lists of ids, from 0)
    and ``bytes``, the bytes that overlapping tokens share (1 for tokens that share a group). Texts
    that are null or empty, or whose bytes a tokenizer does not keep, have empty lists.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    files = _load(docs.sparkSession, vocabulary, model)

    def link(batches):
        for rows in _chunks(batches):
            found = _aligner(*files).align(rows.column("text").to_pylist())
            columns = [rows.column("doc_id"), _lists(found.a, found.a_sizes, pa.int32()),
                       _lists(found.b, found.b_sizes, pa.int32())]
            owner = np.repeat(np.arange(len(rows)), found.a_sizes)
            before_a, before_b = (np.cumsum(s) - s for s in (found.a_sizes, found.b_sizes))
            for a, b, shared in (found.overlaps, found.grouped):
                of = owner[a]
                links = pa.StructArray.from_arrays(
                    [pa.array(x, pa.int32()) for x in (a - before_a[of], b - before_b[of], shared)],
                    names=["a", "b", "bytes"],
                )
                offsets = np.searchsorted(of, np.arange(len(rows) + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), links))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "a", "b", "overlaps", "grouped"])

    kind, links = docs.schema["doc_id"].dataType.simpleString(), "array<struct<a: int, b: int, bytes: int>>"
    return docs.select("doc_id", "text").mapInArrow(
        link, f"doc_id {kind}, a array<int>, b array<int>, overlaps {links}, grouped {links}"
    )


def link_profiles(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Per row of ``docs``: how its tokens align, and which pairs of ids its overlaps link.

    Documents are handled in chunks. ``pairs`` and ``times`` are a sparse row: the chunk's pairs
    (by number) that the document holds, and how often. The chunk's first row lists its pairs
    with the links they have in all (``chunk_pairs``).
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    files = _load(docs.sparkSession, vocabulary, model)

    def profile(batches):
        chunk = TaskContext.get().partitionId() << 32
        for rows in _chunks(batches):
            aligner = _aligner(*files)
            found = aligner.align(rows.column("text").to_pylist())
            n, owner = len(rows), np.repeat(np.arange(len(rows)), found.a_sizes)
            at_a, at_b, _ = found.overlaps
            pairs = found.a[at_a] * aligner.width + found.b[at_b]
            chunk_pairs, pair = np.unique(pairs, return_inverse=True)
            total = np.bincount(pair, minlength=len(chunk_pairs))
            cells, times = np.unique(owner[at_a] << 32 | pair, return_counts=True)
            held = np.bincount(cells >> 32, minlength=n)
            listed = pa.StructArray.from_arrays(
                [pa.array(chunk_pairs // aligner.width, pa.int32()),
                 pa.array(chunk_pairs % aligner.width, pa.int32()), pa.array(total)],
                names=["a", "b", "links"],
            )
            offsets = np.full(n + 1, len(listed), np.int32)
            offsets[0] = 0
            groups = aligner.written_groups(found)
            texts = np.repeat(np.arange(n), found.b_sizes)
            first = np.diff(found.b_group, prepend=-1) != 0
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(n, chunk)), pa.array(found.a_sizes),
                 pa.array(found.b_sizes), pa.array(np.bincount(texts[first], minlength=n)),
                 pa.array(np.bincount(owner[at_a], minlength=n)),
                 pa.array(np.bincount(owner[found.grouped[0]], minlength=n)),
                 pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups]),
                 _lists(cells & 0xFFFFFFFF, held, pa.int32()), _lists(times, held, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets), listed)],
                names=["doc_id", "chunk", "n_a", "n_b", "n_groups", "n_links", "n_grouped",
                       "groups_sha256", "pairs", "times", "chunk_pairs"],
            )
            chunk += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        profile,
        f"doc_id {kind}, chunk bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "n_grouped bigint, groups_sha256 string, pairs array<int>, times array<int>, "
        "chunk_pairs array<struct<a: int, b: int, links: bigint>>",
    )


def pair_counts(profiles: DataFrame) -> DataFrame:
    """``a, b, links, best``: the links of each pair of ids over the corpus, and whether no other
    pair of that ``b`` has more."""
    pairs = profiles.select(F.inline("chunk_pairs")).groupBy("a", "b").agg(F.sum("links").alias("links"))
    pairs = staged(pairs, "pair_counts")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))  # at most one row for each id of b
    return pairs.join(F.broadcast(most), "b").select(
        "a", "b", "links", (F.col("links") == F.col("most")).alias("best")
    )


def _scored(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up, for each document of a chunk, how common its links are in the corpus."""
    order = np.argsort(pairs.column("pair").to_numpy())
    links = pairs.column("links").to_numpy()[order]
    best = pairs.column("best").to_numpy()[order].astype(np.int64)
    held = docs.column("pairs").combine_chunks()
    pair, times = held.flatten().to_numpy(), docs.column("times").combine_chunks().flatten().to_numpy()
    sizes = pc.list_value_length(held).to_numpy()
    before = np.concatenate([[0], np.cumsum(sizes)])
    keep = docs.drop_columns(["chunk", "pairs", "times"])
    for name, value in (("n_best", best), ("count_sum", links)):
        sums = np.concatenate([[0], np.cumsum(value[pair] * times)])
        keep = keep.append_column(name, pa.array(np.diff(sums[before])))
    return keep


def score_links(profiles: DataFrame) -> DataFrame:
    """``profiles`` with ``n_best``, the links whose pair is the most common one of its ``b``, and
    ``count_sum``, the corpus-wide links of the pair summed over the document's links."""
    numbered = profiles.where("size(chunk_pairs) > 0").select(
        "chunk", F.posexplode("chunk_pairs").alias("pair", "p")
    ).select("chunk", "pair", "p.a", "p.b")
    pairs = numbered.join(pair_counts(profiles), ["a", "b"]).select(
        F.col("chunk").alias("of"), "pair", "links", "best"
    )
    docs = profiles.drop("chunk_pairs")
    fields = [f for f in docs.schema if f.name not in ("chunk", "pairs", "times")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return docs.groupBy("chunk").cogroup(pairs.groupBy("of")).applyInArrow(
        _scored, f"{schema}, n_best bigint, count_sum bigint"
    )


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies align in each of ``documents``: ``doc_id, n_a, n_b,
    n_groups, n_links, n_best, count_sum, groups_sha256`` and ``n_grouped``, the links of tokens
    that share a group."""
    profiles = staged(link_profiles(read_table(spark, root, "documents")), "link_profiles")
    return score_links(profiles).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_grouped"
    )
