"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut from their end, so only the first piece may be short.
The pieces are then packed by best-two-fit: fill a sequence greedily with the longest pieces
that fit, then try to replace its shortest piece with two unpacked ones that fill the widened
gap more tightly.

What a sequence looks like depends on piece lengths alone. So the lengths are counted in Spark,
the driver packs the *counts* (at most one per length, whatever the size of the corpus) into
patterns such as "one piece of 700 ids, one of 300 and one of 24, 5,000 times over", and Spark
deals the pieces of each length to the places that the patterns hold for them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokens import ENCODED_TEXTS, encoder, load_vocabulary
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table, require_columns

SEQUENCE_TOKENS = 1024
PIECES_PER_GROUP = 200_000


def token_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None
) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32``; a null text counts as empty."""
    require_columns(docs, ["doc_id", "text"], "documents")
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer)

    def cut(batches):
        encode = encoder(vocabulary).encode
        for batch in batches:
            for i in range(0, len(batch), ENCODED_TEXTS):
                some = batch.slice(i, ENCODED_TEXTS)
                ids, sizes = encode(some.column("text"))
                rows, base = [], 0
                for row, n in enumerate(sizes.tolist()):
                    first = n % capacity or capacity
                    for piece, end in enumerate(range(first, n + 1, capacity)):
                        start = end - capacity if piece else 0
                        crc = zlib.crc32(ids[base + start : base + end])
                        rows.append((row, piece, start, end - start, crc))
                    base += n
                rows = np.array(rows, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(rows[:, 0]))]
                    + [pa.array(rows[:, 1].astype(np.int32))]
                    + [pa.array(rows[:, c]) for c in (2, 3, 4)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_lengths(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Best-two-fit over piece counts: ``counts[n]`` pieces of ``n`` ids, lengths 1 to capacity.

    Returns (copies, lengths) patterns that use every piece exactly once.
    """
    left = np.array(counts, np.int64)
    patterns = []
    lengths = np.arange(capacity + 1)
    while left.any():
        used = np.zeros_like(left)
        bin_, gap = [], capacity
        largest = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # that fits each gap
        while gap and (n := largest[gap]):
            while left[n] - used[n] <= 0:  # all taken by this very sequence
                n = largest[n - 1]
                if not n:
                    break
            if not n:
                break
            bin_.append(int(n))
            used[n] += 1
            gap -= n
        if gap and bin_:
            small = bin_[-1]
            wide = gap + small
            free = left - used
            fits = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            a = np.flatnonzero(free[: wide + 1] > 0)
            b = fits[wide - a]
            pair = (b > 0) & ((a != b) | (free[a] > 1))
            if pair.any():
                best = np.argmax(np.where(pair, a + b, 0))
                if a[best] + b[best] > small:
                    used[small] -= 1
                    bin_[-1:] = [int(a[best]), int(b[best])]
                    used[a[best]] += 1
                    used[b[best]] += 1
        copies = int((left[used > 0] // used[used > 0]).min())
        patterns.append((copies, bin_))
        left -= copies * used
    return patterns


def _places(patterns: list[tuple[int, list[int]]], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of consecutive ranks, as sorted arrays."""
    taken = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for copies, lengths in patterns:
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += copies
            offset += n
        sequence += copies
    length, rank, first, offset = np.array(rows or [(0, 0, 0, 0)], np.int64).T
    order = np.lexsort((rank, length))
    return {
        "length": length[order], "rank": rank[order], "sequence": first[order],
        "offset": offset[order],
    }


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, start, length, ...``).

    Pieces of a length are ranked in groups by a hash, so that a length shared by a third of all
    pieces is still spread over many tasks. Repeated rows each get a place of their own.
    """
    pieces = staged(pieces, "pieces")
    counted = pieces.groupBy("length").count().collect()  # one row for each length
    counts = np.zeros(capacity + 1, np.int64)
    for row in counted:
        counts[row["length"]] = row["count"]
    places = _places(pack_lengths(counts, capacity), capacity)
    groups = int(counts.sum() // PIECES_PER_GROUP + 1)
    names = pieces.columns
    keys = [c for c in names if c != "length"]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    earlier = (
        Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    )
    bases = (
        grouped.groupBy("length", "_group").count()
        .withColumn("_base", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .drop("count")
    )
    ranked = (
        grouped.withColumn("_row", F.row_number().over(within))
        .join(bases, ["length", "_group"])
        .select(*names, (F.col("_base") + F.col("_row") - 1).alias("_rank"))
    )

    def place(batches):
        starts = np.searchsorted(places["length"], np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.zeros(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                ranks = places["rank"][starts[n] : starts[n + 1]]
                at[own] = starts[n] + np.searchsorted(ranks, rank[own], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names]
                + [pa.array(places["sequence"][at] + rank - places["rank"][at])]
                + [pa.array(places["offset"][at])],
                names=[*names, "sequence_id", "offset"],
            )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize, cut and pack ``docs``: one row per piece with its place in a sequence."""
    return pack_pieces(token_pieces(docs, capacity, tokenizer), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All of ``documents`` packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
